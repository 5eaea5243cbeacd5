"""Route crawl paths to source kinds by configured path fragments.

The route table is configuration: a handful of kinds, each with a
colon-separated list of fragments. It is read once, its size checked, and
turned into a literal array that every row is matched against inside one
projection. Very long lists are looked up by the pieces of each path instead, in
Arrow batches, since they would swell the plan. Either way matching needs no join
and no shuffle, and file content never moves.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Number of route fragments up to which they are inlined into the plan.
INLINED_FRAGMENTS = 1_000
# What tasks may be sent of a route table; a larger one can't be configuration.
MAX_ROUTE_FRAGMENTS = 5_000_000


def route_fragments(routes: DataFrame) -> list[tuple[str, str]]:
    """(kind, fragment) pairs from the route table; empty fragments are
    ignored, the others are used exactly as written."""
    exploded = (routes
                .select("kind", F.explode(F.split("paths", ":")).alias("fragment"))
                .where(F.col("fragment") != "")
                .distinct())
    rows = exploded.limit(MAX_ROUTE_FRAGMENTS + 1).collect()
    if len(rows) > MAX_ROUTE_FRAGMENTS:
        raise ValueError(f"route table has more than {MAX_ROUTE_FRAGMENTS} fragments")
    pairs = [(r["kind"], r["fragment"]) for r in rows]
    # Best first: the longest fragment, then the smallest kind, then fragment.
    pairs.sort(key=lambda kf: (-len(kf[1]), kf[0], kf[1]))
    return pairs


def matching_routes(src_file: Column, pairs: list[tuple[str, str]]) -> Column:
    """The (kind, fragment) structs whose fragment occurs in the path, best first."""
    if not pairs:
        return F.array().cast("array<struct<kind:string,fragment:string>>")
    if len(pairs) > INLINED_FRAGMENTS:
        return _looked_up(pairs)(src_file)
    table = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(f).alias("fragment")) for k, f in pairs])
    return F.filter(table, lambda r: F.instr(src_file, r["fragment"]) > 0)


def _looked_up(pairs: list[tuple[str, str]]):
    """:func:`matching_routes` for many fragments: a path is cut into all pieces that
    are as long as some fragment, and each piece is looked up."""
    places: dict[str, list[int]] = {}
    for place, (_, fragment) in enumerate(pairs):
        places.setdefault(fragment, []).append(place)
    lengths = sorted({len(fragment) for fragment in places})

    @pandas_udf("array<struct<kind: string, fragment: string>>")
    def look_up(paths: pd.Series) -> pd.Series:
        found = []
        for path in paths:
            path = path or ""
            pieces = {path[i:i + n] for n in lengths for i in range(len(path) - n + 1)}
            found.append([pairs[place] for place in sorted(p for piece in pieces for p in places.get(piece, ()))])
        return pd.Series(found)

    return look_up


def add_route(files: DataFrame, routes: DataFrame, keep_unrouted: bool = False) -> DataFrame:
    """Add ``kind`` and ``fragment`` to each row: the kind of the longest
    matching fragment (ties: smallest kind). Unrouted rows are dropped unless
    ``keep_unrouted``, which leaves them with null kind."""
    pairs = route_fragments(routes)
    best = F.get(matching_routes(F.col("src_file"), pairs), 0)
    out = files.withColumn("_route", best).select(
        *files.columns,
        F.col("_route.kind").alias("kind"),
        F.col("_route.fragment").alias("fragment"),
    )
    return out if keep_unrouted else out.where(F.col("kind").isNotNull())


def route_sources(files: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per distinct routed path with its kind and winning fragment."""
    paths = files.select("src_file").distinct()
    return add_route(paths, routes)


def routing_conflicts(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Paths that fragments of two or more kinds match: the kinds, sorted, and
    the kind that routing chooses."""
    pairs = route_fragments(routes)
    paths = files.select("src_file").distinct()
    matches = matching_routes(F.col("src_file"), pairs)
    return (paths
            .select("src_file",
                    F.array_sort(F.array_distinct(F.transform(matches, lambda r: r["kind"]))).alias("kinds"),
                    F.get(matches, 0)["kind"].alias("chosen"))
            .where(F.size("kinds") >= 2))


# Python workers unpickle these functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
