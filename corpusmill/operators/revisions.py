"""Differences between successive versions of a text, line by line.

The lines that two versions share are a longest common subsequence, found bit by
bit: one long integer holds a whole row of the comparison table, so a row costs a few
machine operations for every 64 lines. Tables too large to keep are halved.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Cells of a comparison table (one bit each) that are kept for finding the way back.
MAX_CELLS = 1 << 28


def _rows(a: list[str], b: list[str]):
    """For each line of ``a``: a row of bits, 0 where the common part up to there grows with the line of ``b``."""
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    whole = row = (1 << len(b)) - 1
    for line in a:
        shared = row & places.get(line, 0)
        row = (row + shared | row - shared) & whole
        yield row


def _lengths(a: list[str], b: list[str]) -> np.ndarray:
    """The most lines that ``a`` shares with each beginning of ``b``."""
    row = 0
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.append(0, (1 - bits.astype(np.int64)).cumsum())


def common_lines(a: list[str], b: list[str], max_cells: int = MAX_CELLS) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of as many equal lines as both have in the same order."""
    first, last = 0, 0
    while first < min(len(a), len(b)) and a[first] == b[first]:
        first += 1
    while last < min(len(a), len(b)) - first and a[-1 - last] == b[-1 - last]:
        last += 1
    inner_a, inner_b = a[first: len(a) - last], b[first: len(b) - last]
    inner: list[tuple[int, int]] = []
    if inner_a and inner_b and len(inner_a) > 1 and len(inner_a) * len(inner_b) > max_cells:
        half = len(inner_a) // 2
        ahead, back = _lengths(inner_a[:half], inner_b), _lengths(inner_a[half:][::-1], inner_b[::-1])[::-1]
        cut = int((ahead + back).argmax())
        inner = common_lines(inner_a[:half], inner_b[:cut], max_cells)
        inner += [(i + half, j + cut) for i, j in common_lines(inner_a[half:], inner_b[cut:], max_cells)]
    elif inner_a and inner_b:
        rows = list(_rows(inner_a, inner_b))
        i, j = len(inner_a), len(inner_b)
        while i and j:
            if rows[i - 1] >> (j - 1) & 1:
                j -= 1
            elif i > 1 and not rows[i - 2] >> (j - 1) & 1:
                i -= 1
            else:
                i, j = i - 1, j - 1
                inner.append((i, j))
        inner.reverse()
    return ([(i, i) for i in range(first)] + [(i + first, j + first) for i, j in inner]
            + [(len(a) - k, len(b) - k) for k in range(last, 0, -1)])


def merged_changes(before: list[str], after: list[str]) -> list[str]:
    """Both versions in one list: ``' '``, ``'-'`` or ``'+'`` before lines that stayed, went or came."""
    changes, i, j = [], 0, 0
    for kept_i, kept_j in [*common_lines(before, after), (len(before), len(after))]:
        changes += ["-" + line for line in before[i:kept_i]] + ["+" + line for line in after[j:kept_j]]
        if kept_i < len(before):
            changes.append(" " + before[kept_i])
        i, j = kept_i + 1, kept_j + 1
    return changes


def previous_versions(versions: DataFrame) -> DataFrame:
    """``versions (src_file, modified)``, distinct, with the time of the path's latest
    earlier version as ``previous``; first versions are left out. Times are first
    compared within a day and then between days, so that no task sorts all
    versions of a path that is crawled very often."""
    day = F.to_date("modified")
    dated = versions.select("src_file", "modified", day.alias("day"))
    days = dated.groupBy("src_file", "day").agg(F.max("modified").alias("last"))
    before = F.expr("lag(last) OVER (PARTITION BY src_file ORDER BY day)")
    within = F.expr("lag(modified) OVER (PARTITION BY src_file, day ORDER BY modified)")
    joined = dated.withColumn("within", within).join(days.select("src_file", "day", before.alias("before")), ["src_file", "day"])
    return joined.select("src_file", "modified", F.coalesce("within", "before").alias("previous")).where("previous IS NOT NULL")


def revisions(texts: DataFrame) -> DataFrame:
    """For ``texts (src_file, modified, lines)``, one row for each version: what changed
    against the version before. First versions have no row."""
    pairs = previous_versions(texts.select("src_file", "modified"))
    earlier = texts.select("src_file", F.col("modified").alias("previous"), F.col("lines").alias("before"))

    @pandas_udf("array<string>")
    def changes(before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([merged_changes(list(a), list(b)) for a, b in zip(before, after)])

    merged = (pairs.join(earlier, ["src_file", "previous"]).join(texts, ["src_file", "modified"])
              .select("src_file", "modified", "previous", changes("before", "lines").alias("changes")))
    number = lambda sign: F.size(F.filter("changes", lambda c: c.startswith(sign))).cast("bigint")
    return merged.select("src_file", "modified", "previous", number(" ").alias("kept"), number("-").alias("removed"), number("+").alias("added"), "changes")


# Python workers unpickle these functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
