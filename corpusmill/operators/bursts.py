"""Periods in which something is unusually frequent, by a two-state automaton.

After Kleinberg (2002): on each day an event happens at its usual rate or at
twice that rate. A day costs the more the less likely its counts are at the
chosen rate, and every start of a burst costs extra. The cheapest row of states wins.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Costs that differ by less than this share are equal.
SAME = 1e-12


def burst_runs(sizes: list[int], hits: list[int]) -> list[tuple[int, int, int, float]]:
    """``(first, last, hits, strength)`` of each burst, by day number: of ``sizes`` items
    a day, ``hits`` have the event. Of equally cheap rows of states, one with the fewest burst days is taken."""
    rate = sum(hits) / sum(sizes) if sum(sizes) else 0.0
    if not 0 < rate < 0.5:
        return []
    price = lambda q: [-(r * math.log(q) + (d - r) * math.log(1 - q)) for d, r in zip(sizes, hits)]
    usual, doubled, start = price(rate), price(2 * rate), math.log(len(sizes))

    def better(a: tuple[float, int], b: tuple[float, int]) -> bool:
        return a[1] < b[1] if math.isclose(a[0], b[0], rel_tol=SAME, abs_tol=SAME) else a[0] < b[0]

    calm, burst, steps = (0.0, 0), (math.inf, 0), []  # cost and burst days so far
    for low, high in zip(usual, doubled):
        begun = (calm[0] + start, calm[1])
        goes_on, ends = better(burst, begun), better(burst, calm)
        steps.append((ends, goes_on))
        best, kept = burst if ends else calm, burst if goes_on else begun
        calm, burst = (best[0] + low, best[1]), (kept[0] + high, kept[1] + 1)
    state, states = better(burst, calm), []
    for ends, goes_on in reversed(steps):
        states.append(state)
        state = goes_on if state else ends
    states.reverse()
    runs, first = [], 0
    for day, state in enumerate([*states, False]):
        if state and not (day and states[day - 1]):
            first = day
        if not state and day and states[day - 1]:
            runs.append((first, day - 1, sum(hits[first:day]), sum(usual[first:day]) - sum(doubled[first:day])))
    return runs


def find_bursts(mentions: DataFrame, totals: DataFrame) -> DataFrame:
    """``(term, first_day, last_day, mentions, strength)`` from ``mentions (term, day,
    mentions)`` and ``totals (day, texts)``, which lists every day that has texts.
    Only the days are sent to all tasks."""
    days = sorted((r["day"], r["texts"]) for r in totals.select("day", "texts").collect())
    place, sizes = {day: i for i, (day, _) in enumerate(days)}, [n for _, n in days]
    shipped = mentions.sparkSession.sparkContext.broadcast(([day for day, _ in days], place, sizes))

    @pandas_udf("array<struct<first_day: date, last_day: date, mentions: bigint, strength: double>>")
    def search(own_days: pd.Series, counts: pd.Series) -> pd.Series:
        dates, index, whole = shipped.value
        out = []
        for on, times in zip(own_days, counts):
            hits = [0] * len(whole)
            for day, n in zip(on, times):
                hits[index[day]] = int(n)
            out.append([(dates[a], dates[b], n, strength) for a, b, n, strength in burst_runs(whole, hits)])
        return pd.Series(out)

    by_term = mentions.groupBy("term").agg(F.collect_list(F.struct("day", "mentions")).alias("_days"))
    runs = by_term.select("term", F.explode(search("_days.day", "_days.mentions")).alias("run"))
    return runs.select("term", "run.*")


# Python workers unpickle these functions by value, so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
