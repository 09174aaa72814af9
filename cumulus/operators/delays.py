"""How long after the cases their outcomes are reported, and what share of cases ends in each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.series import repair_dips
from cumulus.operators.updates import series_arrays_from_long

OUTCOMES = {"recovered": "dimessi_guariti", "died": "deceduti"}
WEEK, LONGEST = 7, 42


def best_delay(cases: np.ndarray, outcome: np.ndarray, longest: int = LONGEST) -> tuple[int, float, float] | None:
    """Delay in days, correlation and share for two cumulative series of the same days.

    The outcome's increase over seven days is compared with that of the cases
    0 to ``longest`` days earlier, always on the same days of the outcome.  Of
    correlations that are all but equal the shortest delay counts.  ``None`` if
    no correlation is defined.
    """
    days = len(outcome) - WEEK - longest
    if days < 2:
        return None
    ended, fallen_ill = outcome[WEEK:] - outcome[:-WEEK], cases[WEEK:] - cases[:-WEEK]
    ended = ended[longest:]
    pairs = np.stack([fallen_ill[longest - delay : longest - delay + days] for delay in range(longest + 1)])
    a, b = ended - ended.mean(), pairs - pairs.mean(axis=1, keepdims=True)
    moves = (np.ptp(pairs, axis=1) > 0) & (np.ptp(ended) > 0)
    if not moves.any():
        return None
    found = np.full(longest + 1, -np.inf)
    found[moves] = (b[moves] @ a) / np.sqrt((b[moves] ** 2).sum(axis=1) * (a @ a))
    delay = int(np.argmax(found >= found.max() - 1e-9))
    return delay, float(found[delay]), float(ended.sum() / pairs[delay].sum())


def outcome_delays_of(latest: DataFrame) -> DataFrame:
    """``stato, outcome, delay_days, correlation, share`` from one bulletin per area and day.

    A day without a value takes the one before it, or 0, and falls are repaired.
    Areas whose history is too short or does not move give no row.
    """
    counters = ["totale_casi", *OUTCOMES.values()]
    values = F.array(*(F.struct(F.lit(c).alias("counter"), F.col(c).cast("double").alias("value")) for c in counters))
    long = latest.select("stato", "day", F.inline(values))
    series = series_arrays_from_long(long, ["stato", "counter"])
    repaired = series.withColumn("series_values", F.transform("series_values", lambda v: F.coalesce(v, F.lit(0.0)))).select(
        "stato", "counter", repair_dips("series_values").alias("repaired")
    )
    areas = repaired.groupBy("stato").agg(*(F.max(F.when(F.col("counter") == c, F.col("repaired"))).alias(c) for c in counters))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for area in batch.to_dict("records"):
                for outcome, counter in OUTCOMES.items():
                    if best := best_delay(np.asarray(area["totale_casi"]), np.asarray(area[counter])):
                        found.append((area["stato"], outcome, *best))
            yield pd.DataFrame(found, columns=["stato", "outcome", "delay_days", "correlation", "share"])

    return areas.mapInPandas(compare, "stato string, outcome string, delay_days int, correlation double, share double")
