"""Quality rules: fixed limits and robust multivariate outliers per language and source.

Each document becomes a vector of transformed text statistics.  For each
language and source the minimum-covariance-determinant estimate of their
centre and spread is found by concentration steps: keep the share of documents
nearest to the current centre, estimate again from these, repeat.  Documents far
from the centre by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import saved, saved_side
from cumulus.llm.wordhash import rolling, slices, word_hashes

REPEAT_WINDOW = 8
_WHITE, _SYMBOL, _TAIL, _UPPER, _DIGIT = (np.zeros(256, np.int64) for _ in range(5))
_WHITE[[9, 10, 11, 12, 13, 32]] = 1
_SYMBOL[list(b"#*$%&|<>")] = 1
_TAIL[0x80:0xC0] = 1
_UPPER[ord("A") : ord("Z") + 1] = 1
_DIGIT[ord("0") : ord("9") + 1] = 1

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_digits"]
#: Smallest standard deviation taken for each feature, in its own unit: what is all but constant in a group must not turn slight differences into outliers.
FEATURES = {"word_length": 0.05, "symbols": 0.1, "upper": 0.1, "digits": 0.1, "repeats": 0.1}


def _repeated(own: np.ndarray, words: int) -> int:
    """How many of a text's words lie in windows whose hash occurs twice or more in ``own``."""
    ordered = np.sort(own)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(own, twice))
    edges = np.zeros(words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    return int((np.cumsum(edges)[:words] > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def count_texts(texts: list[bytes]) -> pd.DataFrame:
    """The columns ``COUNTS`` for whole texts."""
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    per_text = lambda table: np.add.reduceat(table[raw], begins)
    words, counts = word_hashes(texts, lower=False)
    windows = rolling(words, REPEAT_WINDOW)
    repeated, distinct, at = [], [], 0
    for n in counts.tolist():
        repeated.append(_repeated(windows[at : at + n - REPEAT_WINDOW + 1], n) if n > REPEAT_WINDOW else 0)
        distinct.append(len(np.unique(words[at : at + n])))
        at += n
    return pd.DataFrame(
        {
            "n_words": counts,
            "word_chars": per_text(1 - _WHITE - _TAIL),
            "n_symbols": per_text(_SYMBOL),
            "n_dup_lines": [_repeated_lines(t) for t in texts],
            "n_repeat_words": repeated,
            "n_distinct_words": distinct,
            "n_upper": per_text(_UPPER),
            "n_digits": per_text(_DIGIT),
        }
    )


def _row() -> Column:
    return F.xxhash64("doc_id", "lang", "source", "text").alias("row")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the ``row`` they belong to, and the counts of every whole text; a null text counts as empty."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [count_texts(part) for part in slices(batch.pop("text"))]
            if parts:
                yield pd.concat([batch.reset_index(drop=True), pd.concat(parts, ignore_index=True)], axis=1)

    rows = docs.select("doc_id", "lang", "source", _row(), "text")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInPandas(count, f"{kept}, " + ", ".join(f"{c} long" for c in COUNTS))


def _features() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "upper": F.sqrt(F.col("n_upper") / chars),
        "digits": F.sqrt(F.col("n_digits") / chars),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _chi2(z: float) -> float:
    """The chi-square value, for as many degrees as there are features, at normal deviate ``z``."""
    n = len(FEATURES)
    return n * (1 - 2 / (9 * n) + z * (2 / (9 * n)) ** 0.5) ** 3


def _distance() -> Column:
    """Squared Mahalanobis distance from ``centre`` under the inverse covariance ``inverse``."""
    away = [F.col(name) - F.col("centre")[i] for i, name in enumerate(FEATURES)]
    n = len(away)
    return sum(away[i] * away[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n))


def _invert(moments: DataFrame) -> DataFrame:
    """``centre`` and ``inverse`` per group from the rows' sums, with the smallest deviations put in."""
    n, floor = len(FEATURES), np.square(list(FEATURES.values()))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            centres, inverses = [], []
            for count, sums, products in zip(batch["n"], batch["sums"], batch["products"]):
                centre = np.array(sums) / count
                spread = np.array(products).reshape(n, n) / count - np.outer(centre, centre)
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(spread + np.diag(floor)).ravel().tolist())
            yield pd.DataFrame({"team": batch["team"], "centre": centres, "inverse": inverses})

    return moments.mapInPandas(invert, "team string, centre array<double>, inverse array<double>")


def robust_distances(stats: DataFrame, keep: float = 0.75, steps: int = 3, min_group: int = 200) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance, to rows with ``lang, source`` and counts.

    ``keep`` is the share of each group that the estimate rests on.  Languages
    and sources with fewer than ``min_group`` documents are judged together.
    Null is a language or source like others.
    """
    name = F.to_json(F.struct("lang", "source"))
    rows = saved(stats.withColumns({"_team": name, **_features()}), "text_statistics")
    large = rows.groupBy("_team").count().where(F.col("count") >= min_group).select("_team", F.col("_team").alias("team"))
    rows = saved(rows.join(saved_side(large, "quality_teams"), "_team", "left").withColumn("team", F.coalesce("team", F.lit("rest"))).drop("_team"), "quality_features")

    names = list(FEATURES)
    middle = rows.groupBy("team").agg(*(F.percentile_approx(c, 0.5).alias(c) for c in names))
    floors = F.array(*(F.lit(1 / FEATURES[a] ** 2 if a == b else 0.0) for a in names for b in names))
    estimate = saved_side(middle.select("team", F.array(*names).alias("centre"), floors.alias("inverse")), "quality_estimates")
    for _ in range(steps):
        near = rows.join(estimate, "team").withColumn("d", _distance())
        limit = near.groupBy("team").agg(F.percentile_approx("d", keep).alias("limit"))
        chosen = near.join(saved_side(limit, "quality_limits"), "team").where("d <= limit")
        moments = chosen.groupBy("team").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*(F.sum(c) for c in names)).alias("sums"),
            F.array(*(F.sum(F.col(a) * F.col(b)) for a in names for b in names)).alias("products"),
        )
        estimate = saved_side(_invert(moments), "quality_estimates")
    near = rows.join(estimate, "team").withColumn("d", _distance())
    # the nearest rows alone understate the spread: scale so that the middle distance is as expected
    scale = near.groupBy("team").agg((F.greatest(F.percentile_approx("d", 0.5) / _chi2(0.0), F.lit(1.0))).alias("scale"))
    return near.join(saved_side(scale, "quality_scales"), "team").withColumn("distance", F.col("d") / F.col("scale")).drop("team", "centre", "inverse", "d", "scale", *names)


def judge_quality(docs: DataFrame, deviate: float = 6.0) -> DataFrame:
    """Decide for every document whether it is kept.

    Returns ``doc_id, lang, source, row``, the counts, ``distance``,
    ``base_failed`` and ``kept``.  Texts of fewer than 20 words, or with more
    than 30 % of their words in repeated eight-word windows, fail at once; of the others those go
    whose distance is beyond the chi-square value at normal deviate
    ``deviate``: at 6, one in a billion texts whose statistics vary normally
    would go.  Null texts count as empty and fail.  An empty table gives an
    empty one; repeated rows are judged alike.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = robust_distances(text_statistics(docs)).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= _chi2(deviate)))


def drop_poor(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    kept = judge_quality(docs).where("kept").select("row").distinct()
    whole = docs.select(F.struct("*").alias("doc"), _row().alias("row"))
    return whole.join(kept, "row", "left_semi").select("doc.*")
