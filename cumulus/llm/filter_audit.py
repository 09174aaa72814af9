"""Audit how text filters interact: what each one removes in every order, and its fair share.

A document's failures are a set of filters.  Counting documents by that set
gives the removals of every coalition of filters, and those tables answer
everything else: a step's count is the difference of two coalitions, and a
filter's Shapley value is the exact solution of the kernel-weighted least
squares fit of the coalition table by one number per filter, constrained to add
up to what all filters remove together.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import saved

#: The filters by letter; filter i is bit i of a document's failures and of a coalition.
FILTERS = "ABCDE"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_EVERY = (1 << len(FILTERS)) - 1


def own_failures(text: Column) -> Column:
    """Bits of the filters that a text fails by itself; null counts as empty.

    A: under 100 words.  B: under 80 % of the words are distinct.  C: over 10 %
    of the characters are A-Z.  D: it holds one of ``# $ % & * |``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    n = F.size(words)
    fails = (
        n < 100,
        100 * F.size(F.array_distinct(words)) < 80 * n,
        100 * (F.length(text) - F.length(F.translate(text, UPPER, ""))) > 10 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    )
    return sum(F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails))


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` of every document, ``failed`` with the bit of filter E.

    E fails where a smaller ``doc_id`` has the same text; a document without an
    id never fails it.
    """
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        own_failures(F.col("text")).alias("own"),
        F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b")).alias("same"),
    )
    facts = saved(facts, "filter_facts")
    first = facts.groupBy("same").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    named = facts.where("doc_id IS NOT NULL").join(first, ["same", "doc_id"], "left").join(marked, "doc_id", "left")
    nameless = facts.where("doc_id IS NULL").withColumn("first", F.lit(True))
    again = F.when(F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return named.unionByName(nameless, allowMissingColumns=True).select(
        "part", (F.col("own") + again).alias("failed"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )


def coalition_removals(failed: DataFrame) -> DataFrame:
    """Per part, ``n_docs`` and the documents, good ones and toxic ones that every coalition removes.

    ``removed``, ``good`` and ``toxic`` are arrays of 32 counts; the place in
    the array is the coalition's bits.
    """
    counts = failed.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("removed"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    def table(column: str) -> Column:
        caught = [F.sum(F.when(F.col("failed").bitwiseAND(F.lit(who)) != 0, F.col(column)).otherwise(0)) for who in range(_EVERY + 1)]
        return F.array(*caught).alias(column)

    return counts.groupBy("part").agg(F.sum("removed").alias("n_docs"), *map(table, ("removed", "good", "toxic")))


def shapley_weights(players: int = len(FILTERS)) -> list[list[Fraction]]:
    """``weights[i][s]``: how coalition ``s`` counts in the Shapley value of player ``i``.

    Minimises the squared error over all proper coalitions, each weighted by
    the Shapley kernel, with the values constrained to add up to that of the
    full coalition.  The bordered normal equations are solved in rationals for
    all coalition values at once.
    """
    full = (1 << players) - 1
    inside = lambda s: [s >> i & 1 for i in range(players)]
    rows = [[Fraction(0)] * (players + 1 + full + 1) for _ in range(players + 1)]
    for s in range(1, full):
        size = s.bit_count()
        kernel = Fraction(players - 1, comb(players, size) * size * (players - size))
        for i, own in enumerate(inside(s)):
            if own:
                rows[i][players + 1 + s] += kernel
                for j, other in enumerate(inside(s)):
                    rows[i][j] += kernel * other
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][players + 1 + full] = Fraction(1)
    for i in range(players + 1):  # Gauss-Jordan elimination
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[players + 1 :] for row in rows[:players]]


def _steps() -> list[dict]:
    """Every order's steps: the filter's place in ``FILTERS`` and the coalition that went before."""
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[j] for j in order), "step": step, "i": i, "before": before})
            before |= 1 << i
    return steps


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each of the 120 orders, per language.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality,
    toxic``; other columns are ignored.  ``part`` is the language, null as the
    empty string.  Documents without a label are neither good nor toxic; of
    several labels of an id any counts.  ``shapley`` is the filter's removals
    added up over all orders, a whole number.  An empty table gives no rows.
    """
    orders = factorial(len(FILTERS))
    shares = []
    for weights in shapley_weights():
        whole = [int(orders * weight) for weight in weights]
        shares.append(sum((F.get("removed", F.lit(s)) * weight for s, weight in enumerate(whole) if weight), F.lit(0).cast("long")))
    steps = F.from_json(F.lit(json.dumps(_steps())), "array<struct<filter_order:string,step:int,i:int,before:int>>")
    tables = coalition_removals(failures(docs, labels)).withColumn("shares", F.array(*shares))
    rows = tables.select("*", F.explode(steps).alias("at")).select("*", "at.*").withColumn("own", F.expr("shiftleft(1, i)"))
    after = F.col("before").bitwiseOR(F.col("own"))
    gain = lambda table: F.get(table, after) - F.get(table, F.col("before"))
    return rows.select(
        "part",
        "filter_order",
        "step",
        (F.col("n_docs") - F.get("removed", after)).alias("kept"),
        gain("removed").alias("removed"),
        (F.get("removed", F.col("own")) - gain("removed")).alias("redundant"),
        (F.get("removed", F.lit(_EVERY)) - F.get("removed", _EVERY - F.col("own"))).alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        F.get("shares", F.col("i")).alias("shapley"),
    )
