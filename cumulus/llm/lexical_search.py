"""Rank all documents for a set of query texts by shared terms.

The queries' terms are dealt to owners, the rarest terms to the first one, so
that every owner has about as many postings.  Documents lie in blocks.  A
bundle of queries visits the owners in turn: its sparse scores of a block's
documents are cogrouped with the owner's postings of that block and gain the
owner's contributions.  Scores that can no longer reach a query's best
documents are left behind on the way, which never changes the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.frames import saved

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
#: Documents of a block and queries of a bundle: the size of one table of scores.
BLOCK, BUNDLE = 4096, 256
#: Queries of one pass over the documents; their terms are sent to every executor.
PASS = 8 * BUNDLE
#: Stands for a missing id, which ranks last among equal scores.
_NO_ID = (1 << 63) - 1
_SCORES = "block long, row long, doc_id long, query long, score long"


def terms(text: str | None) -> list[str]:
    """The terms of a text in order: runs of letters and digits, with only A-Z lower-cased."""
    return TERM.findall((text or "").translate(_LOWER))


def count_terms(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``block, row, doc_id, n, found`` of every document that has terms.

    ``n`` counts all its terms with repeats; ``terms`` and ``tfs`` list those of
    the vocabulary and how often they occur.  Each ``BLOCK`` documents that a
    task reads are a block, and ``row`` is the place in it.
    """
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, seen, first = known.value, 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                if words:
                    found = [(ids[word], tf) for word, tf in Counter(words).items() if word in ids]
                    rows.append((first + seen // BLOCK, seen % BLOCK, doc_id, len(words), [t for t, _ in found], [tf for _, tf in found]))
                    seen += 1
            yield pd.DataFrame(rows, columns=["block", "row", "doc_id", "n", "terms", "tfs"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    return rows.mapInPandas(count, "block long, row long, doc_id long, n long, terms array<int>, tfs array<int>")


def postings_of(counted: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """``block, row, doc_id, term, gain``: what each unit of a term's weight adds to the document's score."""
    rows = counted.select("block", "row", "doc_id", "n", F.explode(F.arrays_zip("terms", "tfs")).alias("t")).select("*", "t.*")
    length = f"(100 - 90 + (90 * n * {n_docs}L) div {n_terms}L)"
    gain = F.expr(f"(1000000000L * tfs) div (1000L * tfs + 8 * {length})")
    return rows.select("block", "row", "doc_id", F.col("terms").alias("term"), gain.alias("gain"))


def deal_terms(postings: DataFrame, n_docs: int, owners: int) -> pd.DataFrame:
    """``term, df, best, weight, owner`` of the vocabulary terms that occur; ``best`` is a term's largest gain."""
    counts = postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("gain").alias("best"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight")
    table = counts.select("*", weight).toPandas().sort_values(["df", "term"], ignore_index=True)
    before = table["df"].cumsum() - table["df"]
    return table.assign(owner=before * owners // max(1, table["df"].sum()))


def _visit(asked: list[dict[int, np.ndarray]], weights: dict[int, int], rest: np.ndarray, reached: np.ndarray, top: int) -> Callable:
    """The function that adds an owner's contributions to a block's scores.

    ``asked`` has for every bundle the queries that hold a term; ``rest`` is the
    most that later owners can still add to a query's scores, and ``reached``
    what its ``top``-th document has already.
    """
    none = np.empty(0, np.int64)

    def add(held: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        both = pd.concat([held[["block", "row", "doc_id"]], postings[["block", "row", "doc_id"]]])
        rows, first = np.unique(both["row"], return_index=True)
        doc_ids, block = both["doc_id"].to_numpy()[first], both["block"].iloc[0]
        place = np.searchsorted(rows, postings["row"])
        points = postings["gain"].to_numpy() * np.array([weights[t] for t in postings["term"]], np.int64)
        held_query, held_place, held_score = held["query"].to_numpy(), np.searchsorted(rows, held["row"]), held["score"].to_numpy()
        out = []
        for bundle, queries in enumerate(asked):
            low, high = bundle * BUNDLE, min((bundle + 1) * BUNDLE, len(rest))
            scores = np.zeros((high - low, len(rows)), np.int64)
            mine = (held_query >= low) & (held_query < high)
            scores[held_query[mine] - low, held_place[mine]] = held_score[mine]
            who = [queries.get(t, none) for t in postings["term"]]
            times = np.array([len(w) for w in who], np.int64)
            if times.any():
                np.add.at(scores, (np.concatenate(who), np.repeat(place, times)), np.repeat(points, times))
            least = reached[low:high]
            if len(rows) > top:
                least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top])
            query, at = np.nonzero((scores > 0) & (scores >= (least - rest[low:high])[:, None]))
            out.append(pd.DataFrame({"block": block, "row": rows[at], "doc_id": doc_ids[at], "query": query + low, "score": scores[query, at]}))
        return pd.concat(out)

    return add


def _best(scores: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "block", "row")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, queries: list[set[str]], top: int = 10, owners: int = 4) -> DataFrame:
    """``query, rank, doc_id, score`` of the ``top`` documents of each set of terms; ``query`` is its place in the list."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    counted = saved(count_terms(docs, vocabulary), "term_counts")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    scores = spark.createDataFrame([], _SCORES)
    if n_docs:
        postings = postings_of(counted, n_docs, n_terms)
        table = deal_terms(postings, n_docs, owners)
        asked: list[dict[int, list[int]]] = [{} for _ in range(0, len(queries), BUNDLE)]
        for i, query in enumerate(queries):
            for term in query:
                asked[i // BUNDLE].setdefault(vocabulary[term], []).append(i % BUNDLE)
        asked = [{term: np.array(who) for term, who in bundle.items()} for bundle in asked]
        rest, reached = np.zeros(len(queries), np.int64), np.zeros(len(queries), np.int64)

        def can_add(row, sign: int) -> None:
            for bundle, who in enumerate(asked):
                rest[bundle * BUNDLE + who.get(row.term, np.empty(0, np.int64))] += sign * row.weight * row.best

        for row in table.itertuples():
            can_add(row, 1)
        for owner, own in table.groupby("owner"):
            for row in own.itertuples():
                can_add(row, -1)
            weights = dict(zip(own["term"].tolist(), own["weight"].tolist()))
            owned = postings.join(F.broadcast(spark.createDataFrame(own[["term"]])), "term")
            visit = _visit(asked, weights, rest.copy(), reached.copy(), top)
            scores = saved(scores.groupBy("block").cogroup(owned.groupBy("block")).applyInPandas(visit, _SCORES), "query_scores")
            for row in _best(scores, top).where(F.col("rank") == top).collect():  # one row a query
                reached[row["query"]] = row["score"]
    return _best(scores, top).select("query", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents for every item.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored.  A term's weight falls with the number of documents
    that hold it, its contribution grows with its count and falls with the
    document's length.  Only scores above 0 count; equal scores go by ascending
    ``doc_id``, missing ids last.  Repeated rows are documents of their own;
    texts of one ``item_id`` are one item.  Null or term-less texts match
    nothing.  Items are read in passes of ``PASS``, each over all documents.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    ids: list = []
    queries: list[set[str]] = []

    def run() -> DataFrame:
        names = spark.createDataFrame(list(enumerate(ids)), f"query long, item_id {kind}")
        return found.unionByName(rank_documents(docs, queries, top).join(F.broadcast(names), "query").drop("query"))

    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator()
    for item_id, same in groupby(rows, lambda row: row["item_id"]):
        ids.append(item_id)
        queries.append({term for row in same for term in terms(row["text"])})
        if len(ids) == PASS:
            found, ids, queries = run(), [], []
    return run() if ids else found
