"""Lexical search against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from cumulus.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lowered(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items):
    docs = [(doc_id, Counter(lowered(text))) for doc_id, text in docs]
    docs = [(doc_id, counts) for doc_id, counts in docs if counts]
    n_docs, n_terms = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(term for _, counts in docs for term in counts)
    out = set()
    for item_id, text in items:
        ranked = []
        for doc_id, counts in docs:
            m = 100 - 90 + (90 * sum(counts.values()) * n_docs) // n_terms
            score = 0
            for term in set(lowered(text)) & set(counts):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * ((1000000000 * counts[term]) // (1000 * counts[term] + 8 * m))
            if score:
                ranked.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(ranked)[:10], 1)}
    return out


@pytest.mark.parametrize("block, bundle", [(4096, 256), (7, 3)])
def test_ranks_match_scoring_everything(spark, odd_docs, monkeypatch, block, bundle):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "BUNDLE", bundle)
    monkeypatch.setattr(lexical_search, "PASS", 3 * bundle)
    docs = [(r.doc_id, r.text) for r in odd_docs.collect() if r.doc_id is not None] + [(400 + i, f"Élan {'rare ' * i}THE end{i % 3}") for i in range(30)]
    items = [(i, " ".join(docs[i][1].split()[3 : 5 + i])) for i in range(12)] + [(20, "élan RARE end1"), (21, None), (22, "nowhere found"), (23, "the the")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in found} == by_hand(docs, items)
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})


def test_repeated_rows_and_missing_ids_are_documents(spark):
    docs = spark.createDataFrame([(None, "oak"), (3, "oak"), (3, "oak"), (1, "elm"), (2, None)], "doc_id long, text string")
    found = lexical_search.search(docs, spark.createDataFrame([(0, "oak"), (0, "elm")], "item_id int, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [1, 3, 3, None]


def test_empty_tables_give_no_rows(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "the river")], "item_id int, text string")
    assert lexical_search.search(no_docs, items).count() == 0
    assert lexical_search.search(odd_docs, items.limit(0)).count() == 0
