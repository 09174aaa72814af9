"""The filter audit against filters that are applied one after another."""

import re
from collections import Counter
from fractions import Fraction
from itertools import permutations
from math import factorial

from cumulus.llm.filter_audit import audit_filters, shapley_weights


def rows_to_filter():
    # texts made up for the test: short, repetitive, upper-case, with symbols, and copies of each
    texts = ["w%d " * 120 % tuple(range(120)), "same " * 130, "few words", "ABC DEF", "", None, " \t\n", "A" * 40 + " " + "x y z " * 50, "é%d " * 110 % tuple(range(110)) + "$"]
    rows = []
    for i in range(120):
        rows.append((i, texts[i * i % 9] if i % 3 else f"{texts[i % 5]} {i}", ["en", "de", None, ""][i % 4], "own"))
    return rows + [(None, "few words", "en", "own"), (5, "few words", "en", "own"), (5, "few words", "en", "own")]


def fails(rows):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        flags = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text))]
        out.append({f for f, flag in zip("ABCD", flags) if flag} | ({"E"} if doc_id is not None and doc_id > first[text] else set()))
    return out


def test_every_order_matches_filters_applied_in_turn(spark):
    rows = rows_to_filter()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 120, 2)] + [(3, None, 1), (None, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, removed string").repartition(3)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected, shares = {}, Counter()
    for part in ("en", "de", ""):
        docs_of = [(row[0], failed) for row, failed in zip(rows, fails(rows)) if (row[2] or "") == part]
        for order in permutations("ABCDE"):
            left = docs_of
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shares[part, f] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in d[1] for d in docs_of) - len(gone), sum(d[1] == {f} for d in docs_of),
                    sum(d[0] in good for d in gone if d[0] is not None), sum(d[0] in toxic for d in gone if d[0] is not None),
                )
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for r in found} == expected
    assert len(found) == 3 * 120 * 5
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in found)


def test_least_squares_gives_shapley_weights():
    for i, weights in enumerate(shapley_weights()):
        for s, weight in enumerate(weights):
            size, inside = s.bit_count(), s >> i & 1
            exact = Fraction(factorial(size - 1) * factorial(5 - size), 120) if inside else -Fraction(factorial(size) * factorial(4 - size), 120)
            assert weight == exact or s == 0


def test_an_empty_table_gives_no_rows(spark, no_docs):
    assert audit_filters(no_docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
