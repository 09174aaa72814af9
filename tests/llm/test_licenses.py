"""The join of text blocks with licence notices against a plain comparison of all of them."""

from __future__ import annotations

import random
import re

from cumulus.llm import licenses


def _words(line: str) -> set[str]:
    return set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line.lower()))


def test_wrapped_notices_are_found(spark):
    # the texts are made up for the test
    rows = [
        (1, "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software"),
        (2, "Permission is hereby granted, free of charge,\n * to any person obtaining\n * a copy of this software"),
        (3, "Permission is hereby granted, free of charge,\n\n\n\nto any person obtaining a copy of this software"),
    ]
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["mit"], 2: ["mit"], 3: []}


def test_notice_join_finds_what_comparing_every_block_finds(spark):
    rng, rows = random.Random(7), [(0, None), (1, ""), (2, "\n\n"), (3, " ".join(words for _, words in licenses.NOTICES))]
    for doc in range(4, 200):
        words = rng.choice(licenses.NOTICES)[1].split()
        words = [w.upper() if rng.random() < 0.1 else w for w in words if rng.random() > 0.04]
        for _ in range(rng.randrange(6)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["the", "plain", "license", "naïve", "of"]))
        rows.append((doc, "".join(w + rng.choice([" "] * 6 + [", ", "\n"]) for w in words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {}
    for doc, text in rows:
        lines, best = [_words(line) for line in (text or "").split("\n")], {}
        for at in range(len(lines)):
            block = set().union(*lines[at : at + licenses.BLOCK_LINES])
            for label, notice in licenses.NOTICES:
                share = len(block & set(notice.split())) / len(set(notice.split()))
                if share >= 0.92:
                    best[label] = max(best.get(label, 0), share)
        expected[doc] = (sorted(best), max(best.values(), default=0))
    found = licenses.scan_licenses(docs, phrases={"no such phrase": "none"}).collect()
    assert {r.doc_id: (r.labels, r.score) for r in found} == expected
    assert sum(bool(labels) for labels, _ in expected.values()) > 50
