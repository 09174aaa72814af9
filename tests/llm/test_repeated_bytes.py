"""Repeated bytes against a search for every string, and suffix arrays against sorting."""

import random

import numpy as np
import pytest

from cumulus.llm import repeated_bytes
from cumulus.llm.suffixes import common_prefixes, suffix_array


def by_hand(texts, length):
    """Per text: the bytes that stay and the number of gaps."""
    data = [(text or "").encode() for text in texts]
    places = {}
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places.setdefault(text[at : at + length], []).append((i, at))
    gone = [np.zeros(len(text) + 2, bool) for text in data]
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            gone[i][at + 1 : at + length + 1] = True
    return [(bytes(np.frombuffer(t, np.uint8)[~g[1:-1]]), int((g[1:] & ~g[:-1]).sum())) for t, g in zip(data, gone)]


def passages():
    # texts made up for the test
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé \n") for _ in range(rng.randint(2, 9)))
    prose = lambda n: "".join(word() for _ in range(n))
    common, long = prose(60), prose(900)
    texts = [None, "", "short", "short", "x" * 199, "x" * 199, "y" * 260, "ab" * 300, "z" * 200, "z" * 200]
    texts += [prose(rng.randint(1, 30)) + common + prose(rng.randint(1, 30)) for _ in range(60)]
    texts += [long] * 3 + [long[:900] + "!" + long[901:], long[400:2000], long[100:299], long[100:300] + "é", prose(400) + long[-250:] + prose(40) + long[-250:]]
    return texts + [prose(200) for _ in range(20)]


@pytest.mark.parametrize("part, runs, shard", [(1 << 20, 4096, 1 << 21), (1500, 7, 3000)])
def test_every_repeated_string_goes(spark, monkeypatch, part, runs, shard):
    monkeypatch.setattr(repeated_bytes, "PART", part)
    monkeypatch.setattr(repeated_bytes, "RUNS", runs)
    monkeypatch.setattr(repeated_bytes, "SHARD", shard)
    texts = passages()
    docs = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, a string").repartition(5)
    found = {r.doc_id: r for r in repeated_bytes.drop_repeated_bytes(docs).collect()}
    expected = by_hand(texts, 200)
    for i, (kept, gaps) in enumerate(expected):
        n = len((texts[i] or "").encode())
        assert (bytes(found[i].kept), found[i].n_spans, found[i].n_bytes, found[i].n_removed, found[i].a) == (kept, gaps, n, n - len(kept), "own"), i
    assert len(found) == len(texts)


def test_repeated_rows_are_copies_and_an_empty_table_is_empty(spark, no_docs):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "w" + text), (None, None)], "doc_id long, text string")
    assert sorted(bytes(r.kept) for r in repeated_bytes.drop_repeated_bytes(docs).collect()) == [b"", b"", b"", b"w"]
    assert repeated_bytes.drop_repeated_bytes(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_and_common_prefixes(seed):
    rng = np.random.RandomState(seed)
    texts = [bytes(rng.choice([97, 98], rng.randint(1, 80), p=[0.9, 0.1]).astype(np.uint8)) * rng.randint(1, 4) + b"\xff" for _ in range(12)]
    data, depth = b"".join(texts), 30
    order = suffix_array(np.frombuffer(data, np.uint8))
    assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    heads = [data[i : i + depth] for i in order]
    starts = np.cumsum([0, *map(len, texts[:-1])])
    shared = common_prefixes(np.frombuffer(data, np.uint8), order, starts, depth)
    for k in range(1, len(data)):
        a, b = heads[k - 1], heads[k]
        assert shared[k] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_equal_strings_have_equal_hashes_however_long_the_data_is():
    size = 5 * repeated_bytes.PART
    data = np.random.RandomState(3).randint(0, 255, size).astype(np.uint8)
    data[-300:] = data[100:400]
    hashes = repeated_bytes.StringHashes(repeated_bytes.gram_hashes(data))(np.array([100, size - 300, 101]), 200)
    assert hashes[0] == hashes[1] != hashes[2]
