"""Each corpus operator against a brute-force version, an exact round trip or held-out texts."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cumulus.llm import jaccard_join, licenses, line_dedup, mixing, neighbours, packing, private_data, quality, recurrent, sharding

WORD = r"[^\x20\x09-\x0D]+"
LOWER = {i: i + 32 for i in range(65, 91)}
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


@pytest.mark.parametrize("many", [32, 2])
def test_near_duplicates_match_all_pairs(odd_docs, monkeypatch, many):
    monkeypatch.setattr(jaccard_join, "MANY", many)
    monkeypatch.setattr(jaccard_join, "BLOCK", 3 * many)
    sets = {}
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        words = re.findall(WORD, (text or "").translate(LOWER))
        shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets.setdefault(doc_id, shingles)
    sets.pop(None)
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(odd_docs).collect() if r.doc_id is not None}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = [r.doc_id for r in jaccard_join.keep_one(odd_docs).collect() if r.doc_id is not None]
    assert sorted(kept) == sorted(set(group.values()))


def test_close_texts_that_do_not_link_are_told_apart(spark):
    # made-up copies of one text, each with some words of its own: about half of the pairs link
    rng = np.random.RandomState(3)
    words = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(90):
        own = list(words)
        for at in rng.choice(120, 1 + i % 3, replace=False):
            own[at] = f"x{i}_{at}"
        rows.append((i, " ".join(own)))
    sets = {i: {tuple(text.split()[k : k + 5]) for k in range(116)} for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_each_row_of_a_repeated_id_is_judged_by_its_text(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    docs = spark.createDataFrame([(3, a, "p"), (7, a, "q"), (7, b, "r"), (7, b, "r"), (None, a, "s"), (None, "c d", "t"), (9, None, "u")], "doc_id long, text string, row string")
    kept = jaccard_join.keep_one(docs).collect()
    assert sorted(r.row for r in kept) == ["p", "r", "t", "u"]


def test_license_phrases_and_notices(spark):
    # the texts are made up for the test
    rows = [
        (1, "Under the MIT License, under the MIT license."),
        (2, "CC BY-NC cc by nc"),
        (3, "intro\nThis work is licensed under the GNU General Public License, version 3.\nmore"),
        (4, "This work is licensed under the GNU General Public License, version 2."),
        (5, None),
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].n_words) == (2, 0, 4, 8)
    assert (found[2].n_base, found[2].last_word, found[2].base_labels) == (2, 3, ["cc-by-nc"])
    assert found[3].labels == ["gpl-3"] and found[3].base_labels == [] and found[3].score == 1.0
    assert found[4].labels == [] and found[5].n_words == 0


def test_packing_is_a_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{VOCABULARY}.json")
    # made up for the test: a marker that is one token, and more blanks than a regular expression takes
    more = [(900, "one<|endoftext|>two"), (901, "a" + " " * 1_000_000 + "b")]
    docs = odd_docs.where("doc_id >= 20").select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    pieces = packing.pack_documents(docs, VOCABULARY).collect()
    texts = defaultdict(list)
    sequences = defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4")))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in docs.collect():
        ids = np.concatenate([ids for _, ids in sorted(texts[doc_id], key=lambda x: x[0])])
        assert ids.tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


def test_a_task_holds_the_ids_of_few_documents():
    read = []
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(3000)], "text": ["a b c"] * 3000})
    parts = packing.cut_pieces(batch, lambda text: read.append(text) or np.array([5, 6, 7]), 2, 1)
    first = next(parts)
    assert len(read) == packing.DOCUMENTS < 3000 and first.num_rows == 2 * len(read)
    assert first.num_rows + sum(part.num_rows for part in parts) == 6000 and len(read) == 3000


def test_lengths_go_into_the_shortest_pack():
    assert sorted(packing.plan_patterns({1500: 1, 1000: 1, 1200: 1, 300: 1}, 2048)) == [(1, [1000, 300]), (1, [1200]), (1, [1500])]
    lengths = Counter(np.random.RandomState(4).gamma(2, 200, 20_000).clip(1, 2048).astype(int).tolist())
    plan = packing.plan_patterns(lengths, 2048)
    assert sum((Counter({n: times * c for n, c in Counter(pack).items()}) for times, pack in plan), Counter()) == lengths
    packs = sum(times for times, _ in plan)
    assert sum(n * c for n, c in lengths.items()) / (2048 * packs) > 0.98


def test_network_learns_an_order_of_classes():
    from cumulus.llm import recurrent

    text = np.tile(np.array([2, 3, 4, 5, 0]), 60_000)
    start = recurrent.initial(np.bincount(text, minlength=6))
    learned = recurrent.train(start, text)
    probe = [np.array([2, 3, 4, 5, 0]), np.array([5, 4, 3, 2, 0])]
    before, after = recurrent.log_likelihoods(start, probe), recurrent.log_likelihoods(learned, probe)
    assert after[0] > -0.5 > before[0] and after[0] > after[1]
    long = recurrent.log_likelihoods(learned, [np.tile(probe[0][:-1], 50)])  # longer than a window
    assert np.isfinite(long).all()


def test_neighbours_find_nearly_all_of_the_nearest(spark):
    rng = np.random.RandomState(1)
    x = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    x[:900] = x[0]  # one vector holds a third of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 20):
        scores = np.einsum("nd,d->n", x, x[q])
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        assert len(found[q]) == 20
        assert all(s == pytest.approx(scores[v]) for v, s in found[q])
        hits += len(set(best) & {v for v, _ in found[q]})
    assert hits >= 0.9 * 20 * 150 and [v for v, _ in found[0]] == list(range(1, 21))


def test_contexts_reveal_what_no_format_catches(spark):
    # numbers and addresses are made up for the test
    values = ["+1 (212) 555-0101", "+1 (212) 555-0102", "+1 (212) 555-0103", "+1 (212) 555-0104", "5550-1799.", "home"]
    rows = [(i, f"w{i} please reach Ana at {v} soon") for i, v in enumerate(values)]
    rows += [(10, "mail a.b@c.example.org, 10.0.0.256 or 10.0.0.25 and 4111 1111 1111 1111"), (11, None)]
    found = {r.doc_id: r for r in private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[4].base == [] and found[4].spans == ["phone:23:32"]
    assert found[5].spans == [] and found[11].spans == []
    assert found[10].base == ["email:5:22", "ip:38:47", "card:52:71"]


def test_mixing_reaches_the_target_shares(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat(id, repeat('x', 50)) AS text", "if(id % 4 = 0, 'small', 'large') AS source")
    mixed = mixing.mix_sources(docs, weights={"small": 1.0, "large": 1.0})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["small"] == pytest.approx(10_000, rel=0.05) and sizes["large"] == pytest.approx(10_000, rel=0.05)
    copies = [r["count"] for r in mixed.where("source = 'small'").groupBy("doc_id").count().collect()]
    assert Counter(copies)[2] / 5000 == pytest.approx(math.exp(-2) * 2, abs=0.03)  # Poisson with mean 2
    assert mixed.count() == mixing.mix_sources(docs.repartition(7), weights={"small": 1.0, "large": 1.0}).count()


def test_mixing_repeats_a_small_source_many_times(spark):
    docs = spark.range(4_040).selectExpr("id AS doc_id", "repeat('x', 50) AS text", "if(id < 40, 'small', 'large') AS source")
    mixed = mixing.mix_sources(docs, weights={"small": 1.0, "large": 1.0}).where("source = 'small'")
    copies = [r["count"] for r in mixed.groupBy("doc_id").count().collect()]
    rate = mixed.first().rate
    assert rate == pytest.approx(50.5) and len(copies) == 40
    assert np.mean(copies) == pytest.approx(rate, abs=5) and np.std(copies) == pytest.approx(rate**0.5, rel=0.5)
    assert mixed.select("doc_id", "copy").distinct().count() == sum(copies)


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    # a third of the rows are one group
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 0, id) AS group", "id % 100 + 1 AS size")
    rows = sharding.shard_by_bytes(docs).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() / sizes.min() < 1.02
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in rows.groupby("shard")["slot"])


def unrepeated(texts):
    """Each text without the lines that lie in a later place of a run of three filled lines and in no first place of one."""
    filled = {doc_id: [(i, line.strip(" \t\r\f\v")) for i, line in enumerate(text.split("\n")) if line.strip(" \t\r\f\v")] for doc_id, text in texts}
    runs = defaultdict(list)
    for doc_id in sorted(filled):
        lines = filled[doc_id]
        for k in range(max(1, len(lines) - 2)) if lines else ():
            runs[tuple(line for _, line in lines[k : k + 3])].append({(doc_id, i) for i, _ in lines[k : k + 3]})
    repeated = [places for places in runs.values() if len(places) > 1]
    gone = {line for places in repeated for later in places[1:] for line in later} - {line for places in repeated for line in places[0]}
    out = {}
    for doc_id, text in texts:
        left = [line for i, line in enumerate(text.split("\n")) if (doc_id, i) not in gone]
        out[doc_id] = "" if filled[doc_id] and all((doc_id, i) in gone for i, _ in filled[doc_id]) else "\n".join(left)
    return out


def test_repeated_windows_go_once(spark, odd_docs):
    more = [(900, "\n".join(["same"] * 5)), (901, "p\n\t\nq\n \r\nr\ns"), (902, "p\nq\nr"), (903, "q\t\nr\ns\nt\nu"), (904, "one line"), (905, "one line")]
    docs = odd_docs.where("doc_id != 7").select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    expected = unrepeated([(r.doc_id, r.text or "") for r in docs.collect()])
    found = {r.doc_id: r.text or "" for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == expected
    assert found[900] == "same\nsame\nsame" and found[902] == "" and found[903] == "t\nu" and found[905] == ""


def test_quality_counts_and_outliers(spark, odd_docs):
    for r in quality.text_statistics(odd_docs).join(odd_docs.select("doc_id", "lang", "text").distinct(), ["doc_id", "lang"]).collect():
        words = re.findall(WORD, r.text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    from tests.llm.conftest import prose

    rows = [(i, prose(i, 60), "en", "s") for i in range(300)] + [(1000, prose(5, 60).replace(" ", "### "), "en", "s"), (1001, "too short", "en", "s")]
    judged = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not judged[1000] and not judged[1001] and sum(judged.values()) == 300


def test_pipeline_stages_keep_the_columns(spark, odd_docs, no_docs):
    names = ("row", "_row", "copy", "rate", "n", "component", "_source", "times", "doc")
    own = odd_docs.withColumns({name: F.concat(F.lit(name), F.coalesce("text", F.lit(""))) for name in names})
    for docs in (own, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            columns, docs = docs.columns, jaccard_join.saved(stage(spark, docs, ""), "test_stage")
            assert name == "packing" or docs.columns == columns
            if "row" in docs.columns:
                assert docs.count() > 0 and docs.where(" OR ".join(f"NOT startswith({name}, '{name}')" for name in names)).isEmpty()
    assert docs.count() == 0
