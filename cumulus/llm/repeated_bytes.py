"""Remove every byte of a corpus that lies in a long string which also occurs elsewhere.

All strings of ``length`` bytes that start in the texts are compared, but hardly
any of them one by one.  Each string belongs to the gram of its own bytes with
the smallest hash, so equal strings have the same gram, and neighbouring
strings with one gram are a run, about one run for every 80 bytes.  Runs that
occur again as a whole are repeated, and runs whose gram is nowhere else are
not.  Only what is between, mostly the edges of repeated passages, goes to
suffix arrays: each shard sorts the suffixes of its runs' texts, and strings
that share ``length`` bytes with a neighbour are repeated.  A gram with more
runs than a shard takes is dealt over several; their sorted strings are cut
into ranges and merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import join_counted, row_key, saved
from cumulus.llm.suffixes import common_prefixes, suffix_array
from cumulus.llm.wordhash import mix

#: Bytes of a gram.
GRAM = 32
#: Bytes hashed at a time; a place in such a part fits in _PLACE bits.
PART, _PLACE = 1 << 20, 21
#: Runs of one gram that are sorted together, and bytes after which a shard is full.
RUNS, SHARD = 4096, 1 << 21
#: Ends every run's text in a shard; it occurs in no UTF-8 text.
_END = b"\xff"

_BYTE = np.random.RandomState(20240311).randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64)
_STEP = 0x9E3779B97F4A7C15
#: A string of an open run: where it starts, or -1 for one that is known to be repeated.
_PLACES = np.dtype([("a", "<i8"), ("b", "<i4"), ("at", "<i4")])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_STEP, PART), _powers(pow(_STEP, -1, 1 << 64), PART)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on, as far as whole grams go."""
    hashes, size = _BYTE[data], 1
    while size < GRAM:
        hashes = hashes[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + hashes[size:]
        size *= 2
    return mix(hashes)


class StringHashes:
    """Hashes of any longer strings of ``data``, from sums over its grams."""

    def __init__(self, grams: np.ndarray):
        up, self.down = _UP, _DOWN
        if len(grams) > len(up):  # a shard can be longer than a part
            up, self.down = _powers(_STEP, len(grams)), _powers(pow(_STEP, -1, 1 << 64), len(grams))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * up[: len(grams)], dtype=np.uint64)])

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        whole = (self.sums[starts + lengths - GRAM + 1] - self.sums[starts]) * self.down[starts]
        return mix(whole + np.asarray(lengths, np.uint64)).view(np.int64)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def runs_of(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``text, at, n, gram, whole`` of the runs of texts that are joined no longer than ``PART``.

    A run is ``n`` strings that start one after another from ``at`` on and have
    the same place of their smallest gram; ``whole`` is a hash of all its bytes.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return
    ends = np.cumsum([len(t) for t in texts])
    grams = gram_hashes(data)
    low = np.uint64((1 << _PLACE) - 1)
    chosen = (_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & low).astype(np.int64)
    starts = np.arange(len(chosen))
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + length <= ends[text]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    n = np.add.reduceat(inside, first, dtype=np.int64) if len(first) else first
    begins = ends - np.array([len(t) for t in texts])
    yield text[first], first - begins[text[first]], n, grams[chosen[first]].view(np.int64), StringHashes(grams)(first, n + length - 1)


def find_runs(docs: DataFrame, length: int) -> DataFrame:
    """``a, b, at, n, gram, whole`` of every run; ``a, b`` name the document."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows(part: list[tuple[int, int, int, bytes]]) -> Iterator[pd.DataFrame]:
            a, b, skipped = (np.array([p[i] for p in part], np.int64) for i in range(3))
            for text, at, n, gram, whole in runs_of([p[3] for p in part], length):
                yield pd.DataFrame({"a": a[text], "b": b[text], "at": at + skipped[text], "n": n, "gram": gram, "whole": whole})

        part, size = [], 0
        for batch in batches:
            for a, b, text in zip(batch["a"], batch["b"], batch["text"]):
                data = text.encode()
                for skip in range(0, max(1, len(data) - length + 1), PART - length + 1):
                    piece = data[skip : skip + PART]
                    if size + len(piece) > PART:
                        yield from rows(part)
                        part, size = [], 0
                    part.append((a, b, skip, piece))
                    size += len(piece)
        if part:
            yield from rows(part)

    key = row_key(docs)
    rows = docs.select(key["a"].alias("a"), key["b"].alias("b"), "text").where(F.octet_length("text") >= length)
    return rows.mapInPandas(find, "a long, b int, at int, n int, gram long, whole long")


def open_texts(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of ``runs``, fetched from their documents, in a column ``bytes``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["at"].str.len().to_numpy(np.int64)
            rows = {c: np.concatenate(batch[c].to_numpy()) for c in fields}
            ends = np.cumsum(size)
            for first in range(0, len(batch), 256):  # documents whose bytes are held at once
                last = min(first + 256, len(batch))
                lo, hi = ends[first] - size[first], ends[last - 1]
                part = {c: values[lo:hi] for c, values in rows.items()}
                texts = (text.encode() for text in batch["text"][first:last])
                starts, stops = part["at"].tolist(), (part["at"] + part["n"] + length - 1).tolist()
                cuts, at = [], 0
                for data, n in zip(texts, size[first:last].tolist()):
                    cuts += [data[i:j] for i, j in zip(starts[at : at + n], stops[at : at + n])]
                    at += n
                own = {c: np.repeat(batch[c].to_numpy()[first:last], size[first:last]) for c in ("a", "b")}
                yield pd.DataFrame({**own, **part, "bytes": cuts})

    fields = ["at", "n", "gram", "deal", "deals", "again"]
    key = row_key(docs)
    wanted = runs.groupBy("a", "b").agg(F.collect_list(F.struct(*fields)).alias("places")).select("a", "b", *[F.col(f"places.{c}").alias(c) for c in fields])
    texts = docs.select(key["a"].alias("a"), key["b"].alias("b"), "text").join(wanted, ["a", "b"])
    return texts.mapInPandas(cut, "a long, b int, at int, n int, gram long, deal int, deals int, again boolean, bytes binary")


def _sort_shard(rows: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
    """Repeated stretches of a shard's open runs, and the sorted strings of grams that lie in several shards."""
    data = np.frombuffer(b"".join(text + _END for text in rows["bytes"]), np.uint8)
    n = rows["n"].to_numpy(np.int64)
    begins = np.concatenate([[0], np.cumsum(n + length)[:-1]])
    order = suffix_array(data)
    shared = common_prefixes(data, order, begins, length) >= length
    again = np.zeros(len(data), bool)
    again[order] = shared | np.append(shared[1:], False)
    earlier = np.zeros(len(data), bool)
    earlier[order] = shared  # an equal string comes before this one

    run = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    start = begins[run] + offset
    is_open = ~rows["again"].to_numpy(bool)[run]
    a, b, at = rows["a"].to_numpy()[run], rows["b"].to_numpy()[run], rows["at"].to_numpy()[run] + offset
    found = np.flatnonzero(again[start] & is_open)
    if len(found):
        breaks = np.flatnonzero((np.diff(found) != 1) | (np.diff(run[found]) != 0)) + 1
        first, last = found[np.concatenate([[0], breaks])], found[np.concatenate([breaks - 1, [len(found) - 1]])]
        yield pd.DataFrame({"a": a[first], "b": b[first], "from": at[first], "to": at[last] + length})

    deals = rows["deals"].to_numpy(np.int64)[run]
    left = np.flatnonzero((deals > 1) & ~earlier[start])
    if len(left):
        strings = StringHashes(gram_hashes(data))(start[left], length)
        gram = rows["gram"].to_numpy()[run[left]]
        turn = np.lexsort([strings, gram])
        left, strings, gram = left[turn], strings[turn], gram[turn]
        places = np.empty(len(left), _PLACES)
        places["a"], places["b"] = a[left], b[left]
        places["at"] = np.where(is_open[left] & ~again[start[left]], at[left], -1)
        for first in np.flatnonzero(np.concatenate(([True], gram[1:] != gram[:-1]))):
            last = np.searchsorted(gram[first:], gram[first], side="right") + first
            parts = int(deals[left[first]])
            bounds = [-(1 << 63) + (1 << 64) * k // parts for k in range(1, parts)]
            cuts = [first, *(first + np.searchsorted(strings[first:last], np.array(bounds, np.int64))), last]
            pieces = [(k, i, j) for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            yield pd.DataFrame(
                {"gram": gram[first], "deal": [k for k, _, _ in pieces], "strings": [strings[i:j].tobytes() for _, i, j in pieces], "places": [places[i:j].tobytes() for _, i, j in pieces]}
            )


_FOUND = {"a": "Int64", "b": "Int32", "from": "Int32", "to": "Int32", "gram": "Int64", "deal": "Int32", "strings": "object", "places": "object"}


def sort_shards(texts: DataFrame, length: int) -> DataFrame:
    """Suffix arrays over all open runs: ``a, b, from, to`` of repeated stretches, or ``gram, deal, strings, places``.

    Runs are ordered by gram, and a shard is as many whole groups as fit.
    """

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def shard(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for found in _sort_shard(rows, length):
                yield found.reindex(columns=list(_FOUND)).astype(_FOUND).replace({np.nan: None})

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["bytes"].str.len().sum())
            if size >= SHARD:
                rows = pd.concat(held, ignore_index=True)
                last = (rows["gram"] != rows["gram"].iloc[-1]) | (rows["deal"] != rows["deal"].iloc[-1])
                cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
                if cut:
                    yield from shard(rows[:cut])
                held = [rows[cut:].reset_index(drop=True)]
                size = int(held[0]["bytes"].str.len().sum())
        if held:
            yield from shard(pd.concat(held, ignore_index=True))

    dealt = texts.repartition("gram", "deal").sortWithinPartitions("gram", "deal")
    return dealt.mapInPandas(sort, "a long, b int, from int, to int, gram long, deal int, strings binary, places binary")


def merge_shards(sorted_strings: DataFrame, length: int) -> DataFrame:
    """``a, b, from, to`` of open strings that several shards of one gram hold.

    A range of a gram's strings is merged at a time; a shard has each string once.
    """

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        strings = np.frombuffer(b"".join(pieces["strings"]), np.int64)
        places = np.frombuffer(b"".join(pieces["places"]), _PLACES)
        merged = np.sort(strings)
        shards = np.searchsorted(merged, strings, side="right") - np.searchsorted(merged, strings, side="left")
        found = places[(shards > 1) & (places["at"] >= 0)]
        return pd.DataFrame({"a": found["a"], "b": found["b"], "from": found["at"], "to": found["at"] + length})

    return sorted_strings.groupBy("gram", "deal").applyInPandas(merge, "a long, b int, from int, to int")


def repeated_stretches(docs: DataFrame, length: int = 200) -> DataFrame:
    """``a, b, from, to``: stretches of bytes covered by strings that also start elsewhere.

    Stretches of a document can overlap; ``a, b`` is its key by ``row_key``.
    """
    runs = saved(find_runs(docs, length), "string_runs")
    place = F.min(F.struct("a", "b", "at", "n")).alias("place")
    classes = saved(runs.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("times"), place), "run_classes")
    copied = classes.where("times > 1").select("gram", "whole", "times")
    whole = join_counted(runs, copied, ["gram", "whole"], "times")
    covered = whole.select("a", "b", F.col("at").alias("from"), (F.col("at") + F.col("n") + F.lit(length - 1)).alias("to"))

    grams = classes.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least")).where("kinds > 1 AND least = 1")
    unclear = join_counted(classes, grams.drop("least"), ["gram"], "kinds")
    deals = F.ceil(F.col("kinds") / RUNS).cast("int")
    unclear = unclear.select(
        "place.*", "gram", F.pmod(F.hash("whole"), deals).alias("deal"), deals.alias("deals"), (F.col("times") > 1).alias("again")
    )
    found = saved(sort_shards(open_texts(docs, unclear, length), length), "sorted_strings")
    stretches = found.where("strings IS NULL").select("a", "b", "from", "to")
    across = merge_shards(found.where("strings IS NOT NULL").select("gram", "deal", "strings", "places"), length)
    return covered.unionByName(stretches).unionByName(across)


def drop_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that stay, and ``n_bytes, n_removed, n_spans``.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another one; all strings are judged on
    the input.  ``n_spans`` counts the gaps.  What stays can begin or end within a character, so ``kept`` is
    binary.  A null text is empty.  Rows that repeat as a whole are copies of
    each other.  Input columns of the added names are replaced.  Strings are
    told apart by 128 bits of hashes, or by their bytes.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data, kept, end, gaps = (text or "").encode(), [], 0, 0
            for first, last in [] if own is None else np.asarray(own).reshape(-1, 2).tolist():
                if first > end or not gaps:
                    kept.append(data[end:first])
                    gaps += 1
                end = max(end, last)
            kept = b"".join([*kept, data[end:]])
            rows.append((kept, len(data), len(data) - len(kept), gaps))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_stretches(docs, length).groupBy("a", "b").agg(F.array_sort(F.collect_list(F.array("from", "to"))).alias("spans"))
    key = row_key(docs)
    spans = spans.select(F.struct("a", "b").alias("_key"), F.flatten("spans").alias("_spans"))
    rows = docs.withColumn("_key", key).join(spans, "_key", "left").withColumn("_cut", cut("text", "_spans"))
    return rows.select(*docs.columns, "_cut.*")
