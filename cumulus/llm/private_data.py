"""Find personal data: fixed formats first, then further identifiers by their context.

Spans of the fixed formats are the seeds.  The two words before a span are a
lexical pattern.  Patterns and the values seen after them form a graph, which is
scored in turns: a pattern is as good as the share of all its occurrences that
lead to a trusted value, and a value after a good pattern becomes trusted.
Values after good patterns which no format caught are added as spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import saved
from cumulus.llm.wordhash import rolling, slices, tally, word_hashes

KINDS = ["email", "ip", "card", "phone"]
#: Bits of the table that tells word pairs which may be patterns from the rest.
PLACES = 1 << 25

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]{4,}")
_WHITE = " \t\n\r\x0b\x0c"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all spans in the fixed formats, in order; kinds as places in ``KINDS``."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            spans.append((found.start(), 1, found.end()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((found.start(), 2, found.end()))
    for found in _PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
            spans.append((found.start(), 3, found.end()))
    return sorted(spans)


def _unknown(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Words with four or more digits in a row that touch no known span, without the punctuation around them."""
    end, k, known = 0, 0, sorted((start, stop) for start, _, stop in spans)
    for run in _DIGITS.finditer(text):
        if run.start() < end:
            continue
        start = run.start()
        while start > end and text[start - 1] not in _WHITE:
            start -= 1
        end = run.end()
        while end < len(text) and text[end] not in _WHITE:
            end += 1
        while k < len(known) and known[k][1] <= start:
            k += 1
        if k == len(known) or known[k][0] >= end:
            word = text[start:end]
            left = len(word) - len(word.lstrip("\"'(["))
            yield start + left, start + len(word.rstrip("\"')].,;:!?"))


def _context(text: str, start: int) -> bytes:
    """The two words before a span that begins a word; else nothing."""
    if start == 0 or text[start - 1] not in _WHITE:
        return b""
    words = text[max(0, start - 200) : start].encode().split()[-2:]
    return b" ".join(words) if len(words) == 2 else b""


def _spans(docs: DataFrame) -> DataFrame:
    """Every document with its spans and candidates: ``doc_id, row, spans, seen``.

    ``spans`` holds the format spans as text; ``seen`` holds the kind (null if
    unknown), the place, the pattern and the value of all that a pattern precedes.
    """
    spark_id = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, seen, contexts = [], [], []
            for text in batch.pop("text"):
                text = text or ""
                known = find_formats(text)
                places = [(kind, start, end) for start, kind, end in known] + [(None, *place) for place in _unknown(text, known)]
                own = []
                for kind, start, end in places:
                    if context := _context(text, start):
                        contexts.append(context)
                        own.append([kind, start, end, text[start:end]])
                spans.append([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in known])
                seen.append(own)
            patterns = iter(rolling(word_hashes(contexts)[0], 2)[::2].astype(np.int64).tolist())
            rows = [[{"kind": k, "start": s, "stop": e, "value": v, "pattern": next(patterns)} for k, s, e, v in own] for own in seen]
            yield batch.assign(spans=spans, seen=rows)

    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    seen = "array<struct<kind: int, start: long, stop: long, value: string, pattern: long>>"
    return rows.mapInPandas(find, f"doc_id {spark_id}, row long, spans array<string>, seen {seen}")


def _taken(patterns: DataFrame) -> np.ndarray:
    """A table of ``PLACES`` bits, in bytes, with the bit of every pattern set."""
    place = F.pmod("pattern", F.lit(PLACES)) + 1
    parts = patterns.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    taken = np.zeros(PLACES // 8, np.uint8)
    for part, bits in parts.collect():  # as many bytes as the table has, whatever the number of patterns
        taken[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return taken


def _occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each pattern comes before any word at all: ``pattern, total``.

    Word pairs that share a pattern's bit are counted too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_taken(patterns))

    def pairs_before_words(texts: list[bytes]) -> np.ndarray:
        words, counts = word_hashes(texts)
        pairs = rolling(words, 2)
        last = np.cumsum(counts) - 1  # pairs that end a text or cross into the next one have no word after them
        whole = np.ones(len(pairs), bool)
        whole[last[(last >= 0) & (last < len(pairs))]] = False
        whole[last[(last >= 1) & (last <= len(pairs))] - 1] = False
        pairs = pairs[whole]
        place = pairs & np.uint64(PLACES - 1)
        return pairs[(shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs, totals in tally(pairs_before_words(part) for batch in batches for part in slices(batch["text"])):
            yield pd.DataFrame({"pattern": pairs.astype(np.int64), "total": totals})

    return docs.select("text").mapInPandas(count, "pattern long, total long").groupBy("pattern").agg(F.sum("total").alias("total"))


def good_patterns(edges: DataFrame, totals: DataFrame, turns: int = 3, support: int = 3, share: float = 0.5) -> DataFrame:
    """``pattern, kind`` of the patterns that ``share`` of the time, and with ``support`` different values, lead to trusted ones.

    ``edges`` has ``pattern, value, kind`` and the number ``n`` of occurrences;
    values with a kind are trusted from the start.
    """
    edges = saved(edges.join(totals, "pattern"), "pattern_graph")
    trusted = edges.where("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("trusted"), F.lit(1.0).alias("trust"))
    for _ in range(turns):
        met = edges.join(trusted, "value").groupBy("pattern", "trusted").agg(
            F.sum(F.col("n") * F.col("trust")).alias("weight"), F.count_distinct("value").alias("values"), F.first("total").alias("total")
        )
        best = met.groupBy("pattern").agg(F.max(F.struct("weight", "values", "trusted", "total")).alias("best")).select("pattern", "best.*")
        good = saved(best.where((F.col("values") >= support) & (F.col("weight") >= share * F.col("total"))), "good_patterns")
        found = edges.where("kind IS NULL").join(good.select("pattern", "trusted", (F.col("weight") / F.col("total")).alias("score")), "pattern")
        found = found.groupBy("value").agg(F.max(F.struct("score", "trusted")).alias("b")).select("value", F.col("b.trusted").alias("trusted"), F.col("b.score").alias("trust"))
        seeds = edges.where("kind IS NOT NULL").groupBy("value").agg(F.min("kind").alias("trusted"), F.lit(1.0).alias("trust"))
        trusted = seeds.unionByName(found.join(seeds, "value", "left_anti"))
    return good.select("pattern", F.col("trusted").alias("found_kind"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id, base`` and ``spans``: arrays of ``kind:start:end`` in
    order of start, then kind; places are code points, the end exclusive.
    ``base`` has the fixed formats, ``spans`` also what contexts reveal.  A null
    text counts as empty.  Rows that agree in id and text get equal results; an
    empty table gives an empty one.
    """
    rows = saved(_spans(docs), "private_spans")
    seen = rows.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    edges = seen.groupBy("pattern", "value", "kind").agg(F.count(F.lit(1)).alias("n"))
    patterns = saved(edges.groupBy("pattern").agg(F.count_distinct("value").alias("values")).where("values >= 3"), "patterns")
    if patterns.isEmpty():
        return rows.select("doc_id", F.col("spans").alias("base"), "spans")
    good = good_patterns(edges, _occurrences(docs, patterns))
    names = F.array(*map(F.lit, KINDS))
    label = F.concat_ws(":", F.get(names, F.col("found_kind")), "start", "stop")
    found = seen.where("kind IS NULL").join(good, "pattern").groupBy("row").agg(F.collect_set(label).alias("found"))
    part = lambda span, i: F.split(span, ":")[i]
    place = lambda span: F.struct(part(span, 1).cast("long"), F.array_position(names, part(span, 0)), span.alias("span"))
    merged = F.transform(F.array_sort(F.transform(F.concat("spans", "found"), place)), lambda s: s["span"])
    both = rows.join(found, "row", "left")
    return both.select("doc_id", F.col("spans").alias("base"), F.when(F.col("found").isNull(), F.col("spans")).otherwise(merged).alias("spans"))
