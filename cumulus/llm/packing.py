"""Pack tokenized documents into fixed-length sequences with little padding.

Documents are cut into pieces of at most one sequence.  The histogram of piece
lengths is small whatever the corpus, so the packing is planned on it: lengths
are placed longest first, each into the shortest pack that it fits in.
The patterns are then joined back to the pieces by their rank within a length.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.llm.frames import numbered, saved

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Documents cut at a time, so that a task holds the ids of few texts.
DOCUMENTS = 256
PIECES = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()})


class Encoder:
    """Ids of whole texts as the tokenizer in ``tokenizer_file`` gives them.

    ``ranks_file`` holds the same vocabulary for a faster library, which cannot
    split texts with very long runs of blanks; those go to the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str, ranks_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {token.content: i for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """The encoder of ``vocabulary``, which the tasks of a Python worker share."""
    return Encoder(f"{vocabulary}.json", f"{vocabulary}.tiktoken")


def cut_pieces(batch: pa.RecordBatch, encode: Callable[[str], np.ndarray], length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """The pieces of a batch of ``doc_id, text``, given out after every ``DOCUMENTS`` documents."""
    for at in range(0, batch.num_rows, DOCUMENTS):
        rows = []
        for doc in batch.slice(at, DOCUMENTS).to_pylist():
            ids = np.append(encode(doc["text"] or ""), end_id).astype("<u4")
            for start in range(0, len(ids), length):
                piece = ids[start : start + length]
                rows.append({"doc_id": doc["doc_id"], "start": start, "length": len(piece), "doc_tokens": len(ids), "ids": piece.tobytes()})
        yield pa.RecordBatch.from_pylist(rows, PIECES)


def cut_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``length`` ids.

    Returns ``doc_id, start, length, doc_tokens, ids`` per piece; ``ids`` holds
    little-endian 32-bit ids.  Every document ends with ``end_id``, so a null
    or empty text is one piece of one id.  ``vocabulary`` is the path of the
    tokenizer without its endings ``.json`` and ``.tiktoken``; both files must
    be readable on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from cut_pieces(batch, _encoder(vocabulary), length, end_id)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_patterns(histogram: dict[int, int], length: int) -> list[tuple[int, list[int]]]:
    """Shortest-pack-first over a histogram of lengths: ``(repeats, lengths in order)``.

    Lengths are placed longest first, each into the shortest pack, and into a
    new one if that has no space for it; a pattern of packs is split when only
    part of its repeats get the length.
    """
    room: list[list[list]] = [[] for _ in range(length + 1)]  # patterns by free space
    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            free = next((f for f in range(length - 1, size - 1, -1) if room[f]), length)
            repeats, lengths = room[free].pop() if free < length else (left, [])
            used = min(left, repeats)
            if repeats > used:
                room[free].append([repeats - used, lengths])
            room[free - size].append([used, [*lengths, size]])
            left -= used
    return [(repeats, lengths) for patterns in room for repeats, lengths in patterns]


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, start, length``.

    Every piece gets its own place; the pieces of a sequence lie one after
    another from offset 0.  ``pieces`` is read more than once, so pass a saved
    table.  An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    used: dict[int, int] = dict.fromkeys(histogram, 0)
    places, first = [], 0
    for repeats, lengths in plan_patterns(histogram, length):
        offset = 0
        for size in lengths:
            places.append((size, used[size], used[size] + repeats, first, offset))
            used[size] += repeats
            offset += size
        first += repeats
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("length", "_from", "_to", "_first", "offset")])
    # each length has its runs of ranks in order: one array per length, searched by rank
    runs = spark.createDataFrame(places, schema).groupBy("length").agg(
        F.array_sort(F.collect_list(F.struct("_from", "_to", "_first", "offset"))).alias("_runs")
    )
    ranked = numbered(pieces, ["length"], ["doc_id", "start"], "_rank").join(F.broadcast(runs), "length")
    mine = F.filter("_runs", lambda run: (run["_from"] <= F.col("_rank")) & (F.col("_rank") < run["_to"]))[0]
    return ranked.withColumn("_run", mine).select(
        *pieces.columns, (F.col("_run._first") + F.col("_rank") - F.col("_run._from")).alias("sequence_id"), F.col("_run.offset").alias("offset")
    )


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize, cut and pack documents; returns the pieces with ids and their places."""
    return pack_pieces(saved(cut_documents(docs, vocabulary, length, end_id), "pieces"), length)
