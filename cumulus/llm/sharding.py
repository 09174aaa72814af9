"""Deal rows into shards of equal bytes with a histogram sort.

Rows are ordered by a 64-bit key: the upper bits come from their group, the
lower ones from their id, so that equal groups lie side by side yet a group of
any size can be split.  Counting rounds add up the exact bytes below candidate
boundaries; each round looks closer around the boundaries that are still too
coarse.  Once every splitter is near its target, the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import numbered, saved

_ID_BITS = 28
#: Bits by which a round narrows the space between two candidate boundaries.
_STEP = 12


def _key(group: str, row_id: str) -> Column:
    high = F.shiftleft(F.shiftright(F.xxhash64(F.col(group)), _ID_BITS), _ID_BITS)
    return high + F.shiftrightunsigned(F.xxhash64(F.col(row_id), F.col(group)), 64 - _ID_BITS)


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin, for rows ``key, size``.

    A splitter is done when the bytes below it miss its target by at most
    ``tolerance`` of a shard, or when no key lies between its neighbours.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    # open intervals: their first key, with the bytes below it and the targets inside
    bits, spans = 64, {-(1 << 63): (0, list(range(1, shards)))}
    while spans:
        step = min(_STEP, bits)
        rows = keyed
        if bits < 64:
            rows = keyed.where(F.shiftright("key", bits).isin([first >> bits for first in spans]))
        bits -= step
        counts = rows.groupBy(F.shiftright("key", bits).alias("bin")).agg(F.sum("size").alias("size")).collect()
        bins = sorted((row["bin"] << bits, row["size"]) for row in counts)
        nearer: dict[int, tuple[int, list[int]]] = {}
        for first, (below, targets) in spans.items():
            inside = [b for b in bins if first <= b[0] < first + (1 << (bits + step))]
            for shard in targets:
                goal, at = total * shard / shards, below
                for start, size in inside:
                    if at + size >= goal:
                        break
                    at += size
                else:
                    start, size = first + (1 << (bits + step)), 0
                miss, cut = min((goal - at, start), (at + size - goal, start + (1 << bits)))
                if miss <= tolerance * total / shards or bits == 0 or not size:
                    found[shard] = min(cut, (1 << 63) - 1)
                else:
                    nearer.setdefault(start, (at, []))[1].append(shard)
        spans = nearer
    return [found[shard] for shard in range(1, shards)]


def shard_by_bytes(
    rows: DataFrame, shards: int = 16, size: str = "size", group: str = "group", row_id: str = "doc_id", tolerance: float = 0.005
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard, gapless).

    Shards hold near equal sums of ``size``.  Rows of a group share a shard
    unless the group lies across a boundary that only a split can place well
    enough.  Null groups and ids are values like others.  Rows with one group
    and id share a shard.  An empty table gives an empty one.
    """
    rows = rows.drop("shard", "slot")
    keyed = saved(rows.select(_key(group, row_id).alias("key"), F.col(size).alias("size")), "shard_keys")
    splitters = find_splitters(keyed, shards, tolerance)
    shard = sum((F.col("_key") >= cut).cast("int") for cut in splitters) if splitters else F.lit(0)
    dealt = rows.withColumn("_key", _key(group, row_id)).withColumn("shard", shard)
    return numbered(dealt, ["shard"], ["_key"], "slot").select(*rows.columns, "shard", "slot")
