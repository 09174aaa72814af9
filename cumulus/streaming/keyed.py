"""Keeping a keyed result current from a stream by recomputing the groups each batch touches.

Many results here are not simple running aggregates: a week's rate depends
on the previous week's close, a fall on the previous reported day, a current
value on the latest of several deliveries.  Instead of re-implementing each
rule as streaming state, a micro-batch is handled in three steps:

1. its rows are appended to a raw log, once per batch id, tagged with a
   hash bucket of their group key and sorted by it;
2. the groups (e.g. areas) it touches are recomputed from the raw log with
   the same batch operator the batch job uses; the filter on the touched
   buckets is pushed to the Parquet scan, which skips row groups of other
   buckets;
3. the recomputed rows of those groups are written as a snapshot tagged
   with the batch id, with one marker row per touched group so that a
   group whose result became empty is represented too.

The current result is, per group, the snapshot of the newest batch that
touched it.  Every folder is written once per batch id and only counts when
Spark's ``_SUCCESS`` marker is present, so a batch replayed after a restart
finds its output already complete and changes nothing; together with the
stream's checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cumulus.operators.updates import null_safe_on
from cumulus.sinks.tables import _fs

_MARK = "_group_marker"
_BATCH = "_batch"
_BUCKET = "_key_bucket"
# Raw rows carry a hash bucket of their group key and are sorted by it, so
# Parquet row-group statistics let a batch skip the buckets it does not touch.
BUCKETS = 64


def _complete(spark: SparkSession, folder: str, prefix: str = "b") -> dict[int, str]:
    """Batch id -> path of its complete attempt, for every complete batch in ``folder``.

    ``prefix`` ``b`` lists batches, ``c`` lists compactions (named after the
    last batch they include).
    """
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return {}
    out: dict[int, str] = {}
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith(prefix)):
            continue
        head = name[1:].split("-", 1)[0]
        if head.isdigit() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.setdefault(int(head) - 1, st.getPath().toString())
    return out


def write_once(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of ``folder`` unless a complete copy exists."""
    if batch_id in _complete(df.sparkSession, folder):
        return
    # Folder numbers are batch id + 1 so that the starting batch (-1) sorts first.
    df.write.mode("errorifexists").parquet(f"{folder}/b{batch_id + 1:012d}-{uuid.uuid4().hex}")


def read_log(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """The log of ``folder``: its newest compaction plus every complete batch after it.

    Returns ``None`` when the log is empty.
    """
    compactions = _complete(spark, folder, "c")
    upto = max(compactions) if compactions else None
    batches = _complete(spark, folder)
    paths = ([compactions[upto]] if upto is not None else []) + [
        p for bid, p in sorted(batches.items()) if upto is None or bid > upto
    ]
    if not paths:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def _write_compaction(df: DataFrame, folder: str, upto: int) -> None:
    if upto in _complete(df.sparkSession, folder, "c"):
        return
    df.write.mode("errorifexists").parquet(f"{folder}/c{upto + 1:012d}-{uuid.uuid4().hex}")


class KeyedSnapshots:
    """A result kept current per group from a stream (see the module notes)."""

    def __init__(
        self,
        root: str,
        group_keys: Sequence[str],
        recompute: Callable[[DataFrame], DataFrame],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        buckets: int = BUCKETS,
    ):
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.group_keys = list(group_keys)
        self.recompute = recompute
        self.prepare = prepare

    @property
    def raw_dir(self) -> str:
        return f"{self.root}/raw"

    @property
    def out_dir(self) -> str:
        return f"{self.root}/snapshots"

    def write_initial(self, rows: DataFrame) -> None:
        """Publish a starting result (e.g. a table loaded before the stream starts) as batch -1."""
        touched = rows.select(*self.group_keys).distinct()
        write_once(self._tag(rows, touched, -1), self.out_dir, -1)

    def _tag(self, result: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
        """Result rows of the touched groups plus one marker row per group, tagged with the batch."""
        cols = result.columns
        markers = touched.select(
            *[F.lit(None).cast(result.schema[c].dataType).alias(c) if c not in self.group_keys else F.col(c)
              for c in cols]
        ).withColumn(_MARK, F.lit(True))
        return result.withColumn(_MARK, F.lit(False)).unionByName(markers).withColumn(_BATCH, F.lit(batch_id))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to call again with the same id."""
        spark = batch.sparkSession
        if batch_id in _complete(spark, self.out_dir):
            return
        prepared = self.prepare(batch)
        bucket = F.pmod(F.xxhash64(*[F.col(k) for k in self.group_keys]), F.lit(self.buckets)).cast("int")
        filed = prepared.withColumn(_BUCKET, bucket).sortWithinPartitions(_BUCKET)
        write_once(filed, self.raw_dir, batch_id)
        buckets = [r[0] for r in filed.select(_BUCKET).distinct().collect()]
        raw = read_log(spark, self.raw_dir, filed.schema).where(F.col(_BUCKET).isin(buckets)).drop(_BUCKET)
        touched = prepared.select(*self.group_keys).distinct()
        rows = raw.join(touched, null_safe_on(raw, touched, self.group_keys), "left_semi")
        write_once(self._tag(self.recompute(rows), touched, batch_id), self.out_dir, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
        """Run the stream with this result as its sink."""
        w = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if name:
            w = w.queryName(name)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    def _newest_rows(self, log: DataFrame) -> DataFrame:
        newest = log.groupBy(*self.group_keys).agg(F.max(_BATCH).alias("_newest"))
        cond = null_safe_on(log, newest, self.group_keys) & (log[_BATCH] == newest["_newest"])
        return log.join(newest, cond, "left_semi")

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The current result: per group, the rows of the newest snapshot that touched it."""
        log = read_log(spark, self.out_dir)
        if log is None:
            return None
        return self._newest_rows(log).where(~F.col(_MARK)).drop(_MARK, _BATCH)

    def compact(self, spark: SparkSession) -> None:
        """Fold the logs up to the newest complete batch into one compaction each.

        The raw rows are rewritten sorted by key bucket (large files whose
        row-group statistics let later batches skip other buckets); the
        snapshots keep only each group's newest rows.  Readers switch to the
        compaction once it is complete; older folders are left for a
        retention job.  Safe to run between batches of a running stream.
        """
        for folder, fold in ((self.raw_dir, lambda log: log.sortWithinPartitions(_BUCKET)),
                             (self.out_dir, self._newest_rows)):
            batches = _complete(spark, folder)
            if not batches:
                continue
            upto = max(batches)
            log = read_log(spark, folder)
            _write_compaction(fold(log), folder, upto)
