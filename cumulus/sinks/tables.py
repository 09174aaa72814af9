"""Versioned tables: whole-output replacement without deleting anything.

A table folder holds numbered versions ``v00000001``, ``v00000002``, ...
Writing a table writes a complete new version; Spark's job commit puts the
``_SUCCESS`` marker there last, and readers always take the newest version
that has it.  A run that fails half-way leaves a version without the marker,
which readers ignore, so they see either the old output or the new one and
never a mix.  Old versions stay until a retention job removes them.

Upserts read the current version, merge the new rows by key and write the
result as the next version; a rerun with the same input writes an equal table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"
_WIDTH = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, bool]]:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            out.append((int(name[len(_PREFIX):]), st.getPath().toString(), done))
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version, or ``None`` when the table has none."""
    done = [p for _, p, ok in _versions(spark, table_dir) if ok]
    return done[-1] if done else None


def next_version(spark: SparkSession, table_dir: str) -> str:
    """Path for the next version (after every version started so far)."""
    vs = _versions(spark, table_dir)
    n = vs[-1][0] + 1 if vs else 1
    return f"{table_dir.rstrip('/')}/{_PREFIX}{n:0{_WIDTH}d}"


def write_version(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> str:
    """Write ``df`` as the next complete version of the table and return its path."""
    spark = df.sparkSession
    path = next_version(spark, table_dir)
    w = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def publish(df: DataFrame, out_dir: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> str:
    """Write ``df`` so that ``out_dir`` holds exactly this output, and return ``out_dir``.

    The output is complete before it takes its place; a run that fails leaves
    the earlier output as it was.  What was there moves to a folder of its own
    beside ``out_dir``, named ``<name>.replaced-...``.
    """
    spark, out_dir = df.sparkSession, out_dir.rstrip("/")
    turn = uuid.uuid4().hex
    w = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(f"{out_dir}.new-{turn}")
    fs, target, jvm = _fs(spark, out_dir)
    path = jvm.org.apache.hadoop.fs.Path
    earlier = path(f"{out_dir}.replaced-{turn}")
    replaces = fs.exists(target)
    if replaces and not fs.rename(target, earlier):
        raise OSError(f"cannot move the earlier output in {out_dir}")
    placed = False
    try:
        placed = fs.rename(path(f"{out_dir}.new-{turn}"), target)
    finally:
        if replaces and not placed:
            fs.rename(earlier, target)
    if not placed:
        raise OSError(f"cannot move the new output to {out_dir}")
    return out_dir


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet", schema=None, **options) -> DataFrame | None:
    """The newest complete version as a DataFrame, or ``None`` when there is none."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def upsert(
    updates: DataFrame,
    table_dir: str,
    merge: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> str:
    """Merge ``updates`` into the table's current version and publish the result.

    ``merge`` receives the union of the current rows and ``updates`` (same
    columns) and must return one row per key; it has to be idempotent, so
    merging the same updates again yields the same table.
    """
    spark = updates.sparkSession
    current = read_current(spark, table_dir)
    combined = updates if current is None else current.select(*updates.columns).unionByName(updates)
    return write_version(merge(combined), table_dir, partition_by=partition_by)
