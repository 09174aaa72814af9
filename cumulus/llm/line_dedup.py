"""Remove passages of three or more lines that repeat across a corpus.

Every run of three consecutive lines of a document is hashed.  Where the same
run occurs again, in another document or later in the same one, all places but
the first are later occurrences.  The lines which they cover are merged and
taken out, so a repeated passage of any length goes as a whole, but lines of a
first occurrence always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.frames import join_counted, row_key, saved


#: ASCII white space, which does not fill a line.
WHITE = " \t\n\x0b\f\r"


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(WHITE))


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _filled(lines: Column) -> Column:
    """Places, from 0, of the lines that hold more than white space."""
    marked = F.transform(lines, lambda line, i: F.when(F.length(_trimmed(line)) > 0, i))
    return F.filter(marked, lambda i: i.isNotNull())


def _windows(width: int) -> Column:
    """Start and hashes of every window over the filled lines' hashes in ``lines``."""
    last = F.greatest(F.size("lines") - width, F.lit(0))

    def window(start: Column) -> Column:
        run = F.slice("lines", start + 1, F.lit(width))
        return F.struct(start.alias("start"), F.xxhash64(run).alias("run"), F.hash(run).alias("run2"))

    return F.when(F.size("lines") > 0, F.transform(F.sequence(F.lit(0), last), window))


def repeated_windows(docs: DataFrame, width: int = 3) -> DataFrame:
    """Places of windows of ``width`` filled lines that occur again: ``key, start, later``.

    The first occurrence is the one with the smallest id, then the earliest in
    the document.  A document with fewer filled lines is one window, equal only
    to documents with just these lines.
    """
    filled = F.filter(F.transform(_lines(), _trimmed), lambda line: F.length(line) > 0)
    windows = (
        docs.select("doc_id", row_key(docs).alias("key"), F.transform(filled, lambda line: F.xxhash64(line)).alias("lines"))
        .select("doc_id", "key", F.explode(_windows(width)).alias("w"))
        .select("w.run", "w.run2", F.struct("doc_id", "key", "w.start").alias("place"))
    )
    windows = saved(windows, "line_windows")
    places = windows.groupBy("run", "run2").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("times"))
    found = join_counted(windows, places.where("first != last").drop("last"), ["run", "run2"], "times")
    return found.select("place.key", "place.start", (F.col("place") != F.col("first")).alias("later"))


def drop_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return ``docs`` with repeated passages cut out of ``text``.

    Adds ``n_lines`` and ``n_removed`` (lines before, lines taken out); input
    columns of these names are replaced.  A text of which nothing stays becomes
    empty, and its row remains.  Blank lines are neither compared nor removed,
    unless no other line stays.  A null text stays null.  Rows that agree in id
    and text count as one document and keep or lose the same lines.
    """
    docs = docs.drop("n_lines", "n_removed")
    starts = lambda which: F.collect_set(F.when(which, F.col("start")))
    covered = repeated_windows(docs, width).groupBy("key").agg(starts(F.col("later")).alias("_starts"), starts(~F.col("later")).alias("_firsts"))
    covered = covered.select(F.col("key.a").alias("_a"), F.col("key.b").alias("_b"), "_starts", "_firsts")
    keyed = docs.withColumn("_key", row_key(docs)).withColumns({"_a": F.col("_key.a"), "_b": F.col("_key.b")})
    lines_of = lambda starts: F.flatten(F.transform(starts, lambda start: F.slice("_filled", start + 1, F.lit(width))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    cut = F.when(F.size("_gone") == F.size("_filled"), "").otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    )
    return (
        keyed.join(covered, ["_a", "_b"], "left")
        .withColumn("_lines", _lines())
        .withColumn("_filled", F.when(F.col("_starts").isNotNull(), _filled(F.col("_lines"))))
        .withColumn("_gone", F.when(F.col("_starts").isNotNull(), F.array_except(lines_of("_starts"), lines_of("_firsts"))))
        .withColumns(
            {
                "text": F.when(F.col("_starts").isNotNull(), cut).otherwise(F.col("text")),
                "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")),
                "n_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")),
            }
        )
        .select(*docs.columns, "n_lines", "n_removed")
    )
