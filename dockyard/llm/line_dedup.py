"""Removal of repeated runs of lines, with DataFrame functions alone.

Every three consecutive lines form a window. A window that occurred before,
in an earlier document or higher up, marks its three lines, and marked lines
go. Overlapping windows merge, so a repeated run of any length from three
lines up disappears whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.common import stored, table

WINDOW_LINES = 3


def _filled(text: Column) -> Column:
    """Number and hash of each line that is not blank."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(
        i.alias("i"), F.xxhash64(F.trim(line)).alias("h"), (F.trim(line) != "").alias("filled")))
    return F.filter(lines, lambda x: x["filled"])


def _windows(filled: Column) -> Column:
    """A 96-bit hash of each window, with its number."""
    def window(j: Column) -> Column:
        parts = [F.get(filled, j + k)["h"] for k in range(WINDOW_LINES)]
        return F.struct(F.xxhash64(*parts).alias("a"), F.hash(*parts).alias("b"), j.alias("j"))
    return F.when(F.size(filled) >= WINDOW_LINES,
                  F.transform(F.sequence(F.lit(0), F.size(filled) - WINDOW_LINES), window))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all columns stay,
    and ``n_removed`` counts the lines that went.

    Lines are compared without outer spaces, and blank lines neither count nor
    go. Texts of fewer than three lines, and null texts, stay as they are, and
    so do documents without an id. Rows that repeat an id count as one place.
    """
    kept_columns = [c for c in docs.columns if c != "n_removed"]
    texts = docs.select("doc_id", _filled(F.col("text")).alias("filled"))
    windows = stored(texts.select("doc_id", F.explode(_windows(F.col("filled"))).alias("w")).select("doc_id", "w.*"),
                     "line-windows")
    place = F.struct("doc_id", "j")
    repeated = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    later = (windows.join(repeated, ["a", "b"]).where(place > F.col("first"))
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("j").alias("_later")))
    joined = docs.select(*kept_columns).join(later.hint("merge"), docs["doc_id"] == F.col("_id"), "left")

    lines = F.split("text", "\n", -1)
    filled = F.col("_filled")
    covered = F.flatten(F.transform("_later", lambda j: F.array(
        *[F.get(filled, j + k)["i"] for k in range(WINDOW_LINES)])))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    changed = F.col("_later").isNotNull()
    text = F.when(changed, F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")).otherwise(F.col("text"))
    removed = F.when(changed, F.size(lines) - F.size(left)).otherwise(0).cast("long")
    return (joined.withColumn("_filled", F.when(changed, _filled(F.col("text"))))
            .select(*[text.alias("text") if c == "text" else F.col(c) for c in kept_columns],
                    removed.alias("n_removed")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of three or more lines that occurred before."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "text", "n_removed", (F.col("n_removed") > 0).alias("changed"))
