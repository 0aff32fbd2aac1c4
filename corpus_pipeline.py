"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes what the one before it kept. All but the last return the
columns of the documents table, with ``n_chars`` following the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.common import stored, table
from dockyard.llm.decontamination import remove_benchmark_passages
from dockyard.llm.language_id import held_out, keep_identified, train
from dockyard.llm.line_dedup import drop_repeated_lines
from dockyard.llm.near_duplicates import drop_near_duplicates
from dockyard.llm.packing import pack_documents


def _recounted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``like`` and ``n_chars`` counted anew."""
    if "n_chars" in like.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(like.schema["n_chars"].dataType))
    return docs.select(*like.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language: null texts and texts without letters."""
    return keep_identified(docs, train(docs.where(~held_out(F.col("doc_id")))))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out runs of lines that occurred before; a document that consists of nothing else goes."""
    found = drop_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim(F.translate("text", "\r\n\t", "   ")) == "")
    return _recounted(found.where(~F.coalesce(emptied, F.lit(False))), docs)


def deduplicate_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of the benchmark items out of the texts."""
    return _recounted(remove_benchmark_passages(docs, table(spark, tables_dir, "benchmark")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", remove_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
