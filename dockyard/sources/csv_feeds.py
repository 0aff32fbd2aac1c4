"""Typed CSV ingestion of the report feeds.

Files have one header line, optional ``"`` quoting with doubled quotes
inside, and ``#N/A`` or an empty unquoted field for NULL; a quoted empty
field is an empty string. Fields bind by position to the feed's fixed
schema. Every field is read as text first and then cast strictly (ANSI
casts), so one malformed value or a row of the wrong width fails the whole
load instead of turning into NULLs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockyard.functions import parse_date, parse_decimal, parse_float, parse_int
from dockyard.schemas import feed_columns, feed_schema
from dockyard.sources import fs

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "#N/A",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "true",
}

#: Files of one folder that are looked up one by one, each in a task of its own.
#: Of more, the folder is listed once.
SINGLE_LOOKUPS = 200


def _in_folder(reader: DataFrameReader, spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder``, which is listed once however many it holds."""
    files = reader.option("recursiveFileLookup", "true").csv(folder)
    parent = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return files.where(F.regexp_replace(parent, "^file:/+", "file:/") == fs.uri(spark, folder))


def _files(make_reader: Callable[[], DataFrameReader], spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Scans that have the lines of the files at ``paths`` together; a file that is missing raises."""
    single, folders = [], {}
    for path in paths:
        folder, _, name = path.rpartition("/")
        # Patterns, and names that file addresses spell in another way, are looked up as they are.
        if folder and re.fullmatch("[A-Za-z0-9._-]+", name):
            folders.setdefault(folder, []).append(name)
        else:
            single.append(path)
    scans = []
    for folder, names in folders.items():
        if len(names) <= SINGLE_LOOKUPS:
            single += [f"{folder}/{name}" for name in names]
            continue
        scan = _in_folder(make_reader(), spark, folder)
        # All names arrive as one text, as fetching them singly takes long.
        join = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join
        found = (fs.plain_uri(f).rpartition("/") for f in join("\n", scan._jdf.inputFiles()).split("\n"))
        at = fs.uri(spark, folder)
        missing = set(names) - {name for parent, _, name in found if parent == at}
        if missing:
            raise FileNotFoundError(f"{len(missing)} files are missing in {folder}, such as {min(missing)}")
        # The condition on the name is applied to the listing, so other files are not opened.
        listed = ", ".join(f"'{name}'" for name in names)
        scans.append(scan.where(f"_metadata.file_name in ({listed})"))
    if single:
        scans.append(make_reader().csv(single))
    return scans


def csv_scan(spark: SparkSession, paths: Sequence[str] | str, columns: Sequence[str],
             multi_line: bool = False, path_glob: str | None = None) -> DataFrame:
    """Read CSV files as text columns bound by position, plus ``file_name``
    and ``file_last_modified`` from the file metadata.

    ``multi_line`` allows quoted line breaks but stops a file from being
    split across tasks, so it is off by default. With ``path_glob``, a single
    path is a folder, whose files with such names are read.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])

    def reader() -> DataFrameReader:
        made = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
        return made.option("pathGlobFilter", path_glob) if path_glob else made

    if not paths:
        return spark.createDataFrame([], schema).select(
            "*", F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("timestamp").alias("file_last_modified"))
    if isinstance(paths, str):
        scans = [_in_folder(reader(), spark, paths) if path_glob else reader().csv(paths)]
    else:
        scans = _files(reader, spark, paths)
    return reduce(DataFrame.unionByName, [
        df.select(*columns, F.col("_metadata.file_name").alias("file_name"),
                  F.col("_metadata.file_modification_time").alias("file_last_modified")) for df in scans])


def cast_to_schema(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to the schema's types: ISO dates, integers that may
    carry a fraction (rounded half up), doubles, and decimals rounded half
    up to their scale. Malformed values raise."""
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, T.DateType):
            e = parse_date(c)
        elif isinstance(t, (T.LongType, T.IntegerType)):
            e = parse_int(c).cast(t)
        elif isinstance(t, T.DoubleType):
            e = parse_float(c)
        elif isinstance(t, T.DecimalType):
            e = parse_decimal(c, t.precision, t.scale)
        else:
            e = c
        out.append(e.alias(f.name))
    return text.select(*out, *[c for c in text.columns if c not in schema.fieldNames()])


def load_feed(spark: SparkSession, paths: Sequence[str] | str, feed: str,
              multi_line: bool = False, path_glob: str | None = None) -> DataFrame:
    """Typed rows of a feed's CSV files with ``source_file`` (the file name)
    as the last column."""
    text = csv_scan(spark, paths, feed_columns(feed), multi_line, path_glob)
    typed = cast_to_schema(text, feed_schema(feed))
    return typed.select(*feed_columns(feed), F.col("file_name").alias("source_file"))



def pattern_scan(spark: SparkSession, folder: str, prefix: str, columns: Sequence[str],
                 suffix: str = ".csv") -> DataFrame:
    """Query the top-level files of a folder whose names match
    ``<prefix>*<suffix>`` in place, fields as text, with each row's file name
    and file time. Nothing is loaded into a table."""
    return csv_scan(spark, folder, columns, path_glob=f"{prefix}*{suffix}")
