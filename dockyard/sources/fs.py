"""Small file-system helpers over the Hadoop FileSystem API, so the same
code works on local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the direct children of ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if dirs_only and not st.isDirectory():
            continue
        out.append(st.getPath().getName())
    return sorted(out)


def plain_uri(uri: str) -> str:
    """Local addresses are written with one slash or with three; here it is one."""
    return "file:/" + uri[5:].lstrip("/") if uri.startswith("file:/") else uri


def uri(spark: SparkSession, path: str) -> str:
    """The full address of a path."""
    fs, p = _fs(spark, path)
    return plain_uri(fs.makeQualified(p).toUri().toString())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a hidden sibling, then rename."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
