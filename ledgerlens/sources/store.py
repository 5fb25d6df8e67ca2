"""Versioned table folders: complete-or-invisible writes without deleting anything.

A stored table lives in a folder holding one sub-folder per written version
and a ``_CURRENT`` pointer naming the committed one.  A writer fills a fresh
version folder and only then swaps the pointer (write a temporary file, then
rename it over the pointer), so readers see either the old complete version or
the new complete version, never a mix, and a job stopped part-way leaves only
an uncommitted folder that the next run ignores.  Nothing is ever deleted:
superseded versions stay for rollback until an operator removes them.

File system access goes through Hadoop's FileSystem API.  The pointer is replaced
atomically where a rename is atomic: on local disks and HDFS.  On object stores a
rename is often a copy, and a reader may briefly find no pointer.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.isFile(jpath))


def files_digest(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and modification times of all files under ``paths``."""
    found = []
    for path in paths:
        fs, jpath, _ = _fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def input_bytes(df: DataFrame) -> int:
    """Size of all files that ``df`` reads; 0 for a frame without files."""
    spark = df.sparkSession
    total = 0
    for uri in df.inputFiles():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spark.sparkContext._jvm.java.net.URI(uri))
        total += path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return total


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically replace a small text file (temporary file, then rename)."""
    fs, jpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(jpath):
        # Hadoop's rename never overwrites; FileContext-style rename with OVERWRITE does.
        rename_opt = jvm.org.apache.hadoop.fs.Options.Rename
        overwrite = spark.sparkContext._gateway.new_array(rename_opt, 1)
        overwrite[0] = rename_opt.OVERWRITE
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            jpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
        )
        fc.rename(tmp, jpath, overwrite)
    elif not fs.rename(tmp, jpath):
        raise OSError(f"could not rename {tmp} to {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines).strip()


def current_version(spark: SparkSession, table: str) -> str | None:
    """Name of the committed version of a stored table, or None."""
    return read_text(spark, f"{table.rstrip('/')}/{POINTER}") or None


def current_path(spark: SparkSession, table: str) -> str | None:
    version = current_version(spark, table)
    return None if version is None else f"{table.rstrip('/')}/{version}"


def new_version_name(tag: str = "v") -> str:
    """A fresh, never-used version folder name starting with ``tag``."""
    return f"{tag}-{uuid.uuid4().hex}"


def write_version(df: DataFrame, table: str, tag: str = "v", partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a fresh version folder of ``table`` and commit it; returns that folder.

    The folder name is new for every call, so a retried write never touches
    the folder of an earlier attempt.
    """
    spark = df.sparkSession
    version = new_version_name(tag)
    path = f"{table.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    write_text(spark, f"{table.rstrip('/')}/{POINTER}", version)
    return path


def read_current(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The committed version of ``table`` (None if nothing was committed yet)."""
    path = current_path(spark, table)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
