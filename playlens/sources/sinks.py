"""Table and document sinks.

Result tables are Parquet.  A job writes each run into a folder of its own
(``mode='errorifexists'``) so nothing a previous run or another job wrote is
ever deleted; a small ``_LATEST`` pointer file names the newest complete
version of a table that is replaced run after run.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import file_system


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the written table (which also cuts lineage)."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    return df.checkpoint(eager=True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, target = file_system(spark, path)
    out = fs.create(target, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = file_system(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text


def publish_version(df: DataFrame, table_dir: str) -> str:
    """Write a new version of a replaced-each-run table and point readers at it.

    Earlier versions stay on disk untouched; readers follow ``_LATEST``.
    """
    version = f"{table_dir.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    write_table(df, version)
    write_text(df.sparkSession, f"{table_dir.rstrip('/')}/_LATEST", json.dumps({"path": version}))
    return version


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest published version of a table, or None if none exists."""
    text = read_text(spark, f"{table_dir.rstrip('/')}/_LATEST")
    if not text:
        return None
    return spark.read.parquet(json.loads(text)["path"])


def write_json_document(spark: SparkSession, path: str, document: dict) -> str:
    """Write one JSON document (a single file) to ``path``."""
    write_text(spark, path, json.dumps(document, indent=2, default=str))
    return path
