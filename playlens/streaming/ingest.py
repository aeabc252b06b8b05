"""Incremental ingest of the play log into the plays table.

A file-source stream (files arrive in ``seq`` order) appended by the Parquet
file sink: the sink's commit log makes every micro-batch land exactly once,
and the checkpoint's offset log lets a restarted query resume after the last
committed file, neither skipping nor repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import PLAY_LOG


def play_log_stream(spark: SparkSession, source: str, base_path: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PLAY_LOG)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def start_ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str, base_path: str | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process everything available now, then stop (re-run to pick up new files)."""
    stream = play_log_stream(spark, source, base_path, max_files_per_trigger)
    return (stream.writeStream.format("parquet")
                  .option("path", table_dir)
                  .option("checkpointLocation", checkpoint)
                  .outputMode("append")
                  .trigger(availableNow=True)
                  .start())


def ingest(spark: SparkSession, source: str, table_dir: str, checkpoint: str, base_path: str | None = None,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest to completion and return the plays table."""
    query = start_ingest(spark, source, table_dir, checkpoint, base_path, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(table_dir)
