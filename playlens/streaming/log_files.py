"""Raw log files loaded into the plays table as they arrive, each once.

A run takes the files that no earlier run has seen as one batch.  The batch is written
into folders of its own and then recorded under its number, so one that is repeated
after a failure takes the place of its first attempt, and readers see whole batches only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.log_lines import split_lines
from ..sources.manifest import keep, kept_paths
from ..sources.sinks import write_table

PLAYS = ("file string, line bigint, user_id string, ts timestamp, artist_id string, artist string, track_id string, "
         "track string")
DAMAGED = "file string, line bigint, text string, reason string"


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``(file, line, text)``: text rows of files with their places from 1 on.

    A large file is read in several blocks; each numbers its own lines, and the counts of
    the blocks before it are added.
    """
    read = lines.select("value", F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = read.groupBy("file", "block").count().select(
        "file", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("file", "block").orderBy("at"))
    return (read.withColumn("own", own).join(starts, ["file", "block"])
                .select("file", (F.col("start") + F.col("own")).alias("line"), F.col("value").alias("text")))


def load_log_files(spark: SparkSession, folder: str, target: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Load what is new in ``folder`` and return all plays and all damaged lines so far.

    Files are UTF-8 text, plain or compressed; a line ends at a line feed only.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        run = f"{target}/batch-{batch_id}-{uuid.uuid4().hex[:8]}"
        lines = numbered_lines(batch).select(F.struct("file", "line").alias("line_no"), F.col("text").alias("line"))
        plays, damaged = split_lines(lines.checkpoint())
        keep(batch.sparkSession, target, {
            f"plays/{batch_id}": write_table(plays.select("seq.file", "seq.line", *plays.columns[1:]), f"{run}/plays"),
            f"damaged/{batch_id}": write_table(
                damaged.select("line_no.file", "line_no.line", F.col("line").alias("text"), "reason"), f"{run}/damaged")})

    files = spark.readStream.format("text").option("lineSep", "\n").load(folder)
    (files.select("value", "_metadata").writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
          .trigger(availableNow=True).start().awaitTermination())
    return tuple(_all(spark, target, name, schema) for name, schema in (("plays", PLAYS), ("damaged", DAMAGED)))


def _all(spark: SparkSession, target: str, name: str, schema: str) -> DataFrame:
    paths = [path for key, path in kept_paths(spark, target).items() if key.startswith(f"{name}/")]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
