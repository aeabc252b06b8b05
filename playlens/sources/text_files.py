"""Readers for the raw tab-separated exports.

Play log: headerless TSV, six columns ``userid, timestamp, artist id, artist
name, track id, track name``.  Text is read verbatim: no quote character, no
escape, and only an empty field is null, so names such as ``NA`` or titles
starting with ``"`` survive.  ``seq`` numbers the rows in file order (files in
path order, rows in position order) with a distributed sort and index, so
"the first n rows" keeps its meaning.

Profiles: TSV with a header; the key column is ``#id`` when present, else
``userid``; ``age`` and ``gender`` are optional (missing columns read as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import PLAY_LOG

RAW_PLAY_COLUMNS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("ts_text", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track", T.StringType()),
])


def _verbatim_tsv(spark: SparkSession, path: str, header: bool, schema: T.StructType | None = None):
    reader = (spark.read.option("sep", "\t").option("header", str(header).lower())
                   .option("quote", "\u0000").option("escape", "\u0000")
                   .option("nullValue", "").option("emptyValue", "")
                   .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
                   .option("mode", "PERMISSIVE").option("encoding", "UTF-8"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_play_log_tsv(spark: SparkSession, path: str) -> DataFrame:
    """The play log from headerless TSV as the typed plays table, with ``seq``."""
    raw = _verbatim_tsv(spark, path, header=False, schema=RAW_PLAY_COLUMNS)
    positioned = raw.select("*", F.input_file_name().alias("_file"),
                            F.monotonically_increasing_id().alias("_pos"))
    ordered = positioned.orderBy("_file", "_pos")
    schema = T.StructType(ordered.schema.fields + [T.StructField("seq", T.LongType())])
    numbered = spark.createDataFrame(ordered.rdd.zipWithIndex().map(lambda ri: tuple(ri[0]) + (ri[1],)), schema)
    ts = F.to_timestamp(F.col("ts_text"))
    return numbered.select(*[(ts if f.name == "ts" else F.col(f.name)).alias(f.name) for f in PLAY_LOG.fields])


def read_profiles_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Profiles from TSV with a header: ``(user_id, age, gender)``."""
    raw = _verbatim_tsv(spark, path, header=True)
    cols = set(raw.columns)
    key = "#id" if "#id" in cols else "userid"
    if key not in cols:
        raise ValueError("profiles need a '#id' or 'userid' column")
    age = F.col("age").try_cast("double") if "age" in cols else F.lit(None).cast("double")
    gender = F.col("gender") if "gender" in cols else F.lit(None).cast("string")
    return raw.select(F.col(f"`{key}`").alias("user_id"), age.alias("age"), gender.alias("gender"))
