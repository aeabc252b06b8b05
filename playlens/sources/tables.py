"""Typed readers for the service's tables.

Every reader checks the stored schema against a fixed one and rejects a source
whose column names or types differ instead of coercing it.  Reading is lazy:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import path_exists

PLAY_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("gender", T.StringType()),
])

SAVED_LABELS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("kmeans_cluster", T.IntegerType()),
    T.StructField("bicluster", T.IntegerType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

SAVED_ACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("track", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PLAY_COLUMNS = ["seq", "user_id", "ts", "artist", "track"]


class SchemaMismatch(ValueError):
    """A source's columns or types differ from the fixed schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b)


def check_schema(df: DataFrame, expected: T.StructType, required_only: bool = False) -> DataFrame:
    """Select the expected columns, rejecting a missing column or a wrong type.

    Extra stored columns are allowed only when ``required_only`` is set (they
    are then pruned); otherwise the stored schema must match exactly.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in expected.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"missing column {field.name!r}; stored columns: {sorted(stored)}")
        if not _same_type(stored[field.name], field.dataType):
            raise SchemaMismatch(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if not required_only and set(stored) != {f.name for f in expected.fields}:
        extra = sorted(set(stored) - {f.name for f in expected.fields})
        raise SchemaMismatch(f"unexpected columns {extra}")
    return df.select(*[f.name for f in expected.fields])


def fail_on_duplicate_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Pass rows through, failing the job if ``key`` repeats.

    The check is a window count on the key; it shares the hash partitioning
    that user-keyed joins downstream need anyway.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    # A filter predicate, so the optimiser cannot prune the check away.
    unique = F.when(F.col("_key_rows") > 1, F.raise_error(F.lit(f"{what}: repeated {key}"))).otherwise(F.lit(True))
    return df.withColumn("_key_rows", n).where(unique).drop("_key_rows")


def read_play_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw play log: seq, user_id, ts (UTC), artist_id, artist, track_id, track."""
    return check_schema(spark.read.parquet(path), PLAY_LOG)


def read_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_play_log(spark, table_path(tables_dir, "play_log"))


def read_profiles(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Profiles keyed by user_id with the two used attributes, age and gender.

    Country and sign-up date are pruned at the scan.
    """
    df = check_schema(spark.read.parquet(path), PROFILES, required_only=True)
    return fail_on_duplicate_key(df, "user_id", "listener_profiles") if validate else df


def read_profile_table(spark: SparkSession, tables_dir: str, validate: bool = True) -> DataFrame:
    return read_profiles(spark, table_path(tables_dir, "listener_profiles"), validate)


def read_saved_labels(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Labels saved by an earlier model run: user_id, kmeans_cluster, bicluster."""
    return check_schema(spark.read.parquet(path), SAVED_LABELS, required_only=not strict)


def read_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved labels; without a table there are none, as before the first model run."""
    path = table_path(tables_dir, "saved_assignments")
    if not path_exists(spark, path):
        return spark.createDataFrame([], SAVED_LABELS)
    return read_saved_labels(spark, path, strict=False)


def read_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_schema(spark.read.parquet(table_path(tables_dir, "accounts")), ACCOUNTS, required_only=True)


def read_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_schema(spark.read.parquet(table_path(tables_dir, "saved_actions")), SAVED_ACTIONS)


def read_recent_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plays that follow the log."""
    return read_play_log(spark, table_path(tables_dir, "recent_plays"))


def read_library_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved-track actions of accounts that save whole libraries."""
    return check_schema(spark.read.parquet(table_path(tables_dir, "library_actions")), SAVED_ACTIONS)


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the raw log that are not loaded yet: line_no, line."""
    return check_schema(spark.read.parquet(table_path(tables_dir, "raw_log_lines")), LOG_LINES)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_schema(spark.read.parquet(table_path(tables_dir, "search_requests")), SEARCH_REQUESTS)


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_schema(spark.read.parquet(table_path(tables_dir, "embeddings")), EMBEDDINGS, required_only=True)


def plays_view(plays: DataFrame) -> DataFrame:
    """The five play columns the analytics use (the two id columns are unused)."""
    return plays.select(*PLAY_COLUMNS)
