"""Reading saved model labels back.

A missing table, or one without the three label columns, yields an empty
table with the fixed schema instead of an error, so downstream jobs (peer
lists, panels) degrade to their no-model behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists
from .tables import SAVED_LABELS

_MALFORMED = ("UNABLE_TO_INFER_SCHEMA", "CANNOT_READ_FILE_FOOTER", "not a Parquet file")


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, kmeans_cluster, bicluster)`` from ``path``, or an empty typed table."""
    empty = spark.createDataFrame([], SAVED_LABELS)
    if not path_exists(spark, path):
        return empty
    try:
        df = spark.read.parquet(path)
    except Exception as error:
        # Only a file of another format counts as malformed; a failed read is the caller's to see.
        if any(sign in str(error) for sign in _MALFORMED):
            return empty
        raise
    names = set(df.columns)
    if not {f.name for f in SAVED_LABELS.fields} <= names:
        return empty
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SAVED_LABELS.fields])
