"""Shuffles of the listening jobs are cut by the size of the play log."""

from pyspark.sql import functions as F

from playlens import jobs, session


def test_a_large_log_is_cut_into_more_partitions(spark, sf0001, monkeypatch):
    settings = {"spark.sql.shuffle.partitions": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    monkeypatch.setattr(session, "PARTITION_BYTES", 2000)
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        parts = jobs.user_diversity(spark, sf0001).select(F.spark_partition_id().alias("part"))
        assert parts.distinct().count() > 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
