"""The batch run with its options, and jobs before the first model run."""

import os
import shutil

import pytest

from playlens import jobs
from playlens.operators import clean as C
from playlens.plans.analysis import Options, run_analysis
from playlens.session import prepare
from playlens.sources import tables as T


def test_prefix_is_cut_by_a_filter(spark, sf0001):
    plays = T.read_plays(spark, sf0001)
    first = [row["seq"] for row in plays.select("seq").orderBy("seq").limit(700).collect()]
    prefix = C.scan_prefix(plays, 700)
    assert sorted(row["seq"] for row in prefix.collect()) == first
    assert "PushedFilters: [IsNotNull(seq), LessThanOrEqual(seq," in prefix._jdf.queryExecution().explainString(
        prefix.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert C.scan_prefix(plays, 10 ** 9).count() == plays.count() and C.scan_prefix(plays, 0).count() == 0


def test_run_with_options_writes_every_table(spark, sf0001, tmp_path):
    prepare(spark)
    plays = T.read_plays(spark, sf0001)
    options = Options(rows=3000, listeners=25, min_artist_plays=2, min_user_plays=5, k=3, n_blocks=2, sweep=(2, 3))
    written = {row["table_name"]: row["rows"] for row in run_analysis(
        spark, plays, T.read_profile_table(spark, sf0001), str(tmp_path), options).collect()}
    clean = C.clean_plays(C.sample_users(C.scan_prefix(plays, 3000), 25), 2, 5)
    listeners = clean.select("user_id").distinct().count()
    assert written["assignments"] == written["projection"] == listeners
    assert written["cluster_sizes"] == 3 and written["k_sweep"] == 2 and written["discriminative_features"] > 0
    sweep = spark.read.parquet(f"{tmp_path}/results/k_sweep").orderBy("k").collect()
    assert [row["k"] for row in sweep] == [2, 3] and sweep[0]["inertia"] > sweep[1]["inertia"]


@pytest.fixture()
def without_labels(sf0001, tmp_path):
    tables = shutil.copytree(sf0001, tmp_path / "tables")
    os.remove(tables / "saved_assignments.parquet")
    return str(tables)
