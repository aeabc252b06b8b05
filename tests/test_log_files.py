"""Log files are loaded once each, line by line; all lines are made up for the test."""

import gzip

import pytest

from playlens.session import prepare
from playlens.streaming.log_files import load_log_files

GOOD = "user_1\t2009-10-04T23:08:57Z\t\tArtist {0}\t\tTitle \" {0}"


@pytest.mark.parametrize("block", ["128m", "400"])
def test_each_file_once_with_the_places_of_its_lines(spark, tmp_path, block):
    prepare(spark)
    folder = tmp_path / "files"
    folder.mkdir()
    first = [GOOD.format(k) if k % 7 else f"damaged\r{k}" for k in range(60)]
    second = ["", GOOD.format("é "), GOOD.format("x\r")]
    (folder / "a.txt").write_bytes("\n".join(first).encode() + b"\n")
    (folder / "b.txt.gz").write_bytes(gzip.compress("\n".join(second).encode() + b"\n"))

    def load():
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        plays, damaged = load_log_files(spark, str(folder), str(tmp_path / "loaded"), str(tmp_path / "checkpoint"))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        name = lambda row: row["file"].rsplit("/", 1)[1]
        return (sorted((name(row), row["line"], row["artist"]) for row in plays.collect()),
                sorted((name(row), row["line"], row["text"]) for row in damaged.collect()))

    good = [("a.txt", k + 1, f"Artist {k}") for k in range(60) if k % 7]
    good += [("b.txt.gz", 2, "Artist é "), ("b.txt.gz", 3, "Artist x\r")]
    bad = [("a.txt", k + 1, f"damaged\r{k}") for k in range(0, 60, 7)] + [("b.txt.gz", 1, "")]
    assert load() == (sorted(good), sorted(bad)) == load()
    (folder / "c.txt").write_text(GOOD.format("late"))
    assert load() == (sorted([*good, ("c.txt", 1, "Artist late")]), sorted(bad))
