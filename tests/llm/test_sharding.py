"""Sharding: every row in one place, even shards, equal texts together."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from playlens.llm.sharding import assign_shards, pack
from playlens.llm.textblocks import text_session

# The last columns clash with names that the operator uses itself.
SCHEMA = "doc_id long, text string, shard string, size string, item int"


def deal(spark, texts, shards):
    rows = [(None if k == 7 else k, text, "x", "y", 0) for k, text in enumerate(texts)]
    found = assign_shards(text_session(spark).createDataFrame(rows, SCHEMA).repartition(5), shards).collect()
    assert sorted(((row["doc_id"] if row["doc_id"] is not None else 7, row["size"], row["text_crc32"]) for row in found)) \
        == [(k, len((text or "").encode()) + 16, crc32((text or "").encode())) for k, text in enumerate(texts)]
    slots = defaultdict(list)
    for row in found:
        slots[row["shard"]].append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    loads = np.zeros((2, shards))
    for row in found:
        loads[:, row["shard"]] += row["size"], 1
    return {row["doc_id"]: row["shard"] for row in found}, loads


def prose(rng, count):
    return [" ".join("né" * rng.randint(1, 4) for _ in range(int(rng.paretovariate(1.2) * 5) % 900 + 1)) for _ in range(count)]


def test_shards_are_even_and_groups_stay_together(spark):
    rng = random.Random(6)
    texts = [None, "", *prose(rng, 4000)]
    texts += [text for text in texts[2:40] for _ in range(rng.randint(1, 9))]
    shard, loads = deal(spark, texts, 8)
    assert np.ptp(loads[0]) < 0.01 * loads[0].mean()
    assert np.ptp(loads[1]) < 0.05 * loads[1].mean()
    places = defaultdict(set)
    for k, text in enumerate(texts):
        if k != 7:
            places[text or ""].add(shard[k])
    assert all(len(own) == 1 for own in places.values())


def test_group_larger_than_a_shard_is_spread(spark):
    texts = prose(random.Random(1), 2000) + ["one text of a very large group"] * 3000
    _, loads = deal(spark, texts, 10)
    assert np.ptp(loads[0]) < 0.01 * loads[0].mean()


@pytest.mark.parametrize("texts", [[], ["only one"], [None, None, "", "a"]])
def test_fewer_rows_than_shards(spark, texts):
    deal(spark, texts, 40)


def test_item_goes_where_its_weights_meet_most_room():
    rng = np.random.default_rng(2)
    weights = rng.random((60, 3)) / 12
    room, expected = np.ones((4, 3)), {}
    for item in sorted(range(60), key=lambda k: (-max(weights[k]), k)):
        fits = [sum(a * b for a, b in zip(own, weights[item])) for own in room]
        expected[item] = max(range(4), key=lambda shard: (fits[shard], -shard))
        room[expected[item]] -= weights[item]
    assert pack(weights, 4).tolist() == [expected[item] for item in range(60)]
