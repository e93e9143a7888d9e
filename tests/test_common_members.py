"""Items with common members, against counts of every pair."""

import random

import pytest

from flatlog.operators import common_members


def brute_force(rows, first):
    members = {}
    for member, item in rows:
        if member is not None and item is not None:
            members.setdefault(item, set()).add(member)
    found = []
    for item, own in members.items():
        others = sorted((-len(own & theirs), other) for other, theirs in members.items() if other != item)
        found += [(item, other, -n, rank) for rank, (n, other) in enumerate(others[:first], 1) if n <= -2]
    return sorted(found)


@pytest.mark.parametrize("seed,crawlers", [(1, 0), (2, 1), (3, 3), (4, 12)])
def test_equals_a_count_of_every_pair(spark, seed, crawlers):
    draw = random.Random(seed)
    rows = [(f"r{draw.randrange(30)}", draw.randrange(40)) for _ in range(120)]
    rows += [(f"crawler{n}", item) for n in range(crawlers) for item in range(40) if draw.random() < 0.8]
    rows += rows[:10] + [("", 1), ("", 2), (None, 1), (None, 2), ("r1", None)]
    table = spark.createDataFrame(rows, "who string, what bigint")
    found = common_members.items_with_common_members(table, "who", "what", first=4)
    assert found.columns == ["item", "other", "members", "rank"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4)


def test_no_rows(spark):
    table = spark.createDataFrame([], "who string, what bigint")
    assert common_members.items_with_common_members(table, "who", "what").count() == 0
