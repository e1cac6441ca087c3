"""Columns that identify a row, against trying every set (made-up rows)."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from cooplens.plans import keys as search
from cooplens.plans.keys import candidate_keys


def plain_keys(rows, names, largest):
    rows, keys = set(rows), []
    for size in range(1, largest + 1):
        for places in combinations(range(len(names)), size):
            if not any(set(k) <= set(places) for k in keys) \
                    and len({tuple(r[i] for i in places) for r in rows}) == len(rows):
                keys.append(places)
    return [tuple(names[i] for i in k) for k in keys]


@pytest.mark.parametrize("seed", range(3))
def test_keys_equal_those_of_trying_all_sets(spark, seed):
    chance = random.Random(seed)
    value = lambda n: chance.choice([None, *range(n)])
    rows = [(value(9), value(9), value(4), value(40), n // 2, n % 2) for n in range(60)]
    df = spark.createDataFrame(rows + rows[:5], "a int, b int, c int, d int, e int, f int")
    found = candidate_keys(df, 4)
    assert found == plain_keys(rows, df.columns, 4)
    assert ("e", "f") in found


def test_null_in_different_columns_tells_rows_apart(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (1, 1), (None, None)], "a int, b int")
    assert candidate_keys(df) == [("a", "b")]
    assert candidate_keys(df.limit(0)) == [("a",), ("b",)]


def test_sets_with_a_nearly_unique_column_are_checked_on_few_rows(spark, monkeypatch):
    chance = random.Random(5)
    rows = [(n if n > 5 else n // 2, chance.randrange(60), chance.randrange(60), n % 2, n % 3)
            for n in range(400)]
    df = spark.createDataFrame(rows + rows[:9], "a int, b int, c int, d int, e int")
    checked = []
    hashed = search.hashed
    monkeypatch.setattr(search, "PART_ROWS", 100)
    monkeypatch.setattr(search, "hashed", lambda some: checked.append(some.distinct().count()) or hashed(some))
    assert candidate_keys(df) == plain_keys(rows, df.columns, 3)
    assert 6 in checked and max(checked) < len(rows)
