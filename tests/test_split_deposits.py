"""Split deposits against a plain search of each account."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from builders import frame, movement
from cooplens.plans import split_deposits

HOT = "000000000999"


def plain_patterns(rows, limit, days):
    accounts = defaultdict(list)
    for r in {r["numerocaja"]: r for r in rows}.values():
        if r["estado"] == 1 and r["tipomovimiento"] % 2 and r["formapago"] == 1 and r["importe1"] and 0 < r["importe1"] < limit:
            accounts[r["numerocuenta"]].append((r["fechausuario"], r["numerocaja"], r["importe1"]))
    out = []
    for name, deposits in accounts.items():
        deposits.sort()
        at = 0
        while at < len(deposits):
            total, end = D(0), at
            while end < len(deposits) and total < limit:
                total, end = total + deposits[end][2], end + 1
            first, last = deposits[at][0], deposits[end - 1][0]
            if total >= limit and (last.date() - first.date()).days < days:
                out.append((name, deposits[at][1], first, last, end - at, total))
                at = end
            else:
                at += 1
    return sorted(out)


@pytest.mark.parametrize("block_rows", [50_000, 50])
def test_patterns_equal_a_plain_search_with_a_hot_account(spark, block_rows):
    """Made-up deposits, many of which reach the limit exactly."""
    rng = random.Random(8)
    rows = [movement(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(1500)),
                     numerocuenta=HOT if i % 3 == 0 else f"{rng.randrange(40):012d}", tipomovimiento=rng.choice([1, 1, 3, 2]),
                     importe1=rng.choice([D(250), D(500), D(rng.randrange(99_999)) / 100, None])) for i in range(1500)]
    moves = frame(spark, "movements", rows + rows[:30])
    got = split_deposits.split_deposit_patterns(moves, 1000, 3, block_rows).collect()
    assert sorted(map(tuple, got)) == plain_patterns(moves.collect(), 1000, 3)
    assert len(got) > 100
    assert split_deposits.split_deposit_patterns(moves.limit(0)).count() == 0


def test_extract_equals_a_plain_search(spark, sf001):
    moves = spark.read.parquet(f"{sf001}/movements.parquet")
    got = split_deposits.split_deposit_patterns(moves).collect()
    assert sorted(map(tuple, got)) == plain_patterns(moves.collect(), 10_000, 7)
