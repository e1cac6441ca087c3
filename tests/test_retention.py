"""First-in-first-out matching of deposits and withdrawals, against a plain loop (made-up rows)."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal as D

import pytest
from builders import account, frame, movement
from cooplens.plans import retention

HOT = "000000000999"
DAY = dt.date(2024, 6, 30)


def plain_matches(rows):
    """Keep a queue of deposits per account, and let each withdrawal eat from its front."""
    out, queues = [], defaultdict(deque)
    for r in sorted(rows, key=lambda r: (r[0], r[10], r[3])):
        queue, left = queues[r[0]], r[1]
        if r[6] % 2:
            queue.append([r, left])
            continue
        while left and queue:
            deposit, there = queue[0]
            part = min(left, there)
            out.append((r[0], deposit[3], r[3], part, (r[10].date() - deposit[10].date()).days, "DEPOSITO" in deposit[4]))
            left, queue[0][1] = left - part, there - part
            if not queue[0][1]:
                queue.popleft()
        if left:
            out.append((r[0], None, r[3], left, None, False))
    out += [(a, d[3], None, rest, None, "DEPOSITO" in d[4]) for a, q in queues.items() for d, rest in q]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_rows", [50_000, 40])
def test_matches_equal_a_plain_loop_with_a_hot_account(spark, block_rows):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(900))
        rows.append(movement(i + 1, when, numerocuenta=HOT if i % 3 == 0 else f"{rng.randrange(60):012d}",
                             importe1=D(rng.choice([rng.randrange(1, 30_000), 5000])) / 100,
                             tipomovimiento=rng.randrange(1, 9), observacion=rng.choice(["DEPOSITO EN CUENTA", "OTRO"])))
    accounts = frame(spark, "accounts", [account(a, dw_fechacarga=DAY) for a in {r[0] for r in rows}])
    moves = frame(spark, "movements", rows + rows[:20])
    got = retention.fresh_money_retention(moves, accounts, DAY, block_rows).collect()
    assert sorted(map(tuple, got), key=str) == plain_matches(rows)
    none = retention.fresh_money_retention(moves.limit(0), accounts, DAY, block_rows)
    assert none.count() == 0
