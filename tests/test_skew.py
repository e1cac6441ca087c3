"""A hot key: one account holding a third of all movements (made-up rows).

The per-account reports must stay exact, and their plans must reduce the
hot account's rows before the shuffle (partial aggregation), so no task
receives all of its raw rows.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from builders import CODES, account, frame, movement, person
from cooplens.operators.relational import first_per_group
from cooplens.plans import fresh_money, quality
from pyspark.sql import functions as F

HOT = "000000000999"


def _movements(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        account = HOT if i % 3 == 0 else f"{rng.randrange(1, 150):012d}"
        when = dt.datetime(2024, 1 + rng.randrange(0, 3), 1 + rng.randrange(0, 28), rng.randrange(0, 24))
        rows.append(movement(i + 1, when, numerocuenta=account,
                             importe1=D(rng.randrange(1, 100000)) / 100, tipomovimiento=2))
    rows.append(rows[5])  # the same till delivered twice
    return frame(spark, "movements", rows), rows


def test_top_accounts_are_exact_with_a_hot_account(spark):
    df, rows = _movements(spark)
    got = [(r.Mes, r.Rango, r.numerocuenta, r.Movimientos, r.Importe)
           for r in quality.top_accounts_by_volume(df).orderBy("Mes", "Rango").collect()]
    seen, per = set(), defaultdict(lambda: [0, D(0)])
    for r in rows:
        if r[3] in seen:
            continue
        seen.add(r[3])
        key = (r[11].strftime("%Y-%m"), r[0])
        per[key][0] += 1
        per[key][1] += r[1]
    expected = []
    for month in sorted({m for m, _ in per}):
        ranked = sorted(((a, n, amt) for (m, a), (n, amt) in per.items() if m == month),
                        key=lambda t: (-t[1], -t[2], t[0]))[:20]
        expected += [(month, i + 1, a, n, amt) for i, (a, n, amt) in enumerate(ranked)]
    assert got == expected
    assert got[0][2] == HOT


def test_first_row_per_account_is_exact_and_partially_aggregated(spark):
    df, rows = _movements(spark)
    first = first_per_group(df, ["numerocuenta"], ["fechausuario", "numerocaja"],
                            ["fechausuario", "numerocaja"])
    plan = first._jdf.queryExecution().sparkPlan().toString()
    assert "partial_min" in plan
    got = {r.numerocuenta: (r.fechausuario, r.numerocaja) for r in first.collect()}
    expected = {}
    for r in rows:
        expected[r[0]] = min(expected.get(r[0], (r[10], r[3])), (r[10], r[3]))
    assert got == expected


def test_daily_active_accounts_estimate_with_a_hot_account(spark):
    df, rows = _movements(spark)
    exact = defaultdict(set)
    for r in rows:
        exact[(r[11].date(), r[9])].add(r[0])
    got = {(r.Fecha, r.Agencia): r.Cuentas
           for r in quality.approx_daily_active_accounts(df).collect()}
    assert set(got) == set(exact)
    for key, accounts in exact.items():
        assert abs(got[key] - len(accounts)) <= 0.05 * len(accounts)


def test_the_hot_account_is_split_in_the_fresh_money_joins(spark):
    """With broadcasts off, adaptive execution splits the account's rows at the join."""
    day = dt.date(2024, 1, 30)
    entered = dt.datetime(2024, 1, 29, 9)
    memo = "DEPOSITO EN CUENTA "
    rows = spark.range(60_000).select(
        F.when(F.col("id") % 3 == 0, HOT).otherwise(F.format_string("%012d", F.col("id") % 5000))
        .alias("numerocuenta"), "id")
    template = frame(spark, "movements", [movement(1, entered)]).drop("numerocuenta", "numerocaja", "observacion")
    moves = rows.crossJoin(F.broadcast(template)).select(
        "*", F.col("id").alias("numerocaja"), F.concat(F.lit(memo), F.sha2(F.col("id").cast("string"), 512))
        .alias("observacion")).select(frame(spark, "movements", []).columns).persist()
    accounts = frame(spark, "accounts", [account(a, dw_fechacarga=day) for a in
                                         [HOT, *(f"{i:012d}" for i in range(5000))]])
    persons, codes = frame(spark, "persons", [person(dw_fechacarga=day)]), frame(spark, "codes", CODES)
    extracts = {
        "report": lambda: fresh_money.fresh_money_report(moves, accounts, persons, codes, day),
        "period": lambda: fresh_money.fresh_money_for_period(
            moves, accounts, persons, codes, day, 202401, "2024-01-01", "2024-01-31"),
        "rolling": lambda: fresh_money.fresh_money_rolling(moves, accounts, persons, codes, day),
    }
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        for name, extract in extracts.items():
            result = extract()
            assert len(result.collect()) == 60_000, name
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString(), name
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
        moves.unpersist()
