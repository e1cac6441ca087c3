"""Run-off reports on hand-built schedules (made-up loans)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from builders import frame
from cooplens.plans import runoff


def sched(code, n, estado, due, amort="10.00", saldo="100.00", socio="S1"):
    return (code, n, estado, due, D(amort), "PROPIA", socio, 0, D(saldo), D("0.00"),
            "G1", "J1", "F1", "SOCIO", "CONSUMO", "NO")


def pay(period, number, cuota, day):
    return (period, number, cuota, day, D("5.00"))


def test_settlement_date_by_status(spark):
    schedule = frame(spark, "loan_schedule", [
        sched("2023-0000001", 1, 1, dt.date(2024, 1, 1)),
        sched("2023-0000001", 2, 2, dt.date(2024, 2, 1)),
        sched("2023-0000001", 3, 3, dt.date(2024, 3, 1)),
    ])
    payments = frame(spark, "instalment_payments", [
        pay(2023, 1, n, d) for n in (1, 2, 3)
        for d in (dt.date(2024, 1, 5), dt.date(2024, 1, 9))])
    rows = runoff.instalment_settlement(schedule, payments).collect()
    assert [(r.n, r.FechaCancelacion, r.FechaPagoParcial) for r in rows] == [
        (1, dt.date(2024, 1, 9), None), (2, None, dt.date(2024, 1, 9)), (3, None, None)]


def test_amortisation_matrix_grain_and_horizon(spark):
    schedule = frame(spark, "loan_schedule", [
        sched("L1", 1, 0, dt.date(2024, 7, 1), saldo="100.00"),
        sched("L1", 2, 0, dt.date(2024, 8, 1), saldo="90.00"),
        sched("L2", 1, 0, dt.date(2030, 1, 1)),
        sched("L3", 1, 0, dt.date(2024, 6, 2)),
        sched("L3", 2, 0, dt.date(2024, 6, 30), amort="5.00"),
    ])
    wide = runoff.amortisation_matrix(schedule, dt.date(2024, 6, 15))
    assert wide.columns == ["codigosolicitud", "2024-06", "2024-07", "2024-08"]
    rows = sorted(wide.collect(), key=lambda r: (r[0], str(r[2])))
    assert [r[0] for r in rows] == ["L1", "L1", "L2", "L3"]
    assert rows[2][1:] == (None, None, None)
    assert rows[3]["2024-06"] == D("15.00")


def test_matrix_cells_add_up_to_the_schedule(spark, sf001):
    from cooplens.sources.tables import read_table

    schedule = read_table(spark, sf001, "loan_schedule")
    as_of = dt.date(2024, 6, 30)
    months = runoff.horizon_months(schedule, as_of)
    wide = runoff.amortisation_matrix(schedule, as_of, months=months)
    total_cells = wide.select(*[F.sum(F.col(f"`{m}`")).alias(m) for m in months]).first()
    by_month = dict(schedule.groupBy(F.date_format("fecini", "yyyy-MM").alias("m"))
                    .agg(F.sum("amortizacion")).collect())
    for m in months:
        assert total_cells[m] == by_month[m]


def test_overdue_counts_each_instalment_once(spark):
    schedule = frame(spark, "loan_schedule", [
        sched("L1", 1, 0, dt.date(2024, 1, 1), amort="10.00"),
        sched("L1", 1, 0, dt.date(2024, 1, 1), amort="12.00"),
        sched("L1", 2, 1, dt.date(2024, 2, 1)),
        sched("L1", 3, 2, dt.date(2024, 3, 1)),
    ])
    row = runoff.overdue_loans(schedule, dt.date(2024, 3, 31)).first()
    assert (row.Cuotas, row.Capital, row.DiasAtraso) == (2, D("20.00"), 90)
