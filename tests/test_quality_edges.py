"""Load validation on hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from builders import account, frame, movement
from cooplens.plans import quality


def test_values_are_rounded_before_summing_and_null_totals_dropped(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), D("0.005"), None), (dt.date(2024, 1, 1), D("0.005"), None)],
        "dw_fechacarga date, monto decimal(10,3), vacio int")
    rows = {r.ColumnsName: r.Valor
            for r in quality.control_totals_of(df, "t", "dw_fechacarga").collect()}
    assert rows == {"MONTO": D("0.02"), "QTY": D("2.00")}


def test_month_end_without_rows_has_null_count(spark):
    fact = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2024, 3, 2),)],
                                 "dw_fechacarga date")
    rows = {r.Fecha: (r.Filas, r.Etiqueta) for r in
            quality.load_completeness(fact, "dw_fechacarga", dt.date(2024, 3, 3),
                                      dt.date(2024, 1, 1)).collect()}
    assert rows[dt.date(2024, 1, 31)] == (None, None)
    assert rows[dt.date(2024, 2, 29)] == (1, "CIERRE MES")
    assert rows[dt.date(2024, 3, 2)] == (1, None)
    assert len(rows) == 5


def test_approximate_counts_stay_within_tolerance(spark, sf001):
    from pyspark.sql import functions as F

    from cooplens.sources.tables import read_table

    mov = read_table(spark, sf001, "movements")
    approx = quality.approx_daily_active_accounts(mov)
    exact = (mov.groupBy(F.to_date("fechamovimiento").alias("Fecha"),
                         F.col("codigoagencia").alias("Agencia"))
             .agg(F.count_distinct("numerocuenta").alias("n")))
    rows = approx.join(exact, ["Fecha", "Agencia"]).collect()
    within = [abs(r.Cuentas - r.n) <= 0.05 * r.n for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(ok for r, ok in zip(rows, within) if r.n <= 100)


def test_approximate_quantiles_rank_error(spark, sf001):
    from pyspark.sql import functions as F

    from cooplens.sources.tables import read_table

    mov = read_table(spark, sf001, "movements")
    approx = {(r.Agencia, r.Tipo): r for r in quality.approx_amount_quantiles(mov).collect()}
    values = {}
    for r in mov.where((F.col("estado") == 1) & F.col("importe1").isNotNull()).select(
            "codigoagencia", "tipomovimiento", "importe1").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = approx[key]
        assert row.Filas == n
        for q, got in ((0.5, row.Mediana), (0.95, row.P95)):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_completeness_counts_the_last_day_of_a_timestamp_column(spark):
    rows = [movement(i, dt.datetime(2024, 1, 31, 1 + i)) for i in range(3)]
    got = quality.load_completeness(frame(spark, "movements", rows), "fechausuario", "2024-01-31", "2024-01-01")
    assert {r.Fecha.day: r.Filas for r in got.collect()}[31] == 3


def test_orphan_movements_by_hand(spark):
    day = dt.datetime(2024, 1, 2, 9)
    rows = [movement(1, day), movement(2, day, numerocuenta="X"), movement(3, day, numerocuenta="X"),
            movement(3, day, numerocuenta="X"), movement(4, day, numerocuenta="Y"),
            movement(5, day + dt.timedelta(days=1), numerocuenta="X")]
    got = quality.orphan_movements(frame(spark, "movements", rows), frame(spark, "accounts", [account()]))
    assert sorted((r.dw_fechacarga.day, r.Filas, r.Cuentas) for r in got.collect()) == [(3, 4, 2), (4, 1, 1)]
