"""Conversion of risk outflows to soles on hand-built rows (made-up values)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cooplens.plans.outflows import OUTFLOW_COLUMNS, outflows_in_soles

RATES = "fecha date, codigotipocambio int, compra decimal(15,3), venta decimal(15,3), promedio decimal(15,3)"


def _outflows(spark, rows):
    full = [(None, "000000000001", "ANA", "AHV", "Efectivo", moneda, importe, fecha, "10:00:00",
             "1", "U0001", None) for moneda, importe, fecha in rows]
    schema = ("CODIGOSOCIO string, NUMEROCUENTA string, NOMBRECOMPLETO string, PRODUCTO string, "
              "FORMAPAGO string, MONEDA string, IMPORTE decimal(18,2), FECHA date, HORA string, "
              "AGENCIA string, USUARIO string, OBSERVACION string")
    return spark.createDataFrame(full, schema)


def test_dollars_use_the_type_three_average_of_their_own_day(spark):
    d1, d2, d3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)
    rates = spark.createDataFrame([
        (d1, 3, D("3.700"), D("3.720"), D("3.710")),
        (d1, 3, D("3.700"), D("3.720"), D("3.710")),  # delivered twice
        (d1, 1, D("9.000"), D("9.000"), D("9.000")),
        (d2, 3, D("3.800"), D("3.820"), D("3.815")),
    ], RATES)
    out = _outflows(spark, [("D", D("100.00"), d1), ("D", D("10.01"), d2), ("S", D("50.00"), d1),
                            ("D", D("5.00"), d3), ("D", None, d1)])
    got = outflows_in_soles(out, rates)
    assert got.columns == [*OUTFLOW_COLUMNS, "TIPOCAMBIO", "IMPORTESOLES"]
    rows = sorted((r.MONEDA, r.FECHA, str(r.IMPORTE), r.TIPOCAMBIO, r.IMPORTESOLES)
                  for r in got.collect())
    assert rows == [
        ("D", d1, "100.00", D("3.710"), D("371.00")),
        ("D", d1, "None", D("3.710"), None),
        ("D", d2, "10.01", D("3.815"), D("38.19")),
        ("D", d3, "5.00", None, None),
        ("S", d1, "50.00", None, D("50.00")),
    ]


def test_two_different_rates_on_one_day_fail(spark):
    d1 = dt.date(2024, 3, 1)
    rates = spark.createDataFrame([(d1, 3, D("3.7"), D("3.7"), D("3.710")),
                                   (d1, 3, D("3.7"), D("3.7"), D("3.720"))], RATES)
    with pytest.raises(Exception, match="several exchange rates"):
        outflows_in_soles(_outflows(spark, [("D", D("1.00"), d1)]), rates).collect()


def test_rates_are_reduced_per_day_and_broadcast(spark):
    d1 = dt.date(2024, 3, 1)
    rates = spark.createDataFrame([(d1, 3, D("3.7"), D("3.7"), D("3.710"))], RATES)
    out = outflows_in_soles(_outflows(spark, [("D", D("1.00"), d1)]), rates)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "SortMergeJoin" not in plan
