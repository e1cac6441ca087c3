"""Distributions of successive loads, against exact ones (made-up amounts)."""

from __future__ import annotations

import datetime as dt
import os
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest
from cooplens import jobs
from cooplens.plans import drift


def exact_distance(old, new):
    old, new = sorted(old), sorted(new)
    share = lambda values, x: bisect_right(values, x) / len(values)
    return max(abs(share(old, x) - share(new, x)) for x in {*old, *new})


def check(rows, loads):
    """``loads``: the values of each load by table, column and date."""
    before = {}
    assert len(rows) == len(loads)
    for r in sorted(rows, key=lambda r: (r.TableName, r.ColumnsName, r.Fecha)):
        values = loads[r.TableName, r.ColumnsName, r.Fecha]
        filled = sorted(v for v in values if v is not None)
        assert (r.Filas, r.Nulos) == (len(values), len(values) - len(filled))
        old = before.get((r.TableName, r.ColumnsName))
        before[r.TableName, r.ColumnsName] = filled
        if filled:
            places = bisect_left(filled, r.Mediana), bisect_right(filled, r.Mediana)
            assert places[0] < places[1]
            room = max(1, len(filled) / 100)
            assert places[0] - room <= len(filled) / 2 <= places[1] + room
        else:
            assert r.Mediana is None
        if old and filled:
            assert r.Distancia == pytest.approx(exact_distance(old, filled), abs=0.02)
        else:
            assert r.Distancia is None


def test_drift_of_odd_loads(spark, scratch):
    chance = random.Random(3)
    day = lambda n: dt.date(2024, 1, 1 + n)
    values = [[5.0], [5.0, 5.0], [None], [1.0, None], [2.0, 3.0, 4.0],
              [float(chance.choice([10, 10, 20, 999])) for _ in range(500)],
              [float(chance.choice([10, 20, 20, 999])) for _ in range(9000)],
              [chance.gauss(50, 9) * 100 // 1 / 100 for _ in range(9000)],
              [chance.gauss(55, 9) * 100 // 1 / 100 for _ in range(9000)]]
    loads = {("pagos", "importe", day(n)): [None if v is None else round(v, 2) for v in load]
             for n, load in enumerate(values)}
    rows = [(date, v) for (_, _, date), load in loads.items() for v in load]
    df = spark.createDataFrame([*rows, (None, 7.0)], "dw_fechacarga date, Importe double")
    df = df.selectExpr("dw_fechacarga", "CAST(Importe AS DECIMAL(18,2)) AS Importe")
    drift.record_summaries(spark, {"Pagos": (df, ["Importe"])}, os.path.join(scratch, "all"))
    found = drift.drift(spark.read.parquet(os.path.join(scratch, "all"))).collect()
    exact = {k: [None if v is None else Decimal(str(v)) for v in load]
             for k, load in loads.items()}
    check(found, exact)


def test_known_loads_are_not_read_again(spark, scratch):
    history = os.path.join(scratch, "history")
    load = lambda day, *amounts: spark.createDataFrame(
        [(dt.date(2024, 1, day), a) for a in amounts], "dw_fechacarga date, importe double")
    record = lambda df: drift.record_summaries(spark, {"pagos": (df, ["importe"])}, history)
    record(load(1, 1.0, 2.0))
    record(load(1, 70.0).unionByName(load(2, 100.0, 200.0)))
    record(load(2, 70.0))
    rows = drift.drift(spark.read.parquet(history)).orderBy("Fecha").collect()
    assert [(r.Fecha.day, r.Filas, r.Distancia) for r in rows] == [(1, 2, None), (2, 2, 1.0)]


def test_drift_of_the_extract(spark, data_root):
    folder = os.path.join(data_root, "odd")
    loads = defaultdict(list)
    for table, columns in jobs.DRIFT_COLUMNS.items():
        rows = spark.read.parquet(f"{folder}/{table}.parquet").select("dw_fechacarga", *columns)
        for row in rows.collect():
            for column in columns:
                loads[table, column, row.dw_fechacarga].append(row[column])
    check(jobs.profile_drift(spark, folder).collect(), loads)
