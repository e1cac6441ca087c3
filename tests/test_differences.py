"""Differences between two copies of a table (made-up rows)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from builders import frame, movement
from cooplens.plans import differences
from pyspark.sql import functions as F


def _copies():
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, 9)
    rows = [movement(i, start + dt.timedelta(days=rng.randrange(6)), importe1=rng.choice([None, D(i)]),
                     numerocuenta=f"{i % 3 and i:012d}") for i in range(1, 2001)]
    other = {r[3]: r for r in rows}
    for i in rng.sample(range(1, 2001), 40):
        r = list(other.pop(i))
        if i % 4:
            r[(1, 4, 12)[i % 3]] = (D("0.01") if r[1] is None else None, "deposito en cuenta", dt.date(2024, 3, 1))[i % 3]
            other[i] = tuple(r)
    other |= {i: movement(i, start) for i in range(5000, 5005)}
    return rows + rows[:10], [*other.values()]


def plain_differences(rows, others, columns):
    a, b = ({r[3]: r for r in side} for side in (rows, others))
    out = []
    for key in a.keys() | b.keys():
        changed = sorted(c for c, x, y in zip(columns, a.get(key, ()), b.get(key, ())) if x != y)
        if key not in a or key not in b or changed:
            kind = "FALTA" if key not in b else "SOBRA" if key not in a else "CAMBIA"
            out.append((key, (a.get(key) or b[key])[12], kind, ", ".join(changed) if kind == "CAMBIA" else None))
    return sorted(out)


@pytest.mark.parametrize("part_rows, broadcast", [(1000, 100_000), (7, 0)])
def test_all_differences_are_found(spark, monkeypatch, part_rows, broadcast):
    monkeypatch.setattr(differences, "MAX_BROADCAST_PARTS", broadcast)
    rows, others = _copies()
    a, b = frame(spark, "movements", rows), frame(spark, "movements", others)
    got = differences.locate_load_differences(a, b, part_rows=part_rows).collect()
    assert sorted(map(tuple, got)) == plain_differences(rows, others, a.columns)
    assert differences.locate_load_differences(a, a).count() == 0
    assert differences.locate_load_differences(a.limit(0), b).count() == len(others)


def test_a_null_that_moves_to_another_column_is_a_difference(spark):
    rows = [movement(i, dt.datetime(2024, 1, 1, 9), observacion=None, codigousuario="X") for i in range(5)]
    moved = [movement(i, dt.datetime(2024, 1, 1, 9), observacion="X", codigousuario=None) for i in range(5)]
    found = differences.locate_load_differences(frame(spark, "movements", rows), frame(spark, "movements", moved))
    assert {r["Columnas"] for r in found.collect()} == {"codigousuario, observacion"}


def test_only_rows_of_differing_parts_are_shuffled(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/movements.parquet")
    day = F.lit("2024-04-09").cast("date")
    changed = (F.col("dw_fechacarga") == day) & (F.col("numerocaja") % 50 == 0)
    other = rows.withColumn("importe1", F.when(changed, F.lit(-1).cast("decimal(18,2)")).otherwise(F.col("importe1")))
    load = rows.where(F.col("dw_fechacarga") == day)
    left, right = differences.differing_rows(rows, other, "numerocaja", "dw_fechacarga", part_rows=5)
    assert 0 < left.count() < load.count() / 2 and left.count() == right.count()
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    assert "dw_fechacarga" in plan.split("PushedFilters")[1]
