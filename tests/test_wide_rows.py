"""Rows that seldom repeat are shuffled before they are compared (made-up rows)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cooplens.plans import ingest, quality
from cooplens.schemas import source_schema
from cooplens.streaming.movements import delivered_once


@pytest.fixture
def movements(spark, tmp_path):
    rows = spark.range(40).select(*[
        F.col("id").cast("int").cast("string").cast(f.dataType).alias(f.name)
        if f.name in ("numerocaja", "numerocuenta", "importe1") else
        F.lit("1" if f.dataType.typeName() == "integer" else "2024-01-02").cast(f.dataType).alias(f.name)
        for f in source_schema("movements")])
    rows.union(rows.limit(3)).write.parquet(f"{tmp_path}/m")
    return spark.read.parquet(f"{tmp_path}/m")


def before_shuffles(df):
    """The steps of the plan between the tables and the first shuffle."""
    return df._jdf.queryExecution().sparkPlan().toString().rpartition("Exchange hashpartitioning")[2]


def test_repeated_rows_are_counted_after_a_shuffle(movements):
    audit = quality.repeated_rows_audit({"movements": movements})
    assert audit.collect()[0][1:] == (43, 40, 3)
    assert "Exchange" in audit._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in before_shuffles(audit)


def test_valid_movements_are_compared_after_a_shuffle(movements):
    valid = ingest.valid_movements(movements)
    assert valid.count() == 40
    assert "Exchange" in valid._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in before_shuffles(valid)


def test_deliveries_are_compared_after_a_shuffle(movements):
    once = delivered_once(movements)
    assert once.count() == 40
    assert "Exchange" in once._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in before_shuffles(once)
