"""Properties that hold whatever the data: totals add up, updates keep the
row count, results do not depend on the number of shuffle partitions, and
the relational helpers agree with brute-force Python on random rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import cooplens.jobs as jobs
from checking import rows_bag
from cooplens.functions.expressions import null_safe_not_in
from cooplens.operators.relational import rows_not_in
from cooplens.operators.relational import first_per_group, sequential_ids
from cooplens.sources.tables import read_table

SLOW = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_qty_adds_up_to_the_row_count(spark, sf001):
    totals = jobs.control_totals(spark, sf001)
    qty = {r.TableName: r.n for r in totals.where(F.col("ColumnsName") == "QTY")
           .groupBy("TableName").agg(F.sum("Valor").alias("n")).collect()}
    for table in jobs.TOTALS_TABLES:
        assert qty[table] == read_table(spark, sf001, table).count()


def test_restatement_keeps_every_current_row(spark, sf001):
    current = read_table(spark, sf001, "fresh_deposits")
    updated = jobs.apply_restatement(spark, sf001)
    keys = ["codcippersona", "numerocuenta", "fechaapertura"]
    assert updated.count() == current.count()
    assert rows_bag(updated.select(*keys).collect()) == rows_bag(current.select(*keys).collect())


@pytest.mark.parametrize("name", ["fresh_money_report", "top_accounts_by_volume", "snapshot_gaps",
                                  "account_snapshot_changes", "member_status_history",
                                  "first_outflow_branch", "management_kpis"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf001, name):
    job = getattr(jobs, name)
    keep = spark.conf.get("spark.sql.shuffle.partitions")
    bags = []
    try:
        for parts in ("1", "7", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            bags.append(rows_bag(job(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", keep)
    assert bags[0] == bags[1] == bags[2]


users = st.one_of(st.none(), st.sampled_from(["A", "B", "C"]))


@SLOW
@given(column=st.lists(users, max_size=8), listed=st.lists(users, max_size=3))
def test_not_in_follows_sql_three_valued_logic(spark, column, listed):
    df = spark.createDataFrame([(u,) for u in column], "u string")

    def sql_not_in(u):
        if not listed:
            return True
        if u is None:
            return False
        if u in listed:
            return False
        return None not in listed

    expected = sorted((u for u in column if sql_not_in(u)), key=str)
    as_list = sorted((r.u for r in df.where(null_safe_not_in("u", listed)).collect()), key=str)
    keys = spark.createDataFrame([(k,) for k in listed], "k string")
    as_frame = sorted((r.u for r in rows_not_in(df, "u", keys).collect()), key=str)
    assert as_list == expected == as_frame


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(0, 5),
                               st.integers(0, 3), st.sampled_from(["x", "y"])), max_size=30))
def test_first_per_group_is_the_smallest_order_tuple(spark, rows):
    df = spark.createDataFrame(rows, "g string, t int, n int, p string")
    got = {r.g: (r.t, r.n, r.p) for r in first_per_group(df, ["g"], ["t", "n", "p"], ["t", "n", "p"])
           .collect()}
    expected = {}
    for g, t, n, p in rows:
        expected[g] = min(expected.get(g, (t, n, p)), (t, n, p))
    assert got == expected


@SLOW
@given(keys=st.lists(st.integers(-50, 50), unique=True, max_size=40), parts=st.integers(1, 6),
       start=st.integers(0, 100))
def test_sequential_ids_follow_the_order_from_start(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(parts)
    got = sorted((r.id, r.k) for r in sequential_ids(df, ["k"], "id", start).collect())
    assert got == [(start + i + 1, k) for i, k in enumerate(sorted(keys))]


def test_load_completeness_days_are_the_selected_calendar(spark, sf001):
    rows = jobs.load_completeness(spark, sf001).collect()
    days = sorted(r.Fecha for r in rows)
    as_of = jobs.report_date(spark, sf001)
    month_days = [d for d in days if (d.year, d.month) == (as_of.year, as_of.month)]
    assert month_days == [as_of.replace(day=i) for i in range(1, as_of.day + 1)]
    for d in days:
        if (d.year, d.month) != (as_of.year, as_of.month):
            assert (d + dt.timedelta(days=1)).day == 1


@SLOW
@given(stamps=st.lists(st.datetimes(min_value=dt.datetime(2020, 1, 1),
                                    max_value=dt.datetime(2030, 12, 31)), max_size=20))
def test_time_of_day_rounds_half_up_to_the_second(spark, stamps):
    from cooplens.functions.expressions import time_of_day_rounded

    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    got = sorted(r.h for r in df.select(time_of_day_rounded("t").alias("h")).collect())
    expected = sorted((s + dt.timedelta(milliseconds=500)).strftime("%H:%M:%S") for s in stamps)
    assert got == expected


@SLOW
@given(parts=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 9999)),
                                st.one_of(st.none(), st.integers(0, 9999999))), max_size=20))
def test_loan_code_pads_both_parts(spark, parts):
    from cooplens.functions.expressions import loan_code

    df = spark.createDataFrame(parts, "p int, n bigint")
    got = [r.c for r in df.select(loan_code("p", "n").alias("c")).collect()]
    expected = [None if p is None or n is None else f"{p:04d}-{n:07d}" for p, n in parts]
    assert got == expected
