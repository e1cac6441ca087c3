"""Streaming jobs over a landing folder of hand-built movement files
(made-up movements), including a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from builders import account, frame, movement
from cooplens.streaming import movements as sm


def _land(spark, folder, name, rows, age):
    path = os.path.join(folder, name)
    frame(spark, "movements", rows).coalesce(1).write.parquet(path + ".d")
    for f in os.listdir(path + ".d"):
        if f.endswith(".parquet"):
            shutil.copyfile(os.path.join(path + ".d", f), path + ".parquet")
            os.utime(path + ".parquet", (time.time() - age, time.time() - age))


def _monitor(spark, landing, out, ckpt, files_per_batch=1):
    report = sm.DailyReport(sm.load_monitor, "fechamovimiento", ["Fecha"], out)
    stream = sm.read_movement_stream(spark, landing, files_per_batch)
    sm.run_fact(stream, out + "-fact", ckpt, [report]).awaitTermination()


@pytest.mark.parametrize("files_per_batch", [1, 2, 5])
def test_no_movement_is_too_late(spark, scratch, files_per_batch):
    """A row 78 days late, and ordinary rows after one dated far in the future,
    reach the fact and both daily reports."""
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    first = dt.datetime(2024, 1, 2, 10)
    days = [first, first + dt.timedelta(days=60), dt.datetime(2031, 1, 1, 9),
            first + dt.timedelta(days=70)]
    for i, day in enumerate(days):
        _land(spark, landing, f"{i}", [movement(i + 1, day), movement(i + 1, day)], 100 - 10 * i)
    late = movement(9, first, dw_fechacarga=first.date() + dt.timedelta(days=78))
    _land(spark, landing, "late", [late, movement(1, first)], 10)
    accounts = frame(spark, "accounts", [account()])
    fresh = lambda rows: sm.fresh_money_daily(rows, accounts)
    reports = [sm.DailyReport(sm.load_monitor, "fechamovimiento", ["Fecha"], out + "-monitor"),
               sm.DailyReport(fresh, "fechausuario", ["Fecha", "Moneda", "Regla"], out + "-fresh")]
    stream = sm.read_movement_stream(spark, landing, files_per_batch)
    sm.run_fact(stream, out + "-fact", out + "-progress", reports).awaitTermination()
    assert sorted(r.numerocaja for r in sm.read_fact(spark, out + "-fact").collect()) == [1, 2, 3, 4, 9]
    monitor = {r.Fecha: (r.Filas, r.Tardias) for r in sm.read_upserted(spark, out + "-monitor").collect()}
    assert monitor == {d.date(): (1, 0) for d in days} | {first.date(): (2, 1)}
    money = {r.Fecha: r.Movimientos for r in sm.read_upserted(spark, out + "-fresh").collect()}
    assert money == {d.date(): 1 for d in days} | {first.date(): 2}


def test_dedup_stream_restarts_without_writing_twice(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    day = dt.datetime(2024, 1, 2, 10)
    _land(spark, landing, "a", [movement(1, day), movement(1, day), movement(2, day)], 100)
    fact, ckpt = os.path.join(scratch, "fact"), os.path.join(scratch, "ckpt")
    sm.run_fact(sm.read_movement_stream(spark, landing), fact, ckpt).awaitTermination()
    _land(spark, landing, "b", [movement(2, day), movement(3, day + dt.timedelta(days=1))], 50)
    sm.run_fact(sm.read_movement_stream(spark, landing), fact, ckpt).awaitTermination()
    assert sorted(r.numerocaja for r in sm.read_fact(spark, fact).collect()) == [1, 2, 3]


def test_load_monitor_updates_a_day_when_late_rows_arrive(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    d1 = dt.datetime(2024, 1, 2, 10)
    _land(spark, landing, "a", [movement(1, d1), movement(2, d1)], 100)
    late = movement(3, d1, dw_fechacarga=dt.date(2024, 1, 20))
    _land(spark, landing, "b", [late, movement(4, dt.datetime(2024, 1, 19, 9))], 50)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _monitor(spark, landing, out, ckpt)
    rows = {r.Fecha: (r.Filas, r.Tardias, r.UltimaCarga)
            for r in sm.read_upserted(spark, out).collect()}
    assert rows[dt.date(2024, 1, 2)] == (3, 1, dt.date(2024, 1, 20))
    assert rows[dt.date(2024, 1, 19)] == (1, 0, dt.date(2024, 1, 20))


def test_upsert_rewrites_only_the_months_a_batch_touches(spark, scratch):
    path = os.path.join(scratch, "daily")
    merge = sm.upsert_into(path, ["Fecha", "Moneda"], "Fecha")
    schema = "Fecha date, Moneda string, Filas long"
    merge(spark.createDataFrame([(dt.date(2024, 1, 5), "S", 1), (dt.date(2024, 2, 5), "S", 2),
                                 (dt.date(2024, 2, 6), None, 3)], schema), 0)
    january = os.path.join(path, "_mes=2024-01")
    before = sorted(os.listdir(january))
    merge(spark.createDataFrame([(dt.date(2024, 2, 5), "S", 20), (dt.date(2024, 2, 6), None, 30),
                                 (dt.date(2024, 3, 1), "D", 4)], schema), 1)
    assert sorted(os.listdir(january)) == before
    rows = sorted((r.Fecha, r.Moneda or "", r.Filas) for r in sm.read_upserted(spark, path).collect())
    assert rows == [(dt.date(2024, 1, 5), "S", 1), (dt.date(2024, 2, 5), "S", 20),
                    (dt.date(2024, 2, 6), "", 30), (dt.date(2024, 3, 1), "D", 4)]


def test_load_monitor_resumes_after_a_stop_and_merges_late_rows(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    d1 = dt.datetime(2024, 1, 31, 10)
    _land(spark, landing, "a", [movement(1, d1), movement(2, d1 + dt.timedelta(days=1))], 100)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        _monitor(spark, landing, out, ckpt)
        return {r.Fecha: (r.Filas, r.Tardias) for r in sm.read_upserted(spark, out).collect()}

    assert run() == {dt.date(2024, 1, 31): (1, 0), dt.date(2024, 2, 1): (1, 0)}
    late = movement(3, d1, dw_fechacarga=dt.date(2024, 2, 10))
    _land(spark, landing, "b", [late, movement(2, d1 + dt.timedelta(days=1))], 50)
    assert run() == {dt.date(2024, 1, 31): (2, 1), dt.date(2024, 2, 1): (1, 0)}


def test_hourly_windows_follow_the_entry_time_in_any_session_zone(spark, scratch):
    keep = spark.conf.get("spark.sql.session.timeZone")
    out = {}
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            landing = os.path.join(scratch, f"landing-{zone.replace('/', '-')}")
            os.makedirs(landing)
            rows = [movement(1, dt.datetime(2024, 3, 1, 23, 59), tipomovimiento=2),
                    movement(2, dt.datetime(2024, 3, 2, 0, 1), tipomovimiento=2),
                    movement(3, dt.datetime(2024, 3, 2, 0, 59), tipomovimiento=2)]
            _land(spark, landing, "a", rows, 100)
            res, ckpt = os.path.join(landing, "out"), os.path.join(landing, "ckpt")
            stream = sm.read_movement_stream(spark, landing)
            sm.run_upserting(sm.hourly_teller_outflows(stream), res, ckpt,
                             ["Hora", "Agencia", "FormaPago"], "Hora").awaitTermination()
            out[zone] = sorted((r.Hora, r.Movimientos) for r in sm.read_upserted(spark, res).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", keep)
    expected = [(dt.datetime(2024, 3, 1, 23, 0), 1), (dt.datetime(2024, 3, 2, 0, 0), 2)]
    assert out["UTC"] == out["Asia/Kolkata"] == out["America/Lima"] == expected


def test_reports_by_accounting_date_read_only_their_months(spark, scratch):
    fact = os.path.join(scratch, "fact")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    days = [dt.datetime(2024, month, 5, 10) for month in (1, 2, 3)]
    _land(spark, landing, "a", [movement(i, day) for i, day in enumerate(days)], 100)
    sm.run_fact(sm.read_movement_stream(spark, landing), fact, fact + "-progress").awaitTermination()
    report = sm.DailyReport(sm.load_monitor, "fechamovimiento", ["Fecha"], "")
    rows = report.touched(sm.stored_fact(spark, fact), [days[1].date()])
    assert [r.numerocaja for r in rows.collect()] == [1]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "_mes" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]


def test_stream_goes_on_with_merged_fact_files(spark, scratch):
    landing, fact = os.path.join(scratch, "landing"), os.path.join(scratch, "fact")
    os.makedirs(landing)
    day = dt.datetime(2024, 1, 2, 10)
    for i in range(4):
        _land(spark, landing, f"{i}", [movement(i, day), movement(i + 1, day)], 100 - i)
    sm.run_fact(sm.read_movement_stream(spark, landing, 1), fact, fact + "-progress").awaitTermination()
    merged = os.path.join(scratch, "merged")
    sm.merge_fact_files(spark, fact, merged)
    assert sorted(sm.read_fact(spark, merged).collect()) == sorted(sm.read_fact(spark, fact).collect())
    folders = lambda path: [f for f in os.listdir(os.path.join(path, "_mes=2024-01")) if "_lote" in f]
    assert len(folders(fact)) == 4 and len(folders(merged)) == 2
    _land(spark, landing, "late", [movement(0, day), movement(4, day), movement(9, day)], 10)
    sm.run_fact(sm.read_movement_stream(spark, landing, 1), merged, fact + "-progress").awaitTermination()
    assert sorted(r.numerocaja for r in sm.read_fact(spark, merged).collect()) == [0, 1, 2, 3, 4, 9]
