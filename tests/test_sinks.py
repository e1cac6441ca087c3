"""Write round trips: versioned tables, idempotent appends, partition reloads
and the full restatement run (each in a new temporary folder)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import cooplens.jobs as jobs
from builders import frame, movement
from cooplens.plans import ingest
from cooplens.sources.sinks import VersionedTable, append_changed, append_once, publish, write_partitions


def test_versioned_table_keeps_old_version_until_commit(spark, scratch):
    path = os.path.join(scratch, "t")
    table = VersionedTable(spark, path)
    assert table.write(spark.range(3)) == 1
    old = table.read()
    assert table.write(spark.range(5)) == 2
    assert table.read().count() == 5 and old.count() == 3
    # A folder written without a commit record is never read.
    spark.range(100).write.parquet(os.path.join(path, "v000003-stopped"))
    assert table.current()[0] == 2 and table.read().count() == 5
    assert publish(spark.range(1), path) == 3


def test_append_once_skips_a_retried_run(spark, scratch):
    path = os.path.join(scratch, "log")
    rows = spark.createDataFrame([(1, dt.datetime(2024, 7, 1, 6))], "id long, run timestamp_ntz")
    assert append_once(rows, path, "run", dt.datetime(2024, 7, 1, 6))
    assert not append_once(rows, path, "run", dt.datetime(2024, 7, 1, 6))
    assert spark.read.parquet(path).count() == 1


def test_partition_reload_replaces_only_its_partition(spark, scratch):
    path = os.path.join(scratch, "p")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "v int, d string")
    write_partitions(first, path, ["d"])
    write_partitions(spark.createDataFrame([(3, "a")], "v int, d string"), path, ["d"])
    got = sorted((r.v, r.d) for r in spark.read.parquet(path).collect())
    assert got == [(2, "b"), (3, "a")]


def _tables(spark, scratch):
    return (ingest.movement_fact(spark, os.path.join(scratch, "fact")),
            ingest.quarantine_table(spark, os.path.join(scratch, "q")))


def test_ingest_rerun_of_a_load_does_not_duplicate(spark, scratch, sf001):
    from cooplens.sources.tables import read_table

    raw = read_table(spark, sf001, "movements").where(F.col("dw_fechacarga") <= "2024-01-10")
    fact, quarantine = _tables(spark, scratch)
    ingest.ingest_movements(raw, fact, quarantine)
    ingest.ingest_movements(raw.where(F.col("dw_fechacarga") == "2024-01-10"), fact, quarantine)
    assert fact.read().count() == ingest.valid_movements(raw).count()
    assert quarantine.read().count() == ingest.movement_quarantine(raw).count()


def test_a_corrected_load_replaces_all_of_its_rows(spark, scratch):
    """Made-up movements: the redelivery moves till 1 to another date, leaves out
    till 2, repairs till 3 and spoils till 4; the other load stays."""
    load, other = dt.date(2024, 1, 10), dt.date(2024, 1, 11)
    at = lambda day: dt.datetime(2024, 1, day, 9)
    first = [movement(1, at(9), dw_fechacarga=load), movement(2, at(8), dw_fechacarga=load),
             movement(3, at(9), importe1=None, dw_fechacarga=load), movement(4, at(9), dw_fechacarga=load),
             movement(5, at(9), dw_fechacarga=other), movement(6, at(9), importe1=None, dw_fechacarga=other)]
    second = [movement(1, at(7), dw_fechacarga=load), movement(3, at(9), dw_fechacarga=load),
              movement(4, at(9), tipomovimiento=99, dw_fechacarga=load)]
    fact, quarantine = _tables(spark, scratch)
    for rows in (first, second, second):
        ingest.ingest_movements(frame(spark, "movements", rows), fact, quarantine)
    assert sorted((r.numerocaja, r.fechausuario.day) for r in fact.read().collect()) == [(1, 7), (3, 9), (5, 9)]
    assert sorted((r.numerocaja, r.Motivo) for r in quarantine.read().collect()) == [(4, "TIPO"), (6, "IMPORTE")]
    broken = [movement(i, at(9), tipomovimiento=99, dw_fechacarga=load) for i in (1, 3)]
    ingest.ingest_movements(frame(spark, "movements", broken), fact, quarantine)
    assert [r.numerocaja for r in fact.read().collect()] == [5]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata"])
def test_restatement_run_logs_then_updates_and_retries_safely(spark, scratch, zone):
    """In any session time zone the run time is stored as given and a retry
    is recognised."""
    keep = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _restatement_run(spark, scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", keep)


def _restatement_run(spark, scratch):
    key = ("C1", "000000000001", dt.date(2024, 1, 1))
    now = dt.datetime(2024, 7, 1, 6)
    current = frame(spark, "fresh_deposits", [
        (*key, D("100.00"), D("60.00"), D("40.00"), D("0.00"), D("0.00"), dt.datetime(2024, 6, 1)),
        ("C2", "000000000002", dt.date(2024, 1, 1), D("50.00"), D("50.00"), D("0.00"), D("0.00"),
         D("0.00"), dt.datetime(2024, 6, 1)),
        ("C3", "000000000003", dt.date(2024, 1, 1), D("50.00"), D("50.00"), D("0.00"), D("0.00"),
         D("0.00"), dt.datetime(2024, 6, 1)),
    ])
    consolidated = frame(spark, "fresh_deposits_consolidated", [
        (*key, D("70.00"), D("30.00"), D("0.00"), D("0.00"), D("5.00")),
        ("C2", "000000000002", dt.date(2024, 1, 1), D("1.00"), D("1.00"), D("0.00"), D("0.00"), D("0.00")),
        ("C3", "000000000003", dt.date(2024, 1, 1), D("1.00"), D("1.00"), D("0.00"), D("0.00"), None),
    ])
    table = VersionedTable(spark, os.path.join(scratch, "current"))
    table.write(current)
    log_path = os.path.join(scratch, "log")
    first = jobs.restate_fresh_money(spark, table, consolidated, log_path, now)
    assert first["logged"] and first["version"] == 2
    log = spark.read.parquet(log_path).collect()
    assert [(r.id, r.df, r.df_actualizado) for r in log] == [(1, D("60.00"), D("70.00"))]
    updated = {r.codcippersona: r for r in table.read().collect()}
    assert len(updated) == 3 and updated["C1"].df == D("70.00")
    assert updated["C1"].fecha_proceso == now and updated["C2"].df == D("50.00")
    again = jobs.restate_fresh_money(spark, table, consolidated, log_path, now)
    assert not again["logged"] and spark.read.parquet(log_path).count() == 1
    assert {r.fecha_actualizacion for r in spark.read.parquet(log_path).collect()} == {now}


def test_publish_report_replaces_the_table_in_one_commit(spark, scratch, sf001):
    target = os.path.join(scratch, "outflows")
    assert jobs.publish_report(spark, sf001, target, jobs.risk_outflows) == 1
    first = VersionedTable(spark, target).read()
    assert jobs.publish_report(spark, sf001, target, jobs.risk_outflows) == 2
    again = VersionedTable(spark, target).read()
    assert first.count() == again.count() == jobs.risk_outflows(spark, sf001).count()
    assert again.columns == jobs.risk_outflows(spark, sf001).columns


def test_control_totals_history_appends_each_total_once(spark, scratch, sf001):
    history = os.path.join(scratch, "history")
    tables = {"loans": "dw_fechacarga"}
    jobs.record_control_totals(spark, sf001, history, tables)
    jobs.record_control_totals(spark, sf001, history, tables)
    stored = spark.read.parquet(history)
    assert stored.count() == jobs.control_totals(spark, sf001, tables).count()
    assert [f.simpleString() for f in stored.schema.fields] == [
        "TableName:string", "Fecha:date", "ColumnsName:string", "Valor:decimal(38,2)", "Corrida:date"]


def test_a_changed_control_total_is_recorded_again(spark, scratch):
    from cooplens.plans.quality import control_totals_wide

    path = os.path.join(scratch, "history")
    schema = "TableName string, Fecha date, ColumnsName string, Valor decimal(38,2), Corrida date"
    day = dt.date(2024, 1, 1)
    for run, amount in ((2, "10.00"), (3, "10.00"), (4, "12.00"), (5, "12.00")):
        rows = [("t", day, "QTY", D("1.00"), dt.date(2024, 1, run)), ("t", day, "A", D(amount), dt.date(2024, 1, run))]
        append_changed(spark.createDataFrame(rows, schema), path, ["TableName", "Fecha", "ColumnsName"],
                       "Valor", "Corrida")
    stored = spark.read.parquet(path)
    assert sorted((r.ColumnsName, r.Corrida.day, r.Valor) for r in stored.collect()) == [
        ("A", 2, D("10.00")), ("A", 4, D("12.00")), ("QTY", 2, D("1.00"))]
    assert [tuple(r) for r in control_totals_wide(stored, "t").collect()] == [(day, D("12.00"), D("1.00"))]


def test_recorded_totals_are_stored_once_per_load(spark, scratch, sf001):
    history = os.path.join(scratch, "loads")
    first = jobs.recorded_control_totals(spark, sf001, history).count()
    stored = spark.read.parquet(history).count()
    assert jobs.recorded_control_totals(spark, sf001, history).count() == first
    assert spark.read.parquet(history).count() == stored


def test_indicators_are_appended_by_name_with_declared_types(spark, scratch):
    path = os.path.join(scratch, "indicators")
    staged = spark.createDataFrame([("Huella", "HC-1", 7)], "INICIATIVA string, IdIndicador string, n long")
    jobs.load_indicators(staged, path)
    jobs.load_indicators(staged, path)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 2
    assert rows[0].asDict() == {"idindicador": "HC-1", "iniciativa": "Huella", "descripcion": None,
                                "indicador": None, "unidad_requerida": None, "responsable": None,
                                "tipoindicador": None, "periodicidad": None, "prioridad": None,
                                "n": 7, "Grupo": "Huella 1"}


def test_purge_writes_a_new_version_and_keeps_the_old_one(spark, scratch):
    readings = VersionedTable(spark, os.path.join(scratch, "readings"))
    readings.write(spark.createDataFrame(
        [("A*", dt.date(2024, 1, 1)), ("A*", dt.date(2023, 1, 1)), ("B", dt.date(2024, 1, 1))],
        "descripcion string, fecha date"))
    old = readings.read()
    assert jobs.purge_readings(readings, "A*", 2024) == 2
    assert sorted((r.descripcion, r.fecha.year) for r in readings.read().collect()) == [
        ("A*", 2023), ("B", 2024)]
    assert old.count() == 3
