"""The weekly run over three snapshots of the extract."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from cooplens import jobs, weekly

WEEKS = [dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 21)]
OTHERS = ("movements", "codes", "resignations")


@pytest.fixture()
def tables(spark, sf001, scratch):
    """The snapshots of three weeks; the last one lacks all persons but one."""
    folder = os.path.join(scratch, "tables")
    for name in weekly.KEYS:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").where(f"dw_fechacarga <= '{WEEKS[-1]}'")
        if name == "persons":
            first = rows.agg({"codigopersona": "min"}).first()[0]
            rows = rows.where(f"dw_fechacarga < '{WEEKS[-1]}' OR codigopersona = '{first}'")
        rows.write.parquet(f"{folder}/{name}.parquet")
    for name in OTHERS:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def incomplete(spark, tables, run, before):
    found = set()
    for name, key in weekly.KEYS.items():
        rows = spark.read.parquet(f"{tables}/{name}.parquet").select("dw_fechacarga", key).collect()
        old, new = ({r[1] for r in rows if r[0] == day and r[1] is not None} for day in (before, run))
        if old and len(old & new) / len(old) < 0.995:
            found.add(name)
    return found


def test_weeks_publish_what_is_complete_and_keep_the_rest(spark, tables, scratch):
    target = os.path.join(scratch, "published")
    rows = {(r.Fecha, r.Mensaje): (r.idestado, r.Version, r.Filas)
            for r in weekly.weekly_close(spark, tables, target).collect()}
    assert len(rows) == len(WEEKS) * len(weekly.REPORTS)
    short = [set()] + [incomplete(spark, tables, run, before) for before, run in zip(WEEKS, WEEKS[1:])]
    assert "persons" in short[-1]
    for name, report in weekly.REPORTS.items():
        version = None
        for run, missing in zip(WEEKS, short):
            rebuilt = not missing & set(report.tables)
            version = run if rebuilt else version
            assert rows[run, name] == (int(rebuilt), version,
                                       report.job(spark, tables, as_of=version).count())

    versions = lambda: {name: sorted(os.listdir(os.path.join(target, name))) for name in os.listdir(target)}
    before = versions()
    weekly.close_week(spark, tables, target, WEEKS[-1])
    weekly.close_week(spark, tables, target, WEEKS[0])
    assert versions() == before


def test_a_week_that_stopped_midway_is_run_again(spark, tables, scratch, monkeypatch):
    target = os.path.join(scratch, "published")
    publish = jobs.publish_report

    def stops(spark, tables_dir, path, job, **params):
        if path.endswith("Membresia"):
            raise RuntimeError("stopped")
        return publish(spark, tables_dir, path, job, **params)

    monkeypatch.setattr(jobs, "publish_report", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        weekly.close_week(spark, tables, target, WEEKS[0])
    monkeypatch.setattr(jobs, "publish_report", publish)
    weekly.close_week(spark, tables, target, WEEKS[0])
    rows = weekly.published_list(spark, target).collect()
    assert sorted((r.Mensaje, r.idestado, r.Version) for r in rows) == [
        (name, 1, WEEKS[0]) for name in sorted(weekly.REPORTS)]
