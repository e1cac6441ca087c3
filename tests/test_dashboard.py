"""The dashboard kept up to date against dashboards made anew."""

from __future__ import annotations

import cooplens.jobs as jobs
from cooplens.plans import dashboard
from cooplens.sources.sinks import VersionedTable
from cooplens.sources.tables import read_table
from pyspark.sql import functions as F

COLUMNS = ["Fecha", "MONEDA", "nombre", "valor"]


def _figures(df):
    return sorted(map(tuple, df.where("valor IS NOT NULL").select(*COLUMNS).collect()), key=str)


def test_updates_in_steps_equal_a_new_dashboard(spark, sf001, scratch):
    """The first tables end in May; a second run takes in the snapshots of June."""
    early = f"{scratch}/early"
    for name in ("loans", "members"):
        read_table(spark, sf001, name).where("dw_fechacarga < '2024-06-01'").write.parquet(f"{early}/{name}.parquet")
    target, history = f"{scratch}/dashboard", f"{scratch}/revisions"
    jobs.update_dashboard(spark, early, target, history)
    may = VersionedTable(spark, target).read().collect()
    first = spark.read.parquet(history).count()
    for _ in range(2):
        jobs.update_dashboard(spark, sf001, target, history)
    now = VersionedTable(spark, target).read()
    assert _figures(now) == _figures(jobs.management_kpis(spark, sf001))
    revisions = spark.read.parquet(history)
    whole = jobs.management_kpi_revisions(spark, sf001)
    assert sorted(map(tuple, revisions.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert revisions.count() > first > 0
    # Figures that did not change keep the date of their last change.
    stamps = {tuple(r[c] for c in COLUMNS): r["FechaActualizacion"] for r in now.collect()}
    kept = [r for r in may if tuple(r[c] for c in COLUMNS) in stamps]
    same = [r for r in kept if stamps[tuple(r[c] for c in COLUMNS)] == r["FechaActualizacion"]]
    assert len(same) > 0.9 * len(may)


def test_figures_of_vanished_loans_are_revised_to_null(spark, sf001):
    boards = dashboard.dashboards(read_table(spark, sf001, "loans"), read_table(spark, sf001, "members"))
    last = F.lit("2024-06-30").cast("date")
    gone = boards.where((F.col("dw_fechacarga") != last) | (F.col("Fecha") != F.lit("2024-03-01").cast("date")))
    found = dashboard.dashboard_changes(gone).where(
        (F.col("FechaActualizacion") == last) & F.col("Revision") & (F.col("Fecha") == F.lit("2024-03-01").cast("date")))
    lost = boards.where((F.col("dw_fechacarga") == F.lit("2024-06-23").cast("date"))
                        & (F.col("Fecha") == F.lit("2024-03-01").cast("date")) & F.col("valor").isNotNull())
    assert found.where("Despues IS NULL AND Antes IS NOT NULL").count() == found.count() == lost.count() > 0
