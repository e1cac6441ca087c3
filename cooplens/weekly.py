"""The weekly run of the warehouse.

Each account snapshot is followed by one run.  It checks whether the week's
snapshots still hold the keys of the run before, publishes the reports whose
tables are complete, and notes in the list of published reports what
readers see from then on.  A report with an incomplete table keeps its last
published version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooplens import jobs
from cooplens.operators.relational import as_date, stamped, update_where
from cooplens.session import scratch_path
from cooplens.sources.sinks import VersionedTable
from cooplens.sources.tables import read_table

LOAD = "dw_fechacarga"

#: What identifies a row of each snapshot.
KEYS = {"accounts": "numerocuenta", "loans": "codigosolicitud", "persons": "codigopersona",
        "members": "codigopersona"}

#: Keys of the run before that a snapshot must still hold, in thousandths.
COMPLETE = 995

LIST_DDL = "Fecha date, Mensaje string, idestado int, Version date, Filas bigint"


@dataclass(frozen=True)
class Report:
    """A published report: its job and the snapshots it needs."""

    job: Callable[..., DataFrame]
    tables: Sequence[str]


REPORTS = {
    "DineroFresco": Report(jobs.fresh_money_report, ("accounts", "persons")),
    "IndicadoresGerencia": Report(jobs.management_kpis, ("loans", "members")),
    "Membresia": Report(jobs.member_lifecycle, ("persons", "members")),
}


def incomplete_tables(snapshots: dict[str, DataFrame], run: dt.date, before: dt.date) -> set[str]:
    """Tables whose snapshot of ``run`` lacks too many keys of that of ``before``.

    A table without rows in the snapshot before is complete.
    """
    keys = [df.where(F.col(LOAD).isin(run, before) & F.col(KEYS[name]).isNotNull())
            .select(F.lit(name).alias("tabla"), F.col(KEYS[name]).cast("string").alias("clave"), LOAD)
            for name, df in snapshots.items()]
    held = (reduce(DataFrame.unionByName, keys).groupBy("tabla", "clave")
            .agg(F.max(F.col(LOAD) == F.lit(before)).alias("antes"),
                 F.max(F.col(LOAD) == F.lit(run)).alias("ahora")))
    # One row per table.
    short = (held.where("antes").groupBy("tabla")
             .agg(F.count(F.lit(1)).alias("claves"), F.count_if("ahora").alias("quedan"))
             .where(F.col("quedan") * 1000 < F.col("claves") * COMPLETE))
    return {r.tabla for r in short.collect()}


def published_list(spark: SparkSession, target: str) -> DataFrame:
    """One row per run and report: whether the run rebuilt it (``idestado``), and
    the run and row count of the version published since then."""
    return VersionedTable(spark, f"{target}/reportes").read()


def close_week(spark: SparkSession, tables_dir: str, target: str, run: dt.date | str) -> None:
    """Run the week that ends with the snapshots of ``run``; reports go to ``target``.

    Weeks are run in date order.  A week that is not later than the last finished
    one changes nothing, and one that stopped midway can be run again.
    """
    run = as_date(run)
    listing = VersionedTable(spark, f"{target}/reportes")
    if listing.current() is None:
        earlier, last = spark.createDataFrame([], LIST_DDL), None
        current = spark.createDataFrame([(name,) for name in REPORTS], "Mensaje string")
        current = stamped(current, Fecha=run, idestado=0, Version=None, Filas=None)
    else:
        earlier = listing.read()
        last = earlier.agg(F.max("Fecha")).first()[0]
        if run <= last:
            return
        current = update_where(earlier.where(F.col("Fecha") == F.lit(last)),
                               {"Fecha": run, "idestado": 0})
    snapshots = {name: read_table(spark, tables_dir, name) for name in KEYS}
    short = incomplete_tables(snapshots, run, last) if last else set()
    rebuilt = [name for name, report in REPORTS.items() if not short.intersection(report.tables)]

    def publish(name: str) -> int:
        jobs.publish_report(spark, tables_dir, f"{target}/{name}", REPORTS[name].job, as_of=run)
        return VersionedTable(spark, f"{target}/{name}").read().count()

    with ThreadPoolExecutor(len(REPORTS)) as together:
        counts = dict(zip(rebuilt, together.map(publish, rebuilt)))
    current = current.select(*[F.col(f.name).cast(f.dataType) for f in
                               spark.createDataFrame([], LIST_DDL).schema])
    for name, rows in counts.items():
        current = update_where(current, {"idestado": 1, "Version": run, "Filas": rows},
                               F.col("Mensaje") == name)
    listing.write(earlier.unionByName(current).coalesce(1))


def weekly_close(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Run every week that is not finished yet and return the list of published reports."""
    target = target or scratch_path(spark, f"weekly-{uuid.uuid4().hex}")
    accounts = read_table(spark, tables_dir, "accounts")
    # One row per week.
    weeks = accounts.where(F.col(LOAD).isNotNull()).select(LOAD).distinct().collect()
    for week in sorted(r[0] for r in weeks):
        close_week(spark, tables_dir, target, week)
    return published_list(spark, target)
