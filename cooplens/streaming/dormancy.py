"""Watching the movement stream for accounts that fall silent.

An account is silent between two successive days with movements that are
more than a number of days apart, and after its latest day once the
latest movement of any account is that much later.

What has to be remembered of an account is its *runs*: first and last day of
each stretch without a silence.  A late movement prolongs, joins or adds
runs, however old it is.  After each micro-batch the silences between the runs
are compared with those before it, and every difference is logged as an
alert.  So an account's own silence raises its alert, as time goes on for
the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cooplens.session import ensure_checkpoint_dir

RUNS = "numerocuenta string, Inicio date, Fin date"
PERIOD = ("numerocuenta", "Desde")


def active_days(movements: DataFrame) -> DataFrame:
    """Runs of one day for each day on which an account has valid movements."""
    day = F.to_date("fechamovimiento")
    return (movements.where((F.col("estado") == 1) & F.col("numerocuenta").isNotNull()
                            & day.isNotNull())
            .select("numerocuenta", day.alias("Inicio"), day.alias("Fin")).distinct())


def joined_runs(runs: DataFrame, days: int) -> DataFrame:
    """Join an account's runs that are at most ``days`` days apart."""
    earlier = (Window.partitionBy("numerocuenta").orderBy("Inicio", "Fin")
               .rowsBetween(Window.unboundedPreceding, -1))
    up_to_here = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = F.coalesce(F.datediff("Inicio", F.max("Fin").over(earlier)) > days, F.lit(True))
    return (runs.withColumn("starts", starts.cast("int"))
            .withColumn("run", F.sum("starts").over(up_to_here))
            .groupBy("numerocuenta", "run").agg(F.min("Inicio").alias("Inicio"), F.max("Fin").alias("Fin"))
            .drop("run"))


def silent_periods(runs: DataFrame, days: int) -> DataFrame:
    """``numerocuenta``, ``Desde`` and ``Hasta`` of each silence between joined
    runs; ``Hasta`` is NULL while it lasts."""
    latest = runs.agg(F.max("Fin")).first()[0]
    following = F.lead("Inicio").over(Window.partitionBy("numerocuenta").orderBy("Inicio"))
    return (runs.select("numerocuenta", F.col("Fin").alias("Desde"), following.alias("Hasta"))
            .where(F.col("Hasta").isNotNull()
                   | (F.datediff(F.lit(latest).cast("date"), "Desde") > days)))


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts that turn the silences ``before`` into those ``after``.

    ``Aviso`` is ``SILENCIO`` for an account that is silent now, ``CERRADO`` for a
    silence with an end, and ``RETIRADO`` for one that never was.
    """
    old = before.select(*PERIOD, F.col("Hasta").alias("antes"), F.lit(True).alias("habia"))
    new = after.select(*PERIOD, "Hasta", F.lit(True).alias("hay"))
    notice = (F.when(F.col("hay").isNull(), "RETIRADO")
              .when(F.col("Hasta").isNull(), "SILENCIO").otherwise("CERRADO"))
    return (old.join(new, list(PERIOD), "full")
            .where(F.col("habia").isNull() | F.col("hay").isNull()
                   | ~F.col("antes").eqNullSafe(F.col("Hasta")))
            .select(*PERIOD, "Hasta", notice.alias("Aviso")))


def watch_into(path: str, days: int = 30):
    """A ``foreachBatch`` function that keeps runs and alerts under ``path``.

    Two copies of the runs take turns: a micro-batch reads the one that its
    predecessor wrote and replaces the other.  Its alerts have a folder of
    their own.  So a micro-batch that is repeated after a stop finds the state
    it started from, and logs its alerts once.
    """
    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        copy = lambda number: f"{path}/runs-{number % 2}"
        known = (spark.read.schema(RUNS).parquet(copy(batch_id - 1)) if batch_id
                 else spark.createDataFrame([], RUNS))
        runs = joined_runs(known.unionByName(active_days(batch)), days)
        runs.write.mode("overwrite").parquet(copy(batch_id))
        runs = spark.read.schema(RUNS).parquet(copy(batch_id))
        (alert_changes(silent_periods(known, days), silent_periods(runs, days))
         .write.mode("overwrite").parquet(f"{path}/alerts/_lote={batch_id}"))

    return watch


def watch_accounts(stream: DataFrame, path: str, checkpoint: str, days: int = 30) -> StreamingQuery:
    """Watch the available movements of a stream; alerts and state are kept under ``path``."""
    ensure_checkpoint_dir(stream.sparkSession)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(watch_into(path, days)).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts, in the order of ``_lote``, the micro-batch that raised them."""
    return spark.read.parquet(f"{path}/alerts")


def standing_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The silences that hold after all alerts: ``numerocuenta``, ``Desde``, ``Hasta``."""
    last = F.max_by(F.struct("Aviso", "Hasta"), "_lote").alias("a")
    return (read_alerts(spark, path).groupBy(*PERIOD).agg(last)
            .where("a.Aviso <> 'RETIRADO'").select(*PERIOD, "a.Hasta"))
