"""Structured Streaming jobs over the movement feed.

Movement files land in a folder as they are loaded (one or more files per
load date), and the jobs read them as a stream with the declared schema.

* The movement fact takes every till number once, however late it comes.
  Each micro-batch is compared with the fact's rows of the same accounting
  months, so no state grows with the stream and no row is ever too late.
* Reports of daily totals, fresh money and the load monitor, are computed
  anew from the fact for the days that a micro-batch touched.
* Hourly teller outflows are a windowed aggregate that accepts rows up to a
  stated lateness.

Results are merged by key into month-partitioned tables.  A micro-batch
that is replayed after a failure writes the same rows again, and progress
lives in the query's checkpoint folder, so a restart neither loses nor
double counts rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from cooplens.functions.expressions import first_letter
from cooplens.plans.fresh_money import (
    entered_between,
    savings_rule,
    severance_rule,
    teller_inflows,
    term_deposit_rule,
)
from cooplens.schemas import source_schema
from cooplens.sources.sinks import write_partitions

def read_movement_stream(spark: SparkSession, landing: str, files_per_batch: int = 7) -> DataFrame:
    """Stream the movement files of a landing folder, oldest files first."""
    return (spark.readStream.schema(source_schema("movements"))
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing))


EVENT_TIME = "_event_time"


def deduplicated(stream: DataFrame, lateness: str) -> DataFrame:
    """Keep the first delivery of each till number within the lateness allowance.

    Watermarks need a time-zone-aware timestamp, so the entry time (stored
    without zone) becomes ``EVENT_TIME``: the instant whose UTC wall clock
    is the entry time, whatever the session's time zone.  Event-time
    windows over it then start on the entry time's own hours and days.
    """
    return (stream.withColumn(EVENT_TIME, wall_clock_instant("fechausuario"))
            .withWatermark(EVENT_TIME, lateness)
            .dropDuplicatesWithinWatermark(["numerocaja"]))


def wall_clock_instant(c: str) -> F.Column:
    """A zone-less timestamp as the instant with that wall clock in UTC."""
    zone = SparkSession.getActiveSession().conf.get("spark.sql.session.timeZone")
    return F.to_utc_timestamp(F.col(c).cast("timestamp"), zone)


def wall_clock(c: F.Column) -> F.Column:
    """Back from :func:`wall_clock_instant`: the zone-less timestamp."""
    zone = SparkSession.getActiveSession().conf.get("spark.sql.session.timeZone")
    return F.from_utc_timestamp(c, zone).cast("timestamp_ntz")


def fresh_money_daily(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily fresh-money totals per currency and rule.

    ``accounts`` is a snapshot with one row per account, and ``movements`` has
    each till number once.  The day is the calendar date of the entry time.
    """
    moves = teller_inflows(movements.where(F.col("periodocaja").isNotNull()))
    side = accounts.select("numerocuenta", "productocodigo", "tablaservicio", "monedadescri")
    regla = (F.when(savings_rule(), F.lit("AHORRO"))
             .when(severance_rule(), F.lit("CTS"))
             .when(term_deposit_rule(), F.lit("DPF")))
    rows = moves.join(side, "numerocuenta", "inner").withColumn("Regla", regla)
    return (rows.where(F.col("Regla").isNotNull())
            .groupBy(F.to_date("fechausuario").alias("Fecha"),
                     first_letter("monedadescri").alias("Moneda"), "Regla")
            .agg(F.sum("importe1").alias("Importe"), F.count(F.lit(1)).alias("Movimientos")))


def load_monitor(movements: DataFrame, lag_days: int = 1) -> DataFrame:
    """Rows per accounting date, how many arrived late, and the latest load."""
    day = F.to_date("fechamovimiento")
    late = F.datediff(F.col("dw_fechacarga"), day) > lag_days
    return (movements.groupBy(day.alias("Fecha"))
            .agg(F.count(F.lit(1)).alias("Filas"), F.count_if(late).alias("Tardias"),
                 F.max("dw_fechacarga").alias("UltimaCarga")))


def hourly_teller_outflows(stream: DataFrame, lateness: str = "30 days") -> DataFrame:
    """Hourly outflow windows per branch and payment method.

    The watermark drops a window's state once it is older than the
    lateness allowance (by event time).
    """
    moves = deduplicated(stream.where((F.col("estado") == 1)
                                      & (F.col("tipomovimiento") % 2 == 0)), lateness)
    return (moves.groupBy(F.window(EVENT_TIME, "1 hour").alias("w"),
                          F.col("codigoagencia").alias("Agencia"),
                          F.col("formapago").alias("FormaPago"))
            .agg(F.sum("importe1").alias("Importe"), F.count(F.lit(1)).alias("Movimientos"))
            .select(wall_clock(F.col("w.start")).alias("Hora"), "Agencia", "FormaPago",
                    "Importe", "Movimientos"))


#: Partition column of the upserted result tables: the month of the row's
#: date or window, so a micro-batch rewrites only the months it touches.
MONTH_PARTITION = "_mes"


def upsert_into(table_path: str, keys: Sequence[str], period: str
                ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that merges each micro-batch of updated rows
    into the result table at ``table_path`` by ``keys``.

    The table is partitioned by the month of its ``period`` column.  Only
    the months present in the batch are read, merged (rows with an updated
    key are replaced, keys compared null-safely) and written back with a
    dynamic partition overwrite; the rest of the table is not touched.
    The merged rows are checkpointed first, so the write no longer reads
    the partitions it replaces.  Replaying a batch after a failure writes
    the same values again.
    """
    keys = list(keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updates = (batch.dropDuplicates(keys)
                   .withColumn(MONTH_PARTITION, F.date_format(F.col(period), "yyyy-MM"))
                   .checkpoint(eager=True))
        months = [r[0] for r in updates.select(MONTH_PARTITION).distinct().collect()]
        if not months:
            return
        merged = updates
        try:
            current = spark.read.parquet(table_path)
        except AnalysisException:
            current = None
        if current is not None:
            touched = current.where(F.col(MONTH_PARTITION).isin(months))
            cond = [touched[k].eqNullSafe(updates[k]) for k in keys]
            kept = touched.join(updates.select(*keys), cond, "left_anti")
            merged = kept.unionByName(updates)
        write_partitions(merged.checkpoint(eager=True), table_path, [MONTH_PARTITION])

    return merge


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of a result table kept by :func:`run_upserting`."""
    return spark.read.parquet(table_path).drop(MONTH_PARTITION)


def run_upserting(result: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str],
                  period: str) -> StreamingQuery:
    """Run an aggregating stream to completion of the available files, merging
    updated rows by ``keys`` into the month-partitioned table at ``table_path``
    (``period`` is the date or window column that picks the month)."""
    from cooplens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(result.sparkSession)
    return (result.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_into(table_path, keys, period))
            .trigger(availableNow=True)
            .start())


#: Partition column of the fact: the micro-batch that brought the rows.
BATCH_PARTITION = "_lote"

#: Its value for rows of merged micro-batches, before that of any micro-batch.
MERGED_BATCH = -1

#: The movement column whose month partitions the fact.
MONTH_OF = "fechamovimiento"


@dataclass
class DailyReport:
    """Daily totals kept up to date from the movement fact.

    ``totals`` computes them from movements, ``day`` is the movement column
    whose date they are for, and ``keys`` (with the date in ``Fecha``) identify a
    row of the table at ``path``.  Totals by accounting date read only the
    months of the fact that hold the days in question.
    """

    totals: Callable[[DataFrame], DataFrame]
    day: str
    keys: Sequence[str]
    path: str

    def refresh(self, fact: DataFrame, new: DataFrame, batch_id: int) -> None:
        """Compute the days of the ``new`` rows again, from the fact."""
        days = [r[0] for r in new.select(F.to_date(self.day)).distinct().collect()
                if r[0] is not None]
        if days:
            rows = self.touched(fact, days).select(*source_schema("movements").fieldNames())
            upsert_into(self.path, self.keys, "Fecha")(self.totals(rows), batch_id)

    def touched(self, fact: DataFrame, days: Sequence[dt.date]) -> DataFrame:
        """The fact's rows of the given days."""
        if self.day == MONTH_OF:
            fact = fact.where(F.col(MONTH_PARTITION).isin(sorted({f"{d:%Y-%m}" for d in days})))
        return fact.where(entered_between(min(days), max(days), self.day)
                          & F.to_date(self.day).isin(days))


def stored_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact as stored, with its month and micro-batch."""
    schema = StructType(source_schema("movements").fields
                        + [StructField(MONTH_PARTITION, StringType()),
                           StructField(BATCH_PARTITION, LongType())])
    return spark.read.schema(schema).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The movement fact kept by :func:`run_fact`: one row per till number."""
    return stored_fact(spark, path).select(*source_schema("movements").fieldNames())


def merge_fact_files(spark: SparkSession, path: str, merged_path: str) -> None:
    """Copy the fact at ``path`` to ``merged_path`` with few files a month.

    A long stream leaves a folder per month and micro-batch.  The copy has one
    for all micro-batches of a month but the stream's last.  That one stays
    apart, since a stopped stream may repeat it.  Run this between two runs of
    the stream and go on with ``merged_path`` and the same checkpoint.
    """
    fact = stored_fact(spark, path)
    last = fact.agg(F.max(BATCH_PARTITION)).first()[0]
    batch = F.when(F.col(BATCH_PARTITION) == last, F.col(BATCH_PARTITION)).otherwise(MERGED_BATCH)
    write_partitions(fact.withColumn(BATCH_PARTITION, batch)
                     .repartitionByRange(MONTH_PARTITION, BATCH_PARTITION, "numerocaja"),
                     merged_path, [MONTH_PARTITION, BATCH_PARTITION])


def delivered_once(batch: DataFrame) -> DataFrame:
    """One row per till number.  Few repeat, so rows are shuffled before they are
    sorted: sorting all rows of the files first would only take memory."""
    return batch.repartition("numerocaja").dropDuplicates(["numerocaja"])


def run_fact(stream: DataFrame, path: str, checkpoint: str,
             reports: Sequence[DailyReport] = ()) -> StreamingQuery:
    """Append each movement of the stream once to the fact at ``path``, over the
    available files, and refresh ``reports`` after each micro-batch.

    Equal till numbers are deliveries of one movement, with one accounting
    date, so a batch is compared only with the months it brings.  Rows of the
    batch itself are left out of that comparison and overwritten, which makes
    a replayed batch safe.
    """
    from cooplens.session import ensure_checkpoint_dir

    spark = stream.sparkSession
    ensure_checkpoint_dir(spark)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = (delivered_once(batch)
                .withColumn(MONTH_PARTITION, F.date_format(MONTH_OF, "yyyy-MM"))
                .withColumn(BATCH_PARTITION, F.lit(batch_id))).persist()
        try:
            months = [r[0] for r in rows.select(MONTH_PARTITION).distinct().collect()]
            new = rows
            try:
                known = stored_fact(batch.sparkSession, path)
            except AnalysisException:
                known = None
            if known is not None:
                known = known.where(F.col(MONTH_PARTITION).isin(months)
                                    & (F.col(BATCH_PARTITION) < batch_id))
                new = rows.join(known.select("numerocaja"), "numerocaja", "left_anti")
            new = new.checkpoint(eager=True)
        finally:
            rows.unpersist()
        write_partitions(new, path, [MONTH_PARTITION, BATCH_PARTITION])
        for report in reports:
            report.refresh(stored_fact(spark, path), new, batch_id)

    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(load).trigger(availableNow=True).start())
