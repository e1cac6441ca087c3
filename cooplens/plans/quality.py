"""Load validation: control totals, column profiles and completeness checks.

The measures are chosen from each table's schema (numeric columns that
are not keys or audit columns), so the same checks run on any table.
Each table costs one scan and one partial aggregation grouped by its load
date; the results are small (dates x measures) and are stacked with a
union rather than processed one table after another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from cooplens.functions.expressions import clean_code, month_key
from cooplens.functions.rules import VALIDATION_EXCLUDED_COLUMNS
from cooplens.operators.relational import as_date, unpivot_non_null

INTEGER_TYPES = (ByteType, ShortType, IntegerType, LongType)
TOTAL_TYPE = "decimal(36,2)"
VALUE_TYPE = "decimal(38,2)"


def _excluded(extra: Iterable[str] = ()) -> set[str]:
    return {c.lower() for c in (*VALIDATION_EXCLUDED_COLUMNS, *extra)}


def total_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Numeric (integer or decimal) columns eligible for control totals."""
    skip = _excluded(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (*INTEGER_TYPES, DecimalType)) and f.name.lower() not in skip]


def control_totals_of(df: DataFrame, table: str, date_col: str,
                      exclude: Iterable[str] = ()) -> DataFrame:
    """Long control totals ``(TableName, Fecha, ColumnsName, Valor)`` of one table.

    Each value is cast to ``decimal(36,2)`` (rounded half up) before it is
    summed; ``QTY`` is the row count.  NULL totals are dropped.
    """
    cols = total_columns(df, exclude)
    aggs = [F.sum(F.col(c).cast(TOTAL_TYPE)).cast(VALUE_TYPE).alias(c.upper()) for c in cols]
    aggs.append(F.count(F.lit(1)).cast(VALUE_TYPE).alias("QTY"))
    wide = df.groupBy(F.col(date_col).cast("date").alias("Fecha")).agg(*aggs)
    long = unpivot_non_null(wide, ["Fecha"], [c.upper() for c in cols] + ["QTY"],
                            "ColumnsName", "Valor")
    return long.select(F.lit(table).alias("TableName"), "Fecha", "ColumnsName", "Valor")


def control_totals(tables: Mapping[str, tuple[DataFrame, str]],
                   exclude: Iterable[str] = ()) -> DataFrame:
    """Control totals of several tables, each with its own date column."""
    parts = [control_totals_of(df, name, date_col, exclude)
             for name, (df, date_col) in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def control_totals_wide(totals: DataFrame, table: str, measures: Sequence[str] | None = None
                        ) -> DataFrame:
    """Stored totals of one table with a row per date and a column per measure.

    ``measures`` (name order) avoids a discovery pass; without it the
    table's measure names are read from the totals first.  Where the totals
    are a history with a run column ``Corrida``, the latest run counts.
    """
    rows = totals.where(F.col("TableName") == table)
    if measures is None:
        measures = [r[0] for r in rows.select("ColumnsName").distinct().collect()]
    measures = sorted(measures)
    latest = F.max_by("Valor", "Corrida") if "Corrida" in totals.columns else F.first("Valor")
    return rows.groupBy("Fecha").pivot("ColumnsName", measures).agg(latest)


def totals_by_load(df: DataFrame, table: str, date_col: str, load_col: str,
                   exclude: Iterable[str] = ()) -> DataFrame:
    """Control totals as each load found them: long, with the load date in ``Corrida``.

    A load has totals for the dates of which it brought rows, over all rows of
    the date up to then.  They are running sums over one row per date and load.
    """
    cols = total_columns(df, exclude)
    per_load = df.groupBy(F.col(date_col).cast("date").alias("Fecha"), F.col(load_col).alias("Corrida")).agg(
        *[F.sum(F.col(c).cast(TOTAL_TYPE)).cast(VALUE_TYPE).alias(c.upper()) for c in cols],
        F.count(F.lit(1)).cast(VALUE_TYPE).alias("QTY"))
    upto = (Window.partitionBy("Fecha").orderBy("Corrida")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    measures = [c.upper() for c in cols] + ["QTY"]
    running = per_load.select("Fecha", "Corrida",
                              *[F.sum(m).over(upto).cast(VALUE_TYPE).alias(m) for m in measures])
    long = unpivot_non_null(running, ["Fecha", "Corrida"], measures, "ColumnsName", "Valor")
    return long.select(F.lit(table).alias("TableName"), "Fecha", "ColumnsName", "Valor", "Corrida")


def recorded_totals_wide(history: DataFrame, table: str, measures: Sequence[str]) -> DataFrame:
    """A table's stored totals with a row per date and run and a column per measure.

    ``Version`` numbers a date's runs, and ``Vigente`` marks the last of them.
    """
    wide = (history.where(F.col("TableName") == table).groupBy("Fecha", "Corrida")
            .pivot("ColumnsName", sorted(measures)).agg(F.first("Valor")))
    runs = Window.partitionBy("Fecha").orderBy("Corrida")
    return wide.select("Fecha", "Corrida", F.row_number().over(runs).alias("Version"),
                       F.lead("Corrida").over(runs).isNull().alias("Vigente"), *sorted(measures))


def wide_measures(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """The measure names :func:`control_totals_of` produces for a table, sorted."""
    return sorted([c.upper() for c in total_columns(df, exclude)] + ["QTY"])


def control_totals_compare(source: DataFrame, copy: DataFrame, date_col: str,
                           exclude: Iterable[str] = ()) -> DataFrame:
    """Differences between the control totals of two copies of a table."""
    a = control_totals_of(source, "a", date_col, exclude).select(
        "Fecha", "ColumnsName", F.col("Valor").alias("Origen"))
    b = control_totals_of(copy, "b", date_col, exclude).select(
        "Fecha", "ColumnsName", F.col("Valor").alias("Copia"))
    both = a.join(b, ["Fecha", "ColumnsName"], "full")
    return (both.where(~F.col("Origen").eqNullSafe(F.col("Copia")))
            .select("Fecha", "ColumnsName", "Origen", "Copia",
                    (F.col("Origen") - F.col("Copia")).cast(VALUE_TYPE).alias("Diferencia")))


def profile_columns(df: DataFrame, date_col: str, exclude: Iterable[str] = ()
                    ) -> list[tuple[str, str]]:
    """``(measure name, column)`` pairs of a profile, in schema order:
    non-null counts of integer columns and sums of decimal or double columns."""
    skip = _excluded(exclude) | {date_col.lower()}
    out = []
    for f in df.schema.fields:
        if f.name.lower() in skip:
            continue
        if isinstance(f.dataType, INTEGER_TYPES):
            out.append((f"COUNT_{f.name.upper()}", f.name))
        elif isinstance(f.dataType, (DecimalType, DoubleType, FloatType)):
            out.append((f"SUM_{f.name.upper()}", f.name))
    return out


def profile_table(df: DataFrame, date_col: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Column profile of one table per value of its date column."""
    aggs = [(F.count(c) if name.startswith("COUNT_") else F.sum(c)).alias(name)
            for name, c in profile_columns(df, date_col, exclude)]
    return df.groupBy(F.col(date_col).cast("date").alias("Fecha")).agg(*aggs)


def profile_tables(tables: Mapping[str, tuple[DataFrame, str]],
                   exclude: Iterable[str] = ()) -> DataFrame:
    """Profiles of many tables as one long ``(TableName, Fecha, Medida, Valor)`` table;
    a NULL sum stays as a NULL ``Valor``."""
    parts = []
    for name, (df, date_col) in tables.items():
        measures = [m for m, _ in profile_columns(df, date_col, exclude)]
        if not measures:
            continue
        wide = profile_table(df, date_col, exclude)
        wide = wide.select("Fecha", *[F.col(m).cast(VALUE_TYPE).alias(m) for m in measures])
        long = wide.unpivot(["Fecha"], measures, "Medida", "Valor")
        parts.append(long.select(F.lit(name).alias("TableName"), "Fecha", "Medida", "Valor"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_completeness(fact: DataFrame, date_col: str, as_of: dt.date | str,
                      first: dt.date | str) -> DataFrame:
    """Row counts at each month end up to ``as_of`` and each day of ``as_of``'s
    month; days without rows keep a NULL count and label."""
    as_of, first = as_date(as_of), as_date(first)
    spark = fact.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("Fecha"))
    month_end = F.last_day("Fecha") == F.col("Fecha")
    selected = days.where(month_end | (F.trunc("Fecha", "month") == F.lit(as_of.replace(day=1))))
    after = as_of + dt.timedelta(days=1)
    counts = (fact.where((F.col(date_col) >= F.lit(first)) & (F.col(date_col) < F.lit(after)))
              .groupBy(F.col(date_col).cast("date").alias("Fecha"))
              .agg(F.count(F.lit(1)).alias("Filas")))
    rows = selected.join(counts, "Fecha", "left")
    return rows.select("Fecha", "Filas",
                       F.when(month_end & F.col("Filas").isNotNull(), F.lit("CIERRE MES"))
                       .alias("Etiqueta"))


def repeated_rows_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeats of each table (NULLs compare equal).

    One aggregation per table: group on every column and then count groups and sum
    their sizes.  Rows are shuffled before they are grouped: they seldom repeat, so
    combining them first would only hold all rows of a task in memory.
    """
    parts = []
    for name, df in tables.items():
        groups = (df.repartition(*df.columns).groupBy(*df.columns)
                  .agg(F.count(F.lit(1)).alias("_n")))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("Filas"),
                                F.count(F.lit(1)).alias("Distintas"))
                     .select(F.lit(name).alias("TableName"), "Filas", "Distintas",
                             (F.col("Filas") - F.col("Distintas")).alias("Repetidas")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def orphan_movements(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Movements whose account never appears in any account snapshot, per load date.

    The movements are counted per load date and account before they meet the
    accounts, so a busy account is one row per load.
    """
    known = accounts.select("numerocuenta").distinct()
    per_account = movements.groupBy("dw_fechacarga", "numerocuenta").agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_account.join(known, "numerocuenta", "left_anti")
    return (orphans.groupBy("dw_fechacarga")
            .agg(F.sum("_n").alias("Filas"), F.count("numerocuenta").alias("Cuentas")))


def late_load_report(movements: DataFrame, max_lag: int = 1) -> DataFrame:
    """Movements loaded more than ``max_lag`` days after their accounting date."""
    lag = F.datediff(F.col("dw_fechacarga"), F.to_date("fechamovimiento"))
    rows = movements.select("dw_fechacarga", lag.alias("Atraso"), "importe1").where(
        F.col("Atraso") > max_lag)
    return rows.groupBy("dw_fechacarga", "Atraso").agg(
        F.count(F.lit(1)).alias("Filas"), F.sum("importe1").alias("Importe"))


def consecutive_dates(df: DataFrame, date_col: str) -> DataFrame:
    """The distinct snapshot dates of ``df`` with the previous and next one
    (``_anterior``, ``_siguiente``).  One row per load date, so the result
    is a few hundred rows whatever the table size and is safe to
    broadcast; the window over it runs in one task by design."""
    order = Window.orderBy(date_col)
    dates = df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    return dates.select(date_col, F.lag(date_col).over(order).alias("_anterior"),
                        F.lead(date_col).over(order).alias("_siguiente"))


def snapshot_gaps(tables: Mapping[str, tuple[DataFrame, str]],
                  date_col: str = "dw_fechacarga") -> DataFrame:
    """Keys present in a snapshot but absent from the table's next snapshot.

    Each table is shuffled once, by key: every key's snapshot dates are
    then ordered by a window inside its partition, and a gap is a date
    whose next own date is not the table's next snapshot date (a key has
    at most one row per snapshot, so no partition can grow with a hot
    key).  The next-date mapping is a broadcast of one row per date.
    """
    parts = []
    for name, (df, key) in tables.items():
        present = (df.where(F.col(key).isNotNull() & F.col(date_col).isNotNull())
                   .select(F.col(key).cast("string").alias("Clave"), F.col(date_col).alias("Fecha")))
        per_key = present.repartition("Clave").dropDuplicates(["Clave", "Fecha"])
        own = Window.partitionBy("Clave").orderBy("Fecha")
        keyed = per_key.select(
            "Clave", "Fecha",
            F.lead("Fecha").over(own).alias("_propia"),
            F.max("Fecha").over(Window.partitionBy("Clave")).alias("_ultima"))
        nexts = (consecutive_dates(present, "Fecha").where(F.col("_siguiente").isNotNull())
                 .select("Fecha", F.col("_siguiente").alias("Siguiente")))
        gaps = keyed.join(F.broadcast(nexts), "Fecha", "inner").where(
            ~F.col("_propia").eqNullSafe(F.col("Siguiente")))
        parts.append(gaps.select(
            F.lit(name).alias("TableName"), "Clave", "Fecha", "Siguiente",
            (F.col("_ultima") > F.col("Siguiente")).alias("Regreso")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def account_snapshot_changes(accounts: DataFrame) -> DataFrame:
    """Accounts opened, vanished or changed between consecutive snapshots.

    The accounts are shuffled once, by account number.  Inside each
    partition a window gives every (account, snapshot) row its own
    previous and next snapshot; comparing them with the table's previous
    and next snapshot dates (a broadcast of one row per date) tells
    whether the account is new, changed, or gone at the next date.  Each
    row yields at most two change rows, emitted by one ``explode``.
    """
    state = (accounts.repartition("numerocuenta")
             .groupBy("numerocuenta", "dw_fechacarga")
             .agg(F.min("saldoimporte1").alias("saldo"), F.min("productocodigo").alias("producto")))
    own = Window.partitionBy("numerocuenta").orderBy("dw_fechacarga")
    rows = state.select(
        "numerocuenta", "dw_fechacarga", "saldo", "producto",
        F.lag("dw_fechacarga").over(own).alias("_prev_propia"),
        F.lag("saldo").over(own).alias("_saldo_antes"),
        F.lag("producto").over(own).alias("_prod_antes"),
        F.lead("dw_fechacarga").over(own).alias("_next_propia"))
    rows = rows.join(F.broadcast(consecutive_dates(accounts, "dw_fechacarga")), "dw_fechacarga")
    saldo_type = accounts.schema["saldoimporte1"].dataType

    def change(fecha, cambio, antes, despues) -> F.Column:
        return F.struct(fecha.alias("Fecha"), F.lit(cambio).alias("Cambio"),
                        antes.cast(saldo_type).alias("SaldoAntes"),
                        despues.cast(saldo_type).alias("SaldoDespues"))

    follows = F.col("_prev_propia").eqNullSafe(F.col("_anterior"))
    differs = (~F.col("saldo").eqNullSafe(F.col("_saldo_antes"))
               | ~F.col("producto").eqNullSafe(F.col("_prod_antes")))
    here = (F.when(F.col("_anterior").isNotNull() & ~follows,
                   change(F.col("dw_fechacarga"), "NUEVA", F.lit(None), F.col("saldo")))
            .when(F.col("_anterior").isNotNull() & follows & differs,
                  change(F.col("dw_fechacarga"), "CAMBIO", F.col("_saldo_antes"), F.col("saldo"))))
    gone = F.when(F.col("_siguiente").isNotNull()
                  & ~F.col("_next_propia").eqNullSafe(F.col("_siguiente")),
                  change(F.col("_siguiente"), "BAJA", F.col("saldo"), F.lit(None)))
    events = F.filter(F.array(here, gone), lambda e: e.isNotNull())
    return (rows.select("numerocuenta", F.explode(events).alias("e"))
            .select("e.Fecha", "numerocuenta", "e.Cambio", "e.SaldoAntes", "e.SaldoDespues"))


def balance_totals_by_product(accounts: DataFrame) -> DataFrame:
    """Deposit balances per snapshot, product and currency.

    Rows agreeing on (account, load date) are copies, so the distinct
    projected rows hold each account once per snapshot: the account count
    is then a plain row count, and only the owners need a distinct count.
    """
    rows = accounts.select("dw_fechacarga", "numerocuenta", "codigopersona", "productocodigo",
                           "moneda", "saldoimporte1").distinct()
    return (rows.groupBy(F.col("dw_fechacarga").alias("Fecha"),
                         clean_code("productocodigo").alias("Producto"),
                         F.col("moneda").alias("Moneda"))
            .agg(F.sum("saldoimporte1").alias("Saldo"),
                 F.count(F.lit(1)).alias("Cuentas"),
                 F.count_distinct("codigopersona").alias("Titulares")))


def approx_daily_active_accounts(movements: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct accounts per day and branch from an HLL sketch.

    The DataSketches HLL sketch keeps an exact list of hashed values while a
    group is small and switches to HLL registers (relative error about
    ``1.04 / sqrt(2**lg_config_k)``) once it grows, so small branches are
    counted exactly and large ones cost a fixed-size sketch; partial
    sketches merge map-side, so no (day, branch, account) triple is
    shuffled.
    """
    sketch = F.hll_sketch_agg("numerocuenta", lg_config_k)
    return (movements.groupBy(F.to_date("fechamovimiento").alias("Fecha"),
                              F.col("codigoagencia").alias("Agencia"))
            .agg(F.hll_sketch_estimate(sketch).alias("Cuentas")))


def approx_amount_quantiles(movements: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of active movement amounts."""
    rows = movements.where((F.col("estado") == 1) & F.col("importe1").isNotNull())
    q = F.percentile_approx("importe1", [0.5, 0.95], accuracy)
    agg = rows.groupBy(F.col("codigoagencia").alias("Agencia"),
                       F.col("tipomovimiento").alias("Tipo")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("Filas"))
    return agg.select("Agencia", "Tipo",
                      F.col("_q")[0].cast("decimal(18,2)").alias("Mediana"),
                      F.col("_q")[1].cast("decimal(18,2)").alias("P95"), "Filas")


def top_accounts_by_volume(movements: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts with most movements each month (a top-k report).

    Movements are first aggregated per month and account (map-side
    combined, so a hot account costs nothing extra); the per-month
    ranking then runs on the aggregated rows, and Spark applies the rank
    limit before the shuffle as well as after it.
    """
    rows = (movements.where(F.col("estado") == 1)
            .select("numerocaja", "numerocuenta", "importe1", "fechamovimiento").distinct())
    per_account = rows.groupBy(month_key("fechamovimiento").alias("Mes"), "numerocuenta").agg(
        F.count(F.lit(1)).alias("Movimientos"), F.sum("importe1").alias("Importe"))
    w = Window.partitionBy("Mes").orderBy(F.col("Movimientos").desc(),
                                          F.col("Importe").desc_nulls_last(),
                                          F.col("numerocuenta").asc_nulls_first())
    ranked = per_account.withColumn("Rango", F.row_number().over(w)).where(F.col("Rango") <= top)
    return ranked.select("Mes", "Rango", "numerocuenta", "Movimientos", "Importe")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the standard set of warehouse tables.
# ---------------------------------------------------------------------------

_TOTALS_SQL = """
WITH t AS (
  UNPIVOT (
    SELECT 'movements' AS TableName, dw_fechacarga AS Fecha,
           CAST(sum(CAST(importe1 AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS IMPORTE1,
           CAST(sum(CAST(periodocaja AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS PERIODOCAJA,
           CAST(sum(CAST(numerocaja AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS NUMEROCAJA,
           CAST(sum(CAST(formapago AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS FORMAPAGO,
           CAST(sum(CAST(tipomovimiento AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS TIPOMOVIMIENTO,
           CAST(sum(CAST(estado AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS ESTADO,
           CAST(sum(CAST(codigoagencia AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS CODIGOAGENCIA,
           CAST(count(*) AS DECIMAL(38,2)) AS QTY
    FROM movements GROUP BY dw_fechacarga
  ) ON COLUMNS(* EXCLUDE (TableName, Fecha)) INTO NAME ColumnsName VALUE Valor
  UNION ALL
  UNPIVOT (
    SELECT 'accounts' AS TableName, dw_fechacarga AS Fecha,
           CAST(sum(CAST(moneda AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS MONEDA,
           CAST(sum(CAST(tablaservicio AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS TABLASERVICIO,
           CAST(sum(CAST(saldoimporte1 AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS SALDOIMPORTE1,
           CAST(count(*) AS DECIMAL(38,2)) AS QTY
    FROM accounts GROUP BY dw_fechacarga
  ) ON COLUMNS(* EXCLUDE (TableName, Fecha)) INTO NAME ColumnsName VALUE Valor
  UNION ALL
  UNPIVOT (
    SELECT 'loans' AS TableName, dw_fechacarga AS Fecha,
           CAST(sum(CAST(montodesembolso AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS MONTODESEMBOLSO,
           CAST(sum(CAST(tasaadicional AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS TASAADICIONAL,
           CAST(count(*) AS DECIMAL(38,2)) AS QTY
    FROM loans GROUP BY dw_fechacarga
  ) ON COLUMNS(* EXCLUDE (TableName, Fecha)) INTO NAME ColumnsName VALUE Valor
  UNION ALL
  UNPIVOT (
    SELECT 'transfers' AS TableName, fechasolicitudtruncada AS Fecha,
           CAST(sum(CAST(idsolicitud AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS IDSOLICITUD,
           CAST(sum(CAST(moneda AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS MONEDA,
           CAST(sum(CAST(importesolicitud AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS IMPORTESOLICITUD,
           CAST(count(*) AS DECIMAL(38,2)) AS QTY
    FROM transfers GROUP BY fechasolicitudtruncada
  ) ON COLUMNS(* EXCLUDE (TableName, Fecha)) INTO NAME ColumnsName VALUE Valor
  UNION ALL
  UNPIVOT (
    SELECT 'instalment_payments' AS TableName, fechacancelacion AS Fecha,
           CAST(sum(CAST(numerocuota AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS NUMEROCUOTA,
           CAST(sum(CAST(importepagado AS DECIMAL(36,2))) AS DECIMAL(38,2)) AS IMPORTEPAGADO,
           CAST(count(*) AS DECIMAL(38,2)) AS QTY
    FROM instalment_payments GROUP BY fechacancelacion
  ) ON COLUMNS(* EXCLUDE (TableName, Fecha)) INTO NAME ColumnsName VALUE Valor
)
"""

CONTROL_TOTALS_SQL = _TOTALS_SQL + "SELECT TableName, Fecha, ColumnsName, Valor FROM t"

CONTROL_TOTALS_WIDE_SQL = _TOTALS_SQL + """
SELECT Fecha,
  max(Valor) FILTER (WHERE ColumnsName = 'CODIGOAGENCIA') AS CODIGOAGENCIA,
  max(Valor) FILTER (WHERE ColumnsName = 'ESTADO') AS ESTADO,
  max(Valor) FILTER (WHERE ColumnsName = 'FORMAPAGO') AS FORMAPAGO,
  max(Valor) FILTER (WHERE ColumnsName = 'IMPORTE1') AS IMPORTE1,
  max(Valor) FILTER (WHERE ColumnsName = 'NUMEROCAJA') AS NUMEROCAJA,
  max(Valor) FILTER (WHERE ColumnsName = 'PERIODOCAJA') AS PERIODOCAJA,
  max(Valor) FILTER (WHERE ColumnsName = 'QTY') AS QTY,
  max(Valor) FILTER (WHERE ColumnsName = 'TIPOMOVIMIENTO') AS TIPOMOVIMIENTO
FROM t WHERE TableName = 'movements' GROUP BY Fecha
"""

PROFILE_TABLE_SQL = """
SELECT dw_fechacarga AS Fecha, sum(importe1) AS SUM_IMPORTE1, count(periodocaja) AS COUNT_PERIODOCAJA,
       count(numerocaja) AS COUNT_NUMEROCAJA, count(formapago) AS COUNT_FORMAPAGO,
       count(tipomovimiento) AS COUNT_TIPOMOVIMIENTO, count(estado) AS COUNT_ESTADO,
       count(codigoagencia) AS COUNT_CODIGOAGENCIA
FROM movements GROUP BY dw_fechacarga
"""

PROFILE_TABLES_SQL = """
  SELECT 'movements' AS TableName, dw_fechacarga AS Fecha, unnest(['SUM_IMPORTE1', 'COUNT_PERIODOCAJA', 'COUNT_NUMEROCAJA', 'COUNT_FORMAPAGO', 'COUNT_TIPOMOVIMIENTO', 'COUNT_ESTADO', 'COUNT_CODIGOAGENCIA']) AS Medida,
         unnest([CAST(sum(importe1) AS DECIMAL(38,2)), CAST(count(periodocaja) AS DECIMAL(38,2)), CAST(count(numerocaja) AS DECIMAL(38,2)), CAST(count(formapago) AS DECIMAL(38,2)), CAST(count(tipomovimiento) AS DECIMAL(38,2)), CAST(count(estado) AS DECIMAL(38,2)), CAST(count(codigoagencia) AS DECIMAL(38,2))]) AS Valor
  FROM movements GROUP BY dw_fechacarga
  UNION ALL
  SELECT 'accounts' AS TableName, dw_fechacarga AS Fecha, unnest(['COUNT_MONEDA', 'COUNT_TABLASERVICIO', 'SUM_SALDOIMPORTE1']) AS Medida,
         unnest([CAST(count(moneda) AS DECIMAL(38,2)), CAST(count(tablaservicio) AS DECIMAL(38,2)), CAST(sum(saldoimporte1) AS DECIMAL(38,2))]) AS Valor
  FROM accounts GROUP BY dw_fechacarga
  UNION ALL
  SELECT 'loans' AS TableName, dw_fechacarga AS Fecha, unnest(['SUM_MONTODESEMBOLSO', 'SUM_TASAADICIONAL']) AS Medida,
         unnest([CAST(sum(montodesembolso) AS DECIMAL(38,2)), CAST(sum(tasaadicional) AS DECIMAL(38,2))]) AS Valor
  FROM loans GROUP BY dw_fechacarga
  UNION ALL
  SELECT 'transfers' AS TableName, fechasolicitudtruncada AS Fecha, unnest(['COUNT_IDSOLICITUD', 'COUNT_MONEDA', 'SUM_IMPORTESOLICITUD']) AS Medida,
         unnest([CAST(count(idsolicitud) AS DECIMAL(38,2)), CAST(count(moneda) AS DECIMAL(38,2)), CAST(sum(importesolicitud) AS DECIMAL(38,2))]) AS Valor
  FROM transfers GROUP BY fechasolicitudtruncada
  UNION ALL
  SELECT 'instalment_payments' AS TableName, fechacancelacion AS Fecha, unnest(['COUNT_NUMEROCUOTA', 'SUM_IMPORTEPAGADO']) AS Medida,
         unnest([CAST(count(numerocuota) AS DECIMAL(38,2)), CAST(sum(importepagado) AS DECIMAL(38,2))]) AS Valor
  FROM instalment_payments GROUP BY fechacancelacion
  UNION ALL
  SELECT 'loan_schedule' AS TableName, fecini AS Fecha, unnest(['COUNT_N', 'COUNT_ESTADO', 'SUM_AMORTIZACION', 'COUNT_NROCUOTASATRASADAS', 'SUM_SALDO_SBS', 'SUM_TOTALCAPITALVENCIDO_SBS']) AS Medida,
         unnest([CAST(count(n) AS DECIMAL(38,2)), CAST(count(estado) AS DECIMAL(38,2)), CAST(sum(amortizacion) AS DECIMAL(38,2)), CAST(count(nrocuotasatrasadas) AS DECIMAL(38,2)), CAST(sum(saldo_sbs) AS DECIMAL(38,2)), CAST(sum(totalcapitalvencido_sbs) AS DECIMAL(38,2))]) AS Valor
  FROM loan_schedule GROUP BY fecini
"""

LOAD_COMPLETENESS_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
cal AS (SELECT CAST(d AS DATE) AS Fecha
        FROM range(DATE '2024-01-01', (SELECT as_of FROM p) + 1, INTERVAL 1 DAY) r(d)),
sel AS (SELECT Fecha, last_day(Fecha) = Fecha AS fin FROM cal
        WHERE last_day(Fecha) = Fecha OR date_trunc('month', Fecha) = date_trunc('month', (SELECT as_of FROM p))),
c AS (SELECT dw_fechacarga AS Fecha, count(*) AS Filas FROM movements GROUP BY 1)
SELECT sel.Fecha, c.Filas, CASE WHEN sel.fin AND c.Filas IS NOT NULL THEN 'CIERRE MES' END AS Etiqueta
FROM sel LEFT JOIN c ON c.Fecha = sel.Fecha
"""

REPEATED_ROWS_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS TableName, (SELECT count(*) FROM {t}) AS Filas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS Distintas, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS Repetidas"
    for t in ("persons", "members", "resignations", "accounts", "movements", "transfers", "loans",
              "instalment_payments"))

ORPHAN_MOVEMENTS_SQL = """
SELECT dw_fechacarga, count(*) AS Filas, count(DISTINCT numerocuenta) AS Cuentas
FROM movements m
WHERE m.numerocuenta IS NULL
   OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.numerocuenta = m.numerocuenta)
GROUP BY dw_fechacarga
"""

LATE_LOAD_REPORT_SQL = """
SELECT dw_fechacarga, CAST(datediff('day', CAST(fechamovimiento AS DATE), dw_fechacarga) AS INTEGER) AS Atraso,
       count(*) AS Filas, sum(importe1) AS Importe
FROM movements
WHERE datediff('day', CAST(fechamovimiento AS DATE), dw_fechacarga) > 1
GROUP BY ALL
"""

SNAPSHOT_GAPS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH pr AS (SELECT DISTINCT CAST({k} AS VARCHAR) AS Clave, dw_fechacarga AS Fecha FROM {t}
              WHERE {k} IS NOT NULL AND dw_fechacarga IS NOT NULL),
  d AS (SELECT Fecha, lead(Fecha) OVER (ORDER BY Fecha) AS Siguiente
        FROM (SELECT DISTINCT Fecha FROM pr)),
  last AS (SELECT Clave, max(Fecha) AS ultima FROM pr GROUP BY Clave)
  SELECT '{t}' AS TableName, pr.Clave, pr.Fecha, d.Siguiente, last.ultima > d.Siguiente AS Regreso
  FROM pr JOIN d ON d.Fecha = pr.Fecha JOIN last ON last.Clave = pr.Clave
  WHERE d.Siguiente IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM pr p2 WHERE p2.Clave = pr.Clave AND p2.Fecha = d.Siguiente))"""
    for t, k in (("persons", "codigopersona"), ("accounts", "numerocuenta"),
                 ("members", "codigopersona"), ("loans", "codigosolicitud")))

ACCOUNT_SNAPSHOT_CHANGES_SQL = """
WITH s AS (SELECT numerocuenta, dw_fechacarga, min(saldoimporte1) AS saldo,
                  min(productocodigo) AS producto FROM accounts GROUP BY ALL),
d AS (SELECT dw_fechacarga AS prev, lead(dw_fechacarga) OVER (ORDER BY dw_fechacarga) AS cur
      FROM (SELECT DISTINCT dw_fechacarga FROM s)),
b AS (SELECT s.numerocuenta, d.cur AS Fecha, s.saldo, s.producto FROM s JOIN d ON d.prev = s.dw_fechacarga
      WHERE d.cur IS NOT NULL),
a AS (SELECT s.numerocuenta, s.dw_fechacarga AS Fecha, s.saldo, s.producto FROM s
      WHERE s.dw_fechacarga IN (SELECT cur FROM d WHERE cur IS NOT NULL))
SELECT coalesce(a.Fecha, b.Fecha) AS Fecha, coalesce(a.numerocuenta, b.numerocuenta) AS numerocuenta,
       CASE WHEN b.numerocuenta IS NULL THEN 'NUEVA' WHEN a.numerocuenta IS NULL THEN 'BAJA'
            ELSE 'CAMBIO' END AS Cambio,
       b.saldo AS SaldoAntes, a.saldo AS SaldoDespues
FROM b FULL JOIN a ON a.numerocuenta = b.numerocuenta AND a.Fecha = b.Fecha
WHERE a.numerocuenta IS NULL OR b.numerocuenta IS NULL
   OR a.saldo IS DISTINCT FROM b.saldo OR a.producto IS DISTINCT FROM b.producto
"""

BALANCE_TOTALS_BY_PRODUCT_SQL = """
SELECT dw_fechacarga AS Fecha, upper(trim(productocodigo)) AS Producto, moneda AS Moneda,
       sum(saldoimporte1) AS Saldo, count(DISTINCT numerocuenta) AS Cuentas,
       count(DISTINCT codigopersona) AS Titulares
FROM (SELECT DISTINCT * FROM accounts) GROUP BY ALL
"""

TOP_ACCOUNTS_BY_VOLUME_SQL = """
WITH r AS (SELECT DISTINCT numerocaja, numerocuenta, importe1, fechamovimiento FROM movements
           WHERE estado = 1),
a AS (SELECT strftime(fechamovimiento, '%Y-%m') AS Mes, numerocuenta, count(*) AS Movimientos,
             sum(importe1) AS Importe FROM r GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY Mes ORDER BY Movimientos DESC,
                                   Importe DESC NULLS LAST, numerocuenta ASC NULLS FIRST) AS Rango
      FROM a)
SELECT Mes, CAST(Rango AS INTEGER) AS Rango, numerocuenta, Movimientos, Importe FROM k WHERE Rango <= 20
"""

RECORDED_CONTROL_TOTALS_SQL = """
WITH runs AS (SELECT DISTINCT CAST(fechamovimiento AS DATE) AS Fecha, dw_fechacarga AS Corrida FROM movements)
SELECT r.Fecha, r.Corrida,
       CAST(row_number() OVER (PARTITION BY r.Fecha ORDER BY r.Corrida) AS INTEGER) AS Version,
       r.Corrida = max(r.Corrida) OVER (PARTITION BY r.Fecha) AS Vigente,
       CAST(sum(m.codigoagencia) AS DECIMAL(38,2)) AS CODIGOAGENCIA,
       CAST(sum(m.estado) AS DECIMAL(38,2)) AS ESTADO,
       CAST(sum(m.formapago) AS DECIMAL(38,2)) AS FORMAPAGO,
       CAST(sum(m.importe1) AS DECIMAL(38,2)) AS IMPORTE1,
       CAST(sum(m.numerocaja) AS DECIMAL(38,2)) AS NUMEROCAJA,
       CAST(sum(m.periodocaja) AS DECIMAL(38,2)) AS PERIODOCAJA,
       CAST(count(*) AS DECIMAL(38,2)) AS QTY,
       CAST(sum(m.tipomovimiento) AS DECIMAL(38,2)) AS TIPOMOVIMIENTO
FROM runs r
JOIN movements m ON CAST(m.fechamovimiento AS DATE) = r.Fecha AND m.dw_fechacarga <= r.Corrida
GROUP BY r.Fecha, r.Corrida
"""
