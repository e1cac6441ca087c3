"""Loan run-off: instalment settlement, amortisation and arrears.

The schedule has one row per loan and instalment, with loan-level
figures (balance, overdue principal, officer ...) repeated on each row.
Payments reference the loan by its two code parts (period and number),
so they are matched through the rebuilt ``PPPP-NNNNNNN`` loan code.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooplens.functions.expressions import loan_code, month_key
from cooplens.functions.rules import RUNOFF_HORIZON_DAYS
from cooplens.operators.relational import as_date

RUNOFF_PIVOT_KEYS = ("origen", "codigosocio", "codigosolicitud", "nrocuotasatrasadas",
                     "saldo_sbs", "totalcapitalvencido_sbs")
SUMMARY_KEYS = ("gerencia", "jefatura", "funcionario", "nombresocio", "codigosolicitud",
                "producto", "compracartera")


def payments_with_loan_code(payments: DataFrame) -> DataFrame:
    """Payments with the loan code they refer to."""
    return payments.withColumn("codigosolicitud",
                               loan_code("periodosolicitud", "numerosolicitud"))


def latest_payment(payments: DataFrame) -> DataFrame:
    """Latest payment date per loan and instalment (repeated rows do not matter)."""
    return (payments_with_loan_code(payments)
            .groupBy("codigosolicitud", F.col("numerocuota").alias("n"))
            .agg(F.max("fechacancelacion").alias("Ultimo")))


def instalment_settlement(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Settlement (status 1) or partial-payment (status 2) date of every instalment.

    Payments are reduced to one row per instalment before the join, so
    the join never multiplies schedule rows.
    """
    rows = schedule.select("codigosolicitud", "n", "estado").join(
        latest_payment(payments), ["codigosolicitud", "n"], "left")
    return rows.select(
        "codigosolicitud", "n", "estado",
        F.when(F.col("estado") == 1, F.col("Ultimo")).alias("FechaCancelacion"),
        F.when(F.col("estado") == 2, F.col("Ultimo")).alias("FechaPagoParcial"),
    ).orderBy("codigosolicitud", "n")


def payment_loan_codes(payments: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each payment with its loan code, flagged when it matches a scheduled instalment."""
    scheduled = (schedule.select("codigosolicitud", F.col("n").alias("numerocuota"))
                 .distinct().withColumn("_programada", F.lit(True)))
    rows = payments_with_loan_code(payments).join(scheduled, ["codigosolicitud", "numerocuota"],
                                                  "left")
    return rows.select("codigosolicitud", "numerocuota", "fechacancelacion", "importepagado",
                       F.coalesce(F.col("_programada"), F.lit(False)).alias("Programada"))


def runoff_summary(schedule: DataFrame) -> DataFrame:
    """Balance and overdue principal by division, unit, officer, member, loan,
    product and portfolio-purchase flag (loan-level figures taken once per
    distinct value, so a loan carrying two balances adds both)."""
    figures = schedule.select(*SUMMARY_KEYS, "saldo_sbs", "totalcapitalvencido_sbs").distinct()
    return figures.groupBy(*SUMMARY_KEYS).agg(
        F.sum("saldo_sbs").alias("saldo_sbs"),
        F.sum("totalcapitalvencido_sbs").alias("totalcapitalvencido_sbs"))


def horizon_months(schedule: DataFrame, as_of: dt.date | str,
                   horizon_days: int = RUNOFF_HORIZON_DAYS) -> list[str]:
    """Sorted ``yyyy-MM`` months with a due date between ``as_of`` and the month
    end of ``as_of + horizon_days`` (a short, bounded list)."""
    as_of = as_date(as_of)
    end = F.last_day(F.date_add(F.lit(as_of), horizon_days))
    rows = (schedule.where((F.col("fecini") >= F.lit(as_of)) & (F.col("fecini") <= end))
            .select(month_key("fecini").alias("mes")).distinct().collect())
    return sorted(r[0] for r in rows)


def amortisation_matrix(schedule: DataFrame, as_of: dt.date | str,
                        horizon_days: int = RUNOFF_HORIZON_DAYS,
                        months: Sequence[str] | None = None) -> DataFrame:
    """Principal due per loan with one column per month of the horizon.

    The horizon chooses the columns, not the rows: a month's cell sums
    every instalment of that month, and loans with nothing in the horizon
    keep a row of NULLs.  Rows are grouped by the run-off keys, so a loan
    whose keys differ between instalments appears once per key set.
    """
    months = list(months) if months is not None else horizon_months(schedule, as_of, horizon_days)
    rows = schedule.withColumn("mes", month_key("fecini"))
    if not months:
        return rows.select(*RUNOFF_PIVOT_KEYS).distinct().select("codigosolicitud")
    wide = rows.groupBy(*RUNOFF_PIVOT_KEYS).pivot("mes", months).agg(F.sum("amortizacion"))
    return wide.select("codigosolicitud", *months)


def overdue_loans(schedule: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Loans with unpaid instalments due before ``as_of``: count, principal and
    days past the oldest due date.

    The member is the smallest code on any of the loan's instalments.  The rows
    are shuffled once, by loan; the per-instalment and per-loan reductions both
    run inside that partitioning.
    """
    as_of = as_date(as_of)
    due = (F.col("fecini") < F.lit(as_of)) & ~F.col("estado").eqNullSafe(F.lit(1))
    per_instalment = schedule.repartition("codigosolicitud").groupBy("codigosolicitud", "n").agg(
        F.min(F.when(due, F.col("amortizacion"))).alias("amortizacion"),
        F.min(F.when(due, F.col("fecini"))).alias("fecini"),
        F.min("codigosocio").alias("codigosocio"))
    per_loan = per_instalment.groupBy("codigosolicitud").agg(
        F.min("codigosocio").alias("codigosocio"),
        F.count("fecini").alias("Cuotas"),
        F.sum("amortizacion").alias("Capital"),
        F.datediff(F.lit(as_of), F.min("fecini")).alias("DiasAtraso"))
    return (per_loan.where(F.col("Cuotas") > 0)
            .select("codigosolicitud", "codigosocio", "Cuotas", "Capital", "DiasAtraso"))


def payment_delay_profile(schedule: DataFrame, payments: DataFrame) -> DataFrame:
    """Distribution of settlement delays per product and month due."""
    settled = schedule.where(F.col("estado") == 1).join(
        latest_payment(payments), ["codigosolicitud", "n"], "inner")
    delay = F.datediff(F.col("Ultimo"), F.col("fecini"))
    rows = settled.select("producto", month_key("fecini").alias("Mes"), delay.alias("d"))
    return rows.groupBy("producto", "Mes").agg(
        F.count(F.lit(1)).alias("Cuotas"),
        F.count_if(F.col("d") < 0).alias("Anticipadas"),
        F.count_if(F.col("d").between(0, 8)).alias("ATiempo"),
        F.count_if(F.col("d") > 8).alias("Tardias"),
        F.avg("d").cast("double").alias("DemoraMedia"))


def loan_due_months(schedule: DataFrame) -> DataFrame:
    """Per loan, its distinct due months as one ordered, comma-separated string,
    and its number of distinct instalments.

    One aggregation per loan: the month set is collected map-side as a set
    (at most one value per month of the loan's term), so the shuffle
    carries small sets, not instalment rows.  A loan without due dates has
    a NULL month list.
    """
    per_loan = schedule.groupBy("codigosolicitud").agg(
        F.array_sort(F.collect_set(month_key("fecini"))).alias("_meses"),
        F.count_distinct("n").alias("Cuotas"))
    return per_loan.select(
        "codigosolicitud",
        F.when(F.size("_meses") > 0, F.array_join("_meses", ", ")).alias("Meses"),
        "Cuotas")


def loan_vintage_arrears(loans: DataFrame, schedule: DataFrame, payments: DataFrame,
                         as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Share of each disbursement month's loans in arrears at every later month end.

    An instalment puts its loan in arrears from ``days`` days after it is due
    until it is settled.  Only late instalments become rows per month end, and
    a loan counts once however many of its instalments are late.
    """
    as_of = as_date(as_of)
    month_ends = lambda first, last: F.transform(
        F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")), F.last_day)
    today = F.lit(as_of)
    book = (loans.where(F.col("dw_fechacarga") == today).groupBy("codigosolicitud")
            .agg(F.min("fechadesembolso").alias("_desde")))
    book = book.withColumn("Cosecha", F.date_format("_desde", "yyyy-MM"))
    # One row per month of disbursement and month end.
    sizes = (book.groupBy("Cosecha").agg(F.count(F.lit(1)).alias("Prestamos"), F.min("_desde").alias("_desde"))
             .where(F.col("_desde") <= today)
             .withColumn("FinMes", F.explode(month_ends(F.col("_desde"), today)))
             .where(F.col("FinMes") <= today))
    settled = F.when(F.col("estado") == 1, F.coalesce("Ultimo", "fecini"))
    open_until = F.coalesce(F.date_sub(settled, 1), today)
    late = (schedule.select("codigosolicitud", "n", "estado", "fecini")
            .join(latest_payment(payments), ["codigosolicitud", "n"], "left")
            .select("codigosolicitud", F.date_add("fecini", days + 1).alias("_mora"),
                    F.least(open_until, today).alias("_hasta"))
            .where(F.col("_mora") <= F.col("_hasta"))
            .withColumn("FinMes", F.explode(month_ends(F.col("_mora"), F.col("_hasta"))))
            .where(F.col("FinMes").between(F.col("_mora"), F.col("_hasta")))
            .select("codigosolicitud", "FinMes").distinct())
    counts = (late.join(book, "codigosolicitud").groupBy("Cosecha", "FinMes")
              .agg(F.count(F.lit(1)).alias("EnMora")))
    share = F.coalesce("EnMora", F.lit(0))
    return sizes.join(counts, ["Cosecha", "FinMes"], "left").select(
        "Cosecha", "FinMes", "Prestamos", share.cast("bigint").alias("EnMora"),
        (share / F.col("Prestamos")).cast("double").alias("Tasa"))


def post_instalment_payments(schedule: DataFrame, payments: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The schedule after posting payments: instalment states and loan balances.

    An open instalment is paid once its payments reach the principal due, and
    partly paid before.  What turned paid lowers the loan's balance and, if it
    was due by ``as_of``, its overdue figures.  Paid instalments never change,
    so posting the same payments again changes nothing.
    """
    received = (payments_with_loan_code(payments.distinct())
                .groupBy("codigosolicitud", F.col("numerocuota").alias("n"))
                .agg(F.sum("importepagado").alias("_pagado")))
    rows = schedule.join(received, ["codigosolicitud", "n"], "left")
    is_open = F.col("estado").isin(0, 2) & F.col("_pagado").isNotNull()
    paid = F.coalesce(is_open & (F.col("_pagado") >= F.col("amortizacion")), F.lit(False))
    partly = (F.col("estado") == 0) & (F.col("_pagado") > 0)
    due = paid & (F.col("fecini") <= F.lit(as_date(as_of)))
    # A loan has a bounded number of instalments.
    loan = Window.partitionBy("codigosolicitud")
    less = lambda hit, value: F.coalesce(F.sum(F.when(hit, value)).over(loan), F.lit(0))
    changed = {
        "estado": F.when(paid, 1).when(partly, 2).otherwise(F.col("estado")),
        "saldo_sbs": F.col("saldo_sbs") - less(paid, F.col("amortizacion")),
        "totalcapitalvencido_sbs": F.col("totalcapitalvencido_sbs") - less(due, F.col("amortizacion")),
        "nrocuotasatrasadas": F.col("nrocuotasatrasadas") - less(due, F.lit(1)),
    }
    types = {f.name: f.dataType for f in schedule.schema.fields}
    return rows.select(*[changed[c].cast(types[c]).alias(c) if c in changed else F.col(c)
                         for c in schedule.columns])


INSTALMENT_SETTLEMENT_SQL = """
WITH pay AS (
  SELECT lpad(CAST(periodosolicitud AS VARCHAR), 4, '0') || '-' ||
         lpad(CAST(numerosolicitud AS VARCHAR), 7, '0') AS codigosolicitud,
         numerocuota AS n, max(fechacancelacion) AS ultimo
  FROM instalment_payments GROUP BY ALL
)
SELECT s.codigosolicitud, s.n, s.estado,
       CASE WHEN s.estado = 1 THEN pay.ultimo END AS FechaCancelacion,
       CASE WHEN s.estado = 2 THEN pay.ultimo END AS FechaPagoParcial
FROM loan_schedule s LEFT JOIN pay ON pay.codigosolicitud = s.codigosolicitud AND pay.n = s.n
ORDER BY s.codigosolicitud, s.n
"""

PAYMENT_LOAN_CODES_SQL = """
SELECT lpad(CAST(periodosolicitud AS VARCHAR), 4, '0') || '-' ||
       lpad(CAST(numerosolicitud AS VARCHAR), 7, '0') AS codigosolicitud,
       numerocuota, fechacancelacion, importepagado,
       EXISTS (SELECT 1 FROM loan_schedule s
               WHERE s.codigosolicitud = lpad(CAST(p.periodosolicitud AS VARCHAR), 4, '0') || '-' ||
                                         lpad(CAST(p.numerosolicitud AS VARCHAR), 7, '0')
                 AND s.n = p.numerocuota) AS Programada
FROM instalment_payments p
"""

RUNOFF_SUMMARY_SQL = """
SELECT gerencia, jefatura, funcionario, nombresocio, codigosolicitud, producto, compracartera,
       sum(saldo_sbs) AS saldo_sbs, sum(totalcapitalvencido_sbs) AS totalcapitalvencido_sbs
FROM (SELECT DISTINCT gerencia, jefatura, funcionario, nombresocio, codigosolicitud, producto,
                      compracartera, saldo_sbs, totalcapitalvencido_sbs FROM loan_schedule)
GROUP BY ALL
"""

OVERDUE_LOANS_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
d AS (
  SELECT codigosolicitud, n, min(amortizacion) AS amortizacion, min(fecini) AS fecini,
         min(codigosocio) AS codigosocio
  FROM loan_schedule
  WHERE fecini < (SELECT as_of FROM p) AND estado IS DISTINCT FROM 1
  GROUP BY ALL
)
SELECT codigosolicitud, min(codigosocio) AS codigosocio, count(DISTINCT n) AS Cuotas,
       sum(amortizacion) AS Capital,
       CAST(datediff('day', min(fecini), (SELECT as_of FROM p)) AS INTEGER) AS DiasAtraso
FROM d GROUP BY codigosolicitud
"""

PAYMENT_DELAY_PROFILE_SQL = """
WITH pay AS (
  SELECT lpad(CAST(periodosolicitud AS VARCHAR), 4, '0') || '-' ||
         lpad(CAST(numerosolicitud AS VARCHAR), 7, '0') AS codigosolicitud,
         numerocuota AS n, max(fechacancelacion) AS ultimo
  FROM instalment_payments GROUP BY ALL
),
s AS (
  SELECT s.producto, strftime(s.fecini, '%Y-%m') AS Mes,
         datediff('day', s.fecini, pay.ultimo) AS d
  FROM loan_schedule s JOIN pay ON pay.codigosolicitud = s.codigosolicitud AND pay.n = s.n
  WHERE s.estado = 1
)
SELECT producto, Mes, count(*) AS Cuotas, count(*) FILTER (WHERE d < 0) AS Anticipadas,
       count(*) FILTER (WHERE d BETWEEN 0 AND 8) AS ATiempo, count(*) FILTER (WHERE d > 8) AS Tardias,
       avg(d) AS DemoraMedia
FROM s GROUP BY ALL
"""

LOAN_DUE_MONTHS_SQL = """
SELECT s.codigosolicitud, m.Meses, count(DISTINCT s.n) AS Cuotas
FROM loan_schedule s
LEFT JOIN (SELECT codigosolicitud, string_agg(mes, ', ' ORDER BY mes) AS Meses
           FROM (SELECT DISTINCT codigosolicitud, strftime(fecini, '%Y-%m') AS mes
                 FROM loan_schedule WHERE fecini IS NOT NULL)
           GROUP BY codigosolicitud) m ON m.codigosolicitud IS NOT DISTINCT FROM s.codigosolicitud
GROUP BY s.codigosolicitud, m.Meses
"""

AMORTISATION_MATRIX_SQL = """
SELECT codigosolicitud, COLUMNS('^[0-9]{4}-[0-9]{2}$') FROM (
  PIVOT (
    SELECT origen, codigosocio, codigosolicitud, nrocuotasatrasadas, saldo_sbs,
           totalcapitalvencido_sbs, amortizacion,
           CASE WHEN strftime(fecini, '%Y-%m') IN (
                  SELECT DISTINCT strftime(fecini, '%Y-%m') FROM loan_schedule
                  WHERE fecini BETWEEN (SELECT max(dw_fechacarga) FROM accounts)
                                   AND last_day((SELECT max(dw_fechacarga) FROM accounts) + 479))
                THEN strftime(fecini, '%Y-%m') ELSE 'fuera' END AS mes
    FROM loan_schedule)
  ON mes USING sum(amortizacion)
  GROUP BY origen, codigosocio, codigosolicitud, nrocuotasatrasadas, saldo_sbs, totalcapitalvencido_sbs
)
"""

LOAN_VINTAGE_ARREARS_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
l AS (SELECT codigosolicitud, strftime(min(fechadesembolso), '%Y-%m') AS Cosecha,
             min(fechadesembolso) AS f FROM loans WHERE dw_fechacarga = (SELECT as_of FROM p) GROUP BY 1),
e AS (SELECT DISTINCT last_day(CAST(d AS DATE)) AS FinMes
      FROM (SELECT unnest(generate_series((SELECT min(f) FROM l)::TIMESTAMP,
                                          (SELECT as_of FROM p)::TIMESTAMP, INTERVAL 1 DAY)) AS d)
      WHERE last_day(CAST(d AS DATE)) <= (SELECT as_of FROM p)),
pay AS (SELECT lpad(CAST(periodosolicitud AS VARCHAR), 4, '0') || '-'
               || lpad(CAST(numerosolicitud AS VARCHAR), 7, '0') AS codigosolicitud,
               numerocuota AS n, max(fechacancelacion) AS ultimo FROM instalment_payments GROUP BY ALL),
s AS (SELECT s.codigosolicitud, s.fecini,
             CASE WHEN s.estado = 1 THEN coalesce(pay.ultimo, s.fecini) END AS pagada
      FROM loan_schedule s LEFT JOIN pay ON pay.codigosolicitud = s.codigosolicitud AND pay.n = s.n),
x AS (SELECT l.Cosecha, e.FinMes, l.codigosolicitud,
             bool_or(s.fecini + 30 < e.FinMes AND (s.pagada IS NULL OR s.pagada > e.FinMes)) AS mora
      FROM l JOIN e ON strftime(e.FinMes, '%Y-%m') >= l.Cosecha
      LEFT JOIN s ON s.codigosolicitud = l.codigosolicitud GROUP BY ALL)
SELECT Cosecha, FinMes, count(*) AS Prestamos, count(*) FILTER (WHERE mora) AS EnMora,
       count(*) FILTER (WHERE mora) / count(*) AS Tasa
FROM x GROUP BY ALL
"""

POST_INSTALMENT_PAYMENTS_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
pay AS (SELECT lpad(CAST(periodosolicitud AS VARCHAR), 4, '0') || '-'
               || lpad(CAST(numerosolicitud AS VARCHAR), 7, '0') AS codigosolicitud,
               numerocuota AS n, sum(importepagado) AS pagado
        FROM (SELECT DISTINCT * FROM instalment_payments) GROUP BY ALL),
s AS (SELECT s.*, CASE WHEN s.estado IN (0, 2) AND pay.pagado >= s.amortizacion THEN 1
                       WHEN s.estado = 0 AND pay.pagado > 0 THEN 2 ELSE s.estado END AS nuevo
      FROM loan_schedule s LEFT JOIN pay ON pay.codigosolicitud = s.codigosolicitud AND pay.n = s.n),
c AS (SELECT codigosolicitud, sum(amortizacion) AS total,
             sum(amortizacion) FILTER (WHERE fecini <= (SELECT as_of FROM p)) AS vencido,
             count(*) FILTER (WHERE fecini <= (SELECT as_of FROM p)) AS cuotas
      FROM s WHERE nuevo = 1 AND estado <> 1 GROUP BY 1)
SELECT s.codigosolicitud, s.n, s.nuevo AS estado, s.fecini, s.amortizacion, s.origen, s.codigosocio,
       CAST(s.nrocuotasatrasadas - coalesce(c.cuotas, 0) AS INTEGER) AS nrocuotasatrasadas,
       s.saldo_sbs - coalesce(c.total, 0) AS saldo_sbs,
       s.totalcapitalvencido_sbs - coalesce(c.vencido, 0) AS totalcapitalvencido_sbs,
       s.gerencia, s.jefatura, s.funcionario, s.nombresocio, s.producto, s.compracartera
FROM s LEFT JOIN c ON c.codigosolicitud = s.codigosolicitud
"""
