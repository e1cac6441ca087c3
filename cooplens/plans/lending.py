"""Lending KPIs of the management dashboard.

Daily disbursements per currency feed month-to-date indicators (average
ticket and amount-weighted extra rate, both restarting each calendar
month) and the share of each day's lending that went to new members.
The dashboard publishes them as one long table of daily metrics.

Daily rows are few (days x currencies), so the month-to-date windows run
on an already aggregated input; all heavy work is the one partial
aggregation over the loan snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooplens.functions.expressions import month_key
from cooplens.functions.rules import LENDING_SINCE, NEW_MEMBER_MONTHS
from cooplens.operators.relational import as_date, snapshot

LOAN_GRAIN = ("codigosolicitud",)
MEMBER_GRAIN = ("codigopersona",)


LOAN_COLUMNS = ("codigosolicitud", "dw_codigosocio", "dw_producto", "dw_monedadescri",
                "montodesembolso", "fechadesembolso", "tasaadicional")


def loan_snapshot(loans: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Loans of one snapshot, identical rows once.

    Rows agreeing on (loan code, load date) are copies, so distinct
    projected rows are distinct loans; the hash-based distinct is cheaper
    than a keyed one here because every consumer aggregates or re-joins on
    another key anyway.
    """
    return snapshot(loans.select(*LOAN_COLUMNS, "dw_fechacarga"), as_of).drop("dw_fechacarga")


def _disbursed_between(loans: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    return loans.where(F.col("fechadesembolso").between(F.lit(since), F.lit(as_of)))


def daily_disbursements(loans: DataFrame, as_of: dt.date | str,
                        since: dt.date | str = LENDING_SINCE) -> DataFrame:
    """Amount, count and rate-weighted amount per disbursement day and currency."""
    as_of, since = as_date(as_of), as_date(since)
    rows = _disbursed_between(loan_snapshot(loans, as_of), since, as_of)
    return (rows.groupBy(F.col("fechadesembolso").alias("Fecha"),
                         F.col("dw_monedadescri").alias("MONEDA"))
            .agg(F.sum("montodesembolso").alias("Monto"),
                 F.count(F.lit(1)).alias("Cantidad"),
                 F.sum(F.col("montodesembolso") * F.col("tasaadicional")).alias("MontoPorTasa")))


def _month_to_date() -> Window:
    return (Window.partitionBy("MONEDA", F.trunc("Fecha", "month"))
            .orderBy("Fecha")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))


def ratio6(num: F.Column, den: F.Column) -> F.Column:
    """``num / den`` rounded half up to 6 decimals; NULL when ``den`` is 0."""
    return F.round(F.try_divide(num.cast("decimal(38,10)"), den.cast("decimal(38,10)")), 6) \
        .cast("decimal(38,6)")


def month_to_date_metrics(daily: DataFrame) -> DataFrame:
    """Both running indicators over one shared month-to-date window."""
    w = _month_to_date()
    return daily.select(
        "Fecha", "MONEDA",
        ratio6(F.sum("Monto").over(w), F.sum("Cantidad").over(w)).alias("ticket_ponderado"),
        ratio6(F.sum("MontoPorTasa").over(w), F.sum("Monto").over(w)).alias("monto_por_tasa"),
    )


def mtd_average_ticket(daily: DataFrame) -> DataFrame:
    """Running amount over running count per currency, restarting each month."""
    return month_to_date_metrics(daily).select("Fecha", "MONEDA", "ticket_ponderado")


def mtd_weighted_rate(daily: DataFrame) -> DataFrame:
    """Running rate-weighted amount over running amount, restarting each month;
    a NULL rate still adds its amount to the denominator."""
    return month_to_date_metrics(daily).select("Fecha", "MONEDA", "monto_por_tasa")


def flag_new_member_loans(loans: DataFrame, members: DataFrame, as_of: dt.date | str,
                          months: int = NEW_MEMBER_MONTHS) -> DataFrame:
    """Flag loans disbursed within ``months`` of the borrower joining.

    A member with several join dates counts from the earliest one.  The
    member side is reduced to one row per member code before the join.
    """
    return _with_new_member_flags(loans, members, as_of, months).select(
        "codigosolicitud", "dw_codigosocio",
        F.col("dw_monedadescri").alias("MONEDA"),
        "montodesembolso", "fechadesembolso", "NuevoSocio", "DiasRestantes")


def _with_new_member_flags(loans: DataFrame, members: DataFrame, as_of: dt.date | str,
                           months: int = NEW_MEMBER_MONTHS) -> DataFrame:
    """Every snapshot loan column plus ``NuevoSocio`` and ``DiasRestantes``."""
    as_of = as_date(as_of)
    joined = (members.where(F.col("dw_fechacarga") == F.lit(as_of))
              .groupBy("codigosocio").agg(F.min("fechaingresocoop").alias("_ingreso")))
    limit = F.add_months(F.col("_ingreso"), months)
    loans_ = loan_snapshot(loans, as_of)
    rows = loans_.join(joined, loans_["dw_codigosocio"] == joined["codigosocio"], "left")
    matched = F.col("codigosocio").isNotNull()
    return rows.select(
        *LOAN_COLUMNS,
        F.when(matched & (F.col("fechadesembolso") <= limit), F.lit("Si"))
         .otherwise(F.lit("No")).alias("NuevoSocio"),
        F.when(matched, F.datediff(limit, F.col("fechadesembolso"))).alias("DiasRestantes"),
    )


def new_member_share(flagged: DataFrame, as_of: dt.date | str,
                     since: dt.date | str = LENDING_SINCE) -> DataFrame:
    """Share of each day's disbursed amount that went to new members.

    One conditional aggregate gives both the new-member and the total
    amount; only days and currencies with a new-member loan are kept.
    """
    rows = flagged.where(F.col("fechadesembolso").between(F.lit(as_date(since)),
                                                         F.lit(as_date(as_of))))
    is_new = F.col("NuevoSocio") == "Si"
    agg = (rows.groupBy(F.col("fechadesembolso").alias("Fecha"), "MONEDA")
           .agg(F.sum(F.when(is_new, F.col("montodesembolso"))).alias("_nuevo"),
                F.sum("montodesembolso").alias("_total"),
                F.count_if(is_new).alias("_n")))
    share = (F.when(F.col("MONEDA").isNull(), F.lit(None))
             .when(F.col("_total") == 0, F.lit(0))
             .otherwise(ratio6(F.col("_nuevo"), F.col("_total"))))
    return agg.where(F.col("_n") > 0).select(
        "Fecha", "MONEDA", share.cast("decimal(38,6)").alias("desembolsosNuevosSocios"))


def management_kpis(loans: DataFrame, members: DataFrame, as_of: dt.date | str,
                    since: dt.date | str = LENDING_SINCE) -> DataFrame:
    """The dashboard's long table ``(Fecha, MONEDA, nombre, valor, FechaActualizacion)``.

    One scan of the loan snapshot and one aggregation per day and
    currency feed all four metrics: the new-member amount is a
    conditional sum next to the totals, and both month-to-date ratios
    share one window over the (small) daily table.
    """
    as_of, since = as_date(as_of), as_date(since)
    flagged = _disbursed_between(_with_new_member_flags(loans, members, as_of), since, as_of)
    is_new = F.col("NuevoSocio") == "Si"
    daily = (flagged.groupBy(F.col("fechadesembolso").alias("Fecha"),
                             F.col("dw_monedadescri").alias("MONEDA"))
             .agg(F.sum("montodesembolso").alias("Monto"),
                  F.count(F.lit(1)).alias("Cantidad"),
                  F.sum(F.col("montodesembolso") * F.col("tasaadicional")).alias("MontoPorTasa"),
                  F.sum(F.when(is_new, F.col("montodesembolso"))).alias("_nuevo"),
                  F.count_if(is_new).alias("_n")))
    w = _month_to_date()
    share = (F.when(F.col("_n") == 0, F.lit(None))
             .when(F.col("MONEDA").isNull(), F.lit(None))
             .when(F.col("Monto") == 0, F.lit(0))
             .otherwise(ratio6(F.col("_nuevo"), F.col("Monto"))).cast("decimal(38,6)"))
    wide = daily.select(
        "Fecha", "MONEDA",
        ratio6(F.sum("Monto").over(w), F.sum("Cantidad").over(w)).alias("ticket_ponderado"),
        ratio6(F.sum("MontoPorTasa").over(w), F.sum("Monto").over(w)).alias("monto_por_tasa"),
        F.lit(0).cast("decimal(38,6)").alias("p"),
        share.alias("desembolsosNuevosSocios"),
        (F.col("_n") > 0).alias("_has_new"))
    long = wide.unpivot(["Fecha", "MONEDA", "_has_new"],
                        ["ticket_ponderado", "monto_por_tasa", "p", "desembolsosNuevosSocios"],
                        "nombre", "valor")
    long = long.where((F.col("nombre") != "desembolsosNuevosSocios") | F.col("_has_new"))
    return (long.select("Fecha", "MONEDA", "nombre", "valor",
                        F.lit(as_of).alias("FechaActualizacion"))
            .distinct())


def disbursements_by_product(loans: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Monthly disbursed amount, count and borrowers per product and currency."""
    rows = loan_snapshot(loans, as_of)
    return (rows.groupBy(month_key("fechadesembolso").alias("Mes"),
                         F.col("dw_producto").alias("Producto"),
                         F.col("dw_monedadescri").alias("MONEDA"))
            .agg(F.sum("montodesembolso").alias("Monto"),
                 F.count(F.lit(1)).alias("Cantidad"),
                 F.count_distinct("dw_codigosocio").alias("Socios")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the latest snapshot and the default start date.
# Ratios are computed exactly in integer cents and rounded half up.
# ---------------------------------------------------------------------------

_LOANS_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
l AS (SELECT DISTINCT * FROM loans WHERE dw_fechacarga = (SELECT as_of FROM p)),
daily AS (
  SELECT fechadesembolso AS Fecha, dw_monedadescri AS MONEDA, sum(montodesembolso) AS Monto,
         count(*) AS Cantidad, sum(montodesembolso * tasaadicional) AS MontoPorTasa
  FROM l WHERE fechadesembolso BETWEEN DATE '2022-01-01' AND (SELECT as_of FROM p)
  GROUP BY ALL
),
mtd AS (
  SELECT Fecha, MONEDA,
         sum(Monto) OVER w AS rm, sum(Cantidad) OVER w AS rc, sum(MontoPorTasa) OVER w AS rt
  FROM daily
  WINDOW w AS (PARTITION BY MONEDA, date_trunc('month', Fecha) ORDER BY Fecha
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
metrics AS (
  SELECT Fecha, MONEDA,
         CAST(round(CAST(rm AS DECIMAL(38,10)) / rc, 6) AS DECIMAL(38,6)) AS ticket_ponderado,
         CASE WHEN rm = 0 THEN NULL
              ELSE CAST(round(CAST(rt AS DECIMAL(38,10)) / CAST(rm AS DECIMAL(38,10)), 6)
                        AS DECIMAL(38,6)) END AS monto_por_tasa
  FROM mtd
),
m AS (SELECT DISTINCT codigopersona, codigosocio, fechaingresocoop FROM members
      WHERE dw_fechacarga = (SELECT as_of FROM p)),
mj AS (SELECT codigosocio, min(fechaingresocoop) AS ingreso FROM m GROUP BY codigosocio),
flags AS (
  SELECT l.codigosolicitud, l.dw_codigosocio, l.dw_monedadescri AS MONEDA, l.montodesembolso,
         l.fechadesembolso,
         CASE WHEN mj.codigosocio IS NOT NULL
                   AND l.fechadesembolso <= CAST(mj.ingreso + INTERVAL 6 MONTH AS DATE)
              THEN 'Si' ELSE 'No' END AS NuevoSocio,
         CASE WHEN mj.codigosocio IS NOT NULL
              THEN CAST(datediff('day', l.fechadesembolso, CAST(mj.ingreso + INTERVAL 6 MONTH AS DATE))
                        AS INTEGER) END AS DiasRestantes
  FROM l LEFT JOIN mj ON mj.codigosocio = l.dw_codigosocio
),
share AS (
  SELECT fechadesembolso AS Fecha, MONEDA,
         CAST(CASE WHEN MONEDA IS NULL THEN NULL
                   WHEN sum(montodesembolso) = 0 THEN 0
                   ELSE round(CAST(sum(CASE WHEN NuevoSocio = 'Si' THEN montodesembolso END)
                                   AS DECIMAL(38,10)) / CAST(sum(montodesembolso) AS DECIMAL(38,10)), 6)
              END AS DECIMAL(38,6)) AS desembolsosNuevosSocios
  FROM flags
  WHERE fechadesembolso BETWEEN DATE '2022-01-01' AND (SELECT as_of FROM p)
  GROUP BY fechadesembolso, MONEDA
  HAVING count(CASE WHEN NuevoSocio = 'Si' THEN 1 END) > 0
)
"""

DAILY_DISBURSEMENTS_SQL = _LOANS_SQL + "SELECT * FROM daily"
MTD_AVERAGE_TICKET_SQL = _LOANS_SQL + "SELECT Fecha, MONEDA, ticket_ponderado FROM metrics"
MTD_WEIGHTED_RATE_SQL = _LOANS_SQL + "SELECT Fecha, MONEDA, monto_por_tasa FROM metrics"
NEW_MEMBER_LOAN_FLAGS_SQL = _LOANS_SQL + "SELECT * FROM flags"
NEW_MEMBER_SHARE_SQL = _LOANS_SQL + "SELECT * FROM share"
MANAGEMENT_KPIS_SQL = _LOANS_SQL + """
SELECT DISTINCT Fecha, MONEDA, nombre, valor, (SELECT as_of FROM p) AS FechaActualizacion FROM (
  SELECT Fecha, MONEDA, 'ticket_ponderado' AS nombre, ticket_ponderado AS valor FROM metrics
  UNION ALL SELECT Fecha, MONEDA, 'monto_por_tasa', monto_por_tasa FROM metrics
  UNION ALL SELECT Fecha, MONEDA, 'p', CAST(0 AS DECIMAL(38,6)) FROM metrics
  UNION ALL SELECT Fecha, MONEDA, 'desembolsosNuevosSocios', desembolsosNuevosSocios FROM share
)
"""
DISBURSEMENTS_BY_PRODUCT_SQL = _LOANS_SQL + """
SELECT strftime(fechadesembolso, '%Y-%m') AS Mes, dw_producto AS Producto, dw_monedadescri AS MONEDA,
       sum(montodesembolso) AS Monto, count(*) AS Cantidad, count(DISTINCT dw_codigosocio) AS Socios
FROM l GROUP BY ALL
"""
