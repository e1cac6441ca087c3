"""Keeping the published lending dashboard up to date, and what each update revises.

A loan that is added late, corrected or missing from one snapshot changes figures
that are already published, also those of later days in its month.  Every
snapshot is reduced to daily sums in the scan that reads it, which takes less
than finding the changed loans: that would shuffle both snapshots by loan.  From
the sums on, all is as small as the dashboard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooplens.functions.rules import LENDING_SINCE, NEW_MEMBER_MONTHS
from cooplens.operators.relational import as_date
from cooplens.plans.lending import LOAN_COLUMNS, ratio6
from cooplens.plans.quality import consecutive_dates

LOAD = "dw_fechacarga"
KEYS = ("Fecha", "MONEDA", "nombre")


def dashboards(loans: DataFrame, members: DataFrame, since: dt.date | str = LENDING_SINCE,
               months: int = NEW_MEMBER_MONTHS) -> DataFrame:
    """The management dashboard as of every load date of ``loans``, long, in one pass."""
    joined = members.groupBy(F.col(LOAD).alias("_carga"), F.col("codigosocio").alias("_socio")).agg(
        F.min("fechaingresocoop").alias("_ingreso"))
    rows = (loans.select(*LOAN_COLUMNS, LOAD).distinct()
            .where(F.col("fechadesembolso").between(F.lit(as_date(since)), F.col(LOAD))))
    is_new = F.coalesce(F.col("fechadesembolso") <= F.add_months("_ingreso", months), F.lit(False))
    daily = (rows.join(joined, (F.col(LOAD) == F.col("_carga")) & (F.col("dw_codigosocio") == F.col("_socio")), "left")
             .groupBy(LOAD, F.col("fechadesembolso").alias("Fecha"), F.col("dw_monedadescri").alias("MONEDA"))
             .agg(F.sum("montodesembolso").alias("_monto"), F.count(F.lit(1)).alias("_cantidad"),
                  F.sum(F.col("montodesembolso") * F.col("tasaadicional")).alias("_tasa"),
                  F.sum(F.when(is_new, F.col("montodesembolso"))).alias("_nuevo")))
    to_date = Window.partitionBy(LOAD, "MONEDA", F.trunc("Fecha", "month")).orderBy("Fecha")
    sums = lambda c: F.sum(c).over(to_date)
    share = (F.when(F.col("_nuevo").isNull() | F.col("MONEDA").isNull(), F.lit(None))
             .when(F.col("_monto") == 0, F.lit(0)).otherwise(ratio6(F.col("_nuevo"), F.col("_monto"))))
    return daily.select(
        LOAD, "Fecha", "MONEDA", ratio6(sums("_monto"), sums("_cantidad")).alias("ticket_ponderado"),
        ratio6(sums("_tasa"), sums("_monto")).alias("monto_por_tasa"), F.lit(0).cast("decimal(38,6)").alias("p"),
        share.cast("decimal(38,6)").alias("desembolsosNuevosSocios")).unpivot(
        [LOAD, "Fecha", "MONEDA"], ["ticket_ponderado", "monto_por_tasa", "p", "desembolsosNuevosSocios"],
        "nombre", "valor")


def dashboard_changes(boards: DataFrame) -> DataFrame:
    """Figures that differ from the dashboard of the load before: ``Antes``, ``Despues``,
    and ``Revision``, whether the day was published before.

    A figure that a dashboard lacks is NULL there.
    """
    # One row per load date.
    dates = F.broadcast(consecutive_dates(boards, LOAD).withColumnRenamed(LOAD, "_carga"))
    dated = boards.join(dates, F.col(LOAD) == F.col("_carga"))
    number = F.lit(None).cast("decimal(38,6)")
    after = dated.select(F.col(LOAD).alias("FechaActualizacion"), F.col("_anterior").alias("_desde"), *KEYS,
                         number.alias("Antes"), F.col("valor").alias("Despues"))
    before = dated.where(F.col("_siguiente").isNotNull()).select(
        F.col("_siguiente").alias("FechaActualizacion"), F.col(LOAD).alias("_desde"), *KEYS,
        F.col("valor").alias("Antes"), number.alias("Despues"))
    pairs = (after.unionByName(before).groupBy("FechaActualizacion", "_desde", *KEYS)
             .agg(F.max("Antes").alias("Antes"), F.max("Despues").alias("Despues")))
    return pairs.where(~F.col("Antes").eqNullSafe(F.col("Despues"))).select(
        "FechaActualizacion", *KEYS, "Antes", "Despues",
        F.coalesce(F.col("Fecha") <= F.col("_desde"), F.lit(False)).alias("Revision"))


def updated_dashboard(published: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The published figures after all ``changes``: changed ones with the date of their last
    change in ``FechaActualizacion``, and all others as they were."""
    last = (changes.groupBy(*KEYS).agg(F.max_by("Despues", "FechaActualizacion").alias("valor"),
                                       F.max("FechaActualizacion").alias("FechaActualizacion")))
    current = last.where(F.col("valor").isNotNull())
    if published is None:
        return current
    other = last.select(F.struct(*KEYS).alias("_clave"))
    return published.join(other, F.struct(*KEYS).eqNullSafe(F.col("_clave")), "left_anti").unionByName(current)


MANAGEMENT_KPI_REVISIONS_SQL = """
WITH d AS (SELECT dw_fechacarga AS c, lag(dw_fechacarga) OVER (ORDER BY dw_fechacarga) AS antes
           FROM (SELECT DISTINCT dw_fechacarga FROM loans)),
l AS (SELECT DISTINCT dw_fechacarga AS c, codigosolicitud, dw_codigosocio, dw_producto, dw_monedadescri AS MONEDA,
             montodesembolso AS x, fechadesembolso AS Fecha, tasaadicional AS t
      FROM loans WHERE fechadesembolso BETWEEN DATE '2022-01-01' AND dw_fechacarga),
m AS (SELECT dw_fechacarga AS c, codigosocio, min(fechaingresocoop) AS ingreso FROM members GROUP BY ALL),
s AS (SELECT l.c, Fecha, MONEDA, sum(x) AS x, count(*) AS n, sum(x * t) AS t,
             sum(x) FILTER (WHERE Fecha <= CAST(ingreso + INTERVAL 6 MONTH AS DATE)) AS nuevo
      FROM l LEFT JOIN m ON m.c = l.c AND m.codigosocio = l.dw_codigosocio GROUP BY ALL),
r AS (SELECT *, sum(x) OVER w AS rx, sum(n) OVER w AS rn, sum(t) OVER w AS rt FROM s
      WINDOW w AS (PARTITION BY c, MONEDA, date_trunc('month', Fecha) ORDER BY Fecha)),
k AS (SELECT c, Fecha, MONEDA, 'ticket_ponderado' AS nombre,
             CAST(round(CAST(rx AS DECIMAL(38,10)) / rn, 6) AS DECIMAL(38,6)) AS valor FROM r
      UNION ALL SELECT c, Fecha, MONEDA, 'monto_por_tasa', CASE WHEN rx <> 0 THEN CAST(round(
             CAST(rt AS DECIMAL(38,10)) / CAST(rx AS DECIMAL(38,10)), 6) AS DECIMAL(38,6)) END FROM r
      UNION ALL SELECT c, Fecha, MONEDA, 'p', 0 FROM r
      UNION ALL SELECT c, Fecha, MONEDA, 'desembolsosNuevosSocios', CASE WHEN x = 0 THEN 0 ELSE CAST(round(
             CAST(nuevo AS DECIMAL(38,10)) / CAST(x AS DECIMAL(38,10)), 6) AS DECIMAL(38,6)) END
      FROM r WHERE nuevo IS NOT NULL AND MONEDA IS NOT NULL),
p AS (SELECT d.c, d.antes, Fecha, MONEDA, nombre, NULL AS a, valor AS b FROM k JOIN d ON d.c = k.c
      UNION ALL SELECT d.c, d.antes, Fecha, MONEDA, nombre, valor, NULL FROM k JOIN d ON d.antes = k.c)
SELECT c AS FechaActualizacion, Fecha, MONEDA, nombre, max(a) AS Antes, max(b) AS Despues
FROM p WHERE Fecha <= antes GROUP BY ALL HAVING max(a) IS DISTINCT FROM max(b)
"""
