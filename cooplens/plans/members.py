"""Membership: who joined, who left, and member status over time.

The branch membership report combines two sets from the same snapshot:
members who joined since a start date and are not inhabil or excluded
(``ACTIVO``), and members whose approved or executed resignation falls
since that date (``RETIRADO``).  A leaver who joined after the start
date is in both sets, as published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooplens.functions.expressions import month_key
from cooplens.functions.rules import (
    BACK_OFFICE_BRANCH,
    CODE_TABLE_RESIGNATION_STATE,
    LENDING_SINCE,
    MEMBER_EXCLUDED,
    MEMBER_INHABIL,
    MEMBER_RETIRED,
    RESIGNATION_DONE_STATES,
)
from cooplens.operators.relational import as_date, snapshot

PERSON_GRAIN = ("codigopersona",)
NO_INFO = "Sin informacion"

LIFECYCLE_COLUMNS = (
    "NOMBRE", "CIP", "AGENCIA", "FECHAINGRESO", "FECHARETIRO", "DIASDURACION", "TIPOPERSONA",
    "SEXO", "USUARIO", "EDAD", "ESTADOCIVIL", "TIPODOCUMENTO", "NUMERODOCUMENTO", "ESTADOCIP",
    "FLAGSOCIOACTIVO", "FLAGSOCIOINACTIVO", "FLAGSOCIOINGRESO", "FECHA",
)


def _member_people(persons: DataFrame, members: DataFrame, as_of: dt.date) -> DataFrame:
    """Members and their person record, both from the ``as_of`` snapshot."""
    people = snapshot(persons, as_of, PERSON_GRAIN).drop("dw_fechacarga")
    ds = (snapshot(members.select("codigopersona", "situacion", "agenciadescri", "dw_fechacarga"),
                   as_of, PERSON_GRAIN)
          .select("codigopersona", F.col("situacion").alias("ds_situacion"), "agenciadescri"))
    return ds.join(people, "codigopersona", "inner")


def _lifecycle_sets(persons: DataFrame, members: DataFrame, resignations: DataFrame,
                    as_of: dt.date, since: dt.date) -> DataFrame:
    base = _member_people(persons, members, as_of)
    active = (base.where((F.col("fechaingresocoop") >= F.lit(since).cast("timestamp_ntz"))
                         & ~F.col("ds_situacion").isin(MEMBER_INHABIL, MEMBER_EXCLUDED))
              .withColumn("fecharetiro", F.lit(None).cast("date"))
              .withColumn("ESTADOCIP", F.lit("ACTIVO")))
    done = (resignations.where(F.col("estadorenuncia").isin(list(RESIGNATION_DONE_STATES))
                               & (F.col("fechaaprobacion") >= F.lit(since)))
            .select("codigopersona", F.col("fechaaprobacion").alias("fecharetiro")))
    retired = (base.where((F.col("ds_situacion") == MEMBER_RETIRED)
                          & (F.col("situacion") == MEMBER_RETIRED)
                          & F.col("cip").isNotNull())
               .join(done, "codigopersona", "inner")
               .withColumn("ESTADOCIP", F.lit("RETIRADO")))
    return active.unionByName(retired)


def member_lifecycle(persons: DataFrame, members: DataFrame, resignations: DataFrame,
                     as_of: dt.date | str, since: dt.date | str = LENDING_SINCE,
                     basic: bool = False) -> DataFrame:
    """Members who joined or left since ``since``, with tenure and flags.

    ``basic`` gives the earlier 16-column form, which keeps NULL profile
    values and a numeric age.
    """
    as_of, since = as_date(as_of), as_date(since)
    rows = _lifecycle_sets(persons, members, resignations, as_of, since)
    joined = F.to_date("fechaingresocoop")
    active = F.col("ESTADOCIP") == "ACTIVO"

    def info(c: str) -> F.Column:
        return F.col(c) if basic else F.coalesce(F.col(c).cast("string"), F.lit(NO_INFO))

    cols = [
        F.col("nombrecompleto").alias("NOMBRE"),
        F.col("cip").alias("CIP"),
        F.col("agenciadescri").alias("AGENCIA"),
        joined.alias("FECHAINGRESO"),
        F.col("fecharetiro").alias("FECHARETIRO"),
        F.datediff(F.coalesce(F.col("fecharetiro"), F.lit(as_of)), joined).alias("DIASDURACION"),
        F.col("tipopersonadescri").alias("TIPOPERSONA"),
        info("sexo").alias("SEXO"),
        F.col("codigousuario").alias("USUARIO"),
        info("edad").alias("EDAD"),
        info("estadocivildescri").alias("ESTADOCIVIL"),
        F.col("tipodocumentodescri").alias("TIPODOCUMENTO"),
        F.col("numerodocumentoid").alias("NUMERODOCUMENTO"),
        F.col("ESTADOCIP"),
        F.when(active, 1).otherwise(0).alias("FLAGSOCIOACTIVO"),
        F.when(active, 0).otherwise(1).alias("FLAGSOCIOINACTIVO"),
    ]
    if not basic:
        cols += [
            F.when(active & (joined >= F.lit(since)), 1).otherwise(0).alias("FLAGSOCIOINGRESO"),
            F.coalesce(F.col("fecharetiro"), joined).alias("FECHA"),
        ]
    return rows.select(*cols).distinct()


def resignation_status(persons: DataFrame, members: DataFrame, resignations: DataFrame,
                       codes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Members outside the back office with the described status of each of their
    resignation requests.

    A person appears once per status they have had as a member, exclusions
    aside, and per described request; who lacks either does not appear.
    """
    own = ["cip", "nombrecompleto", "tipopersonadescri", "tipopersona", "sexo", "edad",
           "codigousuario", "estadocivildescri", "numerodocumentoid", "tipodocumentodescri",
           "fechaingresocoop", "codigopersona"]
    people = (snapshot(persons.select(*own, "codigoagencia", "dw_fechacarga"), as_of, PERSON_GRAIN)
              .where(F.col("cip").isNotNull() & (F.col("codigoagencia") != BACK_OFFICE_BRANCH))
              .select(*own))
    states = (members.where(F.col("situacion") != MEMBER_EXCLUDED)
              .select("codigopersona", "situaciondescri", "situacionorigen", "agenciadescri").distinct())
    described = codes.where(F.col("tblcodtab") == CODE_TABLE_RESIGNATION_STATE).select(
        F.col("tblcodarg").alias("estadorenuncia"), "tbldescri")
    requests = (resignations.select("codigopersona", "estadorenuncia").distinct()
                .join(described, "estadorenuncia").select("codigopersona", "tbldescri"))
    rows = people.join(states, "codigopersona").join(requests, "codigopersona")
    return rows.select(
        F.col("cip").alias("CIP"), F.col("nombrecompleto").alias("NOMBRE"),
        F.col("tipopersonadescri").alias("TIPOPERSONADESCRI"), F.col("tipopersona").alias("TIPOPERSONA"),
        F.col("sexo").alias("SEXO"), F.col("edad").alias("EDAD"),
        F.col("codigousuario").alias("CODIGOUSUARIOPER"),
        F.col("estadocivildescri").alias("ESTADOCIVILDESCRI"),
        F.col("numerodocumentoid").alias("NUMERODOCUMENTOID"),
        F.col("tipodocumentodescri").alias("TIPODOCUMENTODESCRI"),
        F.to_date("fechaingresocoop").alias("FECHAINGRESOCOOP"),
        F.col("situaciondescri").alias("ESTADOCIP"), F.col("situacionorigen").alias("SITUACIONORIGEN"),
        F.col("codigopersona").alias("CODIGOPERSONA"), F.col("agenciadescri").alias("AGENCIADESCRI"),
        F.col("tbldescri").alias("ESTADORENUNCIA"),
        F.lit(None).cast("date").alias("FECHAAPROBACIONREN"),
        F.lit(None).cast("string").alias("USUARIORENUNCIA"),
    ).distinct()


def monthly_member_flows(members: DataFrame, resignations: DataFrame, as_of: dt.date | str,
                         since: dt.date | str = LENDING_SINCE) -> DataFrame:
    """Members joining (Altas) and leaving (Bajas) per month and branch.

    Both kinds are stacked as events and counted in one aggregation, so
    no outer join between the two counts is needed.
    """
    as_of, since = as_date(as_of), as_date(since)
    snap = snapshot(members.select("codigopersona", "fechaingresocoop", "situacion",
                                   "agenciadescri", "dw_fechacarga"), as_of, PERSON_GRAIN)
    joins = (snap.where(F.col("fechaingresocoop") >= F.lit(since))
             .select(month_key("fechaingresocoop").alias("Mes"),
                     F.col("agenciadescri").alias("Agencia"), "codigopersona",
                     F.lit(True).alias("_alta")))
    last_exit = (resignations.where(F.col("estadorenuncia").isin(list(RESIGNATION_DONE_STATES)))
                 .groupBy("codigopersona").agg(F.max("fechaaprobacion").alias("_salida")))
    leaves = (snap.where(F.col("situacion") == MEMBER_RETIRED)
              .join(last_exit, "codigopersona", "inner")
              .where(F.col("_salida").between(F.lit(since), F.lit(as_of)))
              .select(month_key("_salida").alias("Mes"), F.col("agenciadescri").alias("Agencia"),
                      "codigopersona", F.lit(False).alias("_alta")))
    events = joins.unionByName(leaves)
    return events.groupBy("Mes", "Agencia").agg(
        F.count_distinct(F.when(F.col("_alta"), F.col("codigopersona"))).alias("Altas"),
        F.count_distinct(F.when(~F.col("_alta"), F.col("codigopersona"))).alias("Bajas"))


def member_status_history(members: DataFrame) -> DataFrame:
    """Validity intervals of each member's status across weekly snapshots.

    Statuses are reduced to one per member and snapshot (the largest),
    then consecutive snapshots with the same status are merged: a change
    flag from ``lag`` and its running sum number the intervals.  The rows
    are shuffled once, by member; the reduction, both windows and the
    interval grouping all reuse that partitioning, and a member has at
    most one row per weekly snapshot.
    """
    status = members.repartition("codigopersona").groupBy("codigopersona", "dw_fechacarga").agg(
        F.max("situacion").alias("Situacion"))
    w = Window.partitionBy("codigopersona").orderBy("dw_fechacarga")
    changed = (F.lag("Situacion").over(w).isNull()
               | (F.lag("Situacion").over(w) != F.col("Situacion"))).cast("int")
    marked = status.withColumn("_chg", changed)
    numbered = marked.withColumn(
        "_grp", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = numbered.groupBy("codigopersona", "_grp", "Situacion").agg(
        F.min("dw_fechacarga").alias("Desde"), F.max("dw_fechacarga").alias("Hasta"),
        F.count(F.lit(1)).alias("Snapshots"))
    latest = F.max("Hasta").over(Window.partitionBy("codigopersona"))
    return spans.select("codigopersona", "Situacion", "Desde", "Hasta", "Snapshots",
                        (F.col("Hasta") == latest).alias("Vigente"))


_LIFECYCLE_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
pe AS (SELECT DISTINCT * FROM persons WHERE dw_fechacarga = (SELECT as_of FROM p)),
ds AS (SELECT DISTINCT * FROM members WHERE dw_fechacarga = (SELECT as_of FROM p)),
sets AS (
  SELECT pe.*, ds.agenciadescri, CAST(NULL AS DATE) AS fecharetiro, 'ACTIVO' AS estado
  FROM ds JOIN pe ON pe.codigopersona = ds.codigopersona
  WHERE pe.fechaingresocoop >= TIMESTAMP '2022-01-01' AND ds.situacion NOT IN (2, 7)
  UNION ALL
  SELECT pe.*, ds.agenciadescri, sr.fechaaprobacion, 'RETIRADO'
  FROM ds JOIN resignations sr ON sr.codigopersona = ds.codigopersona
  JOIN pe ON pe.codigopersona = ds.codigopersona
  WHERE sr.fechaaprobacion >= DATE '2022-01-01' AND sr.estadorenuncia IN (2, 4)
    AND ds.situacion = 3 AND pe.cip IS NOT NULL AND pe.situacion = 3
)
"""

MEMBER_LIFECYCLE_SQL = _LIFECYCLE_SQL + """
SELECT DISTINCT nombrecompleto AS NOMBRE, cip AS CIP, agenciadescri AS AGENCIA,
       CAST(fechaingresocoop AS DATE) AS FECHAINGRESO, fecharetiro AS FECHARETIRO,
       CAST(datediff('day', CAST(fechaingresocoop AS DATE),
                     coalesce(fecharetiro, (SELECT as_of FROM p))) AS INTEGER) AS DIASDURACION,
       tipopersonadescri AS TIPOPERSONA, coalesce(sexo, 'Sin informacion') AS SEXO,
       codigousuario AS USUARIO, coalesce(CAST(edad AS VARCHAR), 'Sin informacion') AS EDAD,
       coalesce(estadocivildescri, 'Sin informacion') AS ESTADOCIVIL,
       tipodocumentodescri AS TIPODOCUMENTO, numerodocumentoid AS NUMERODOCUMENTO,
       estado AS ESTADOCIP,
       CASE WHEN estado = 'ACTIVO' THEN 1 ELSE 0 END AS FLAGSOCIOACTIVO,
       CASE WHEN estado = 'RETIRADO' THEN 1 ELSE 0 END AS FLAGSOCIOINACTIVO,
       CASE WHEN estado = 'ACTIVO' AND CAST(fechaingresocoop AS DATE) >= DATE '2022-01-01'
            THEN 1 ELSE 0 END AS FLAGSOCIOINGRESO,
       coalesce(fecharetiro, CAST(fechaingresocoop AS DATE)) AS FECHA
FROM sets
"""

MEMBER_LIFECYCLE_BASIC_SQL = _LIFECYCLE_SQL + """
SELECT DISTINCT nombrecompleto AS NOMBRE, cip AS CIP, agenciadescri AS AGENCIA,
       CAST(fechaingresocoop AS DATE) AS FECHAINGRESO, fecharetiro AS FECHARETIRO,
       CAST(datediff('day', CAST(fechaingresocoop AS DATE),
                     coalesce(fecharetiro, (SELECT as_of FROM p))) AS INTEGER) AS DIASDURACION,
       tipopersonadescri AS TIPOPERSONA, sexo AS SEXO, codigousuario AS USUARIO, edad AS EDAD,
       estadocivildescri AS ESTADOCIVIL, tipodocumentodescri AS TIPODOCUMENTO,
       numerodocumentoid AS NUMERODOCUMENTO, estado AS ESTADOCIP,
       CASE WHEN estado = 'ACTIVO' THEN 1 ELSE 0 END AS FLAGSOCIOACTIVO,
       CASE WHEN estado = 'RETIRADO' THEN 1 ELSE 0 END AS FLAGSOCIOINACTIVO
FROM sets
"""

RESIGNATION_STATUS_SQL = """
SELECT DISTINCT pe.cip AS CIP, pe.nombrecompleto AS NOMBRE, pe.tipopersonadescri AS TIPOPERSONADESCRI,
       pe.tipopersona AS TIPOPERSONA, pe.sexo AS SEXO, pe.edad AS EDAD,
       pe.codigousuario AS CODIGOUSUARIOPER, pe.estadocivildescri AS ESTADOCIVILDESCRI,
       pe.numerodocumentoid AS NUMERODOCUMENTOID, pe.tipodocumentodescri AS TIPODOCUMENTODESCRI,
       CAST(pe.fechaingresocoop AS DATE) AS FECHAINGRESOCOOP, m.situaciondescri AS ESTADOCIP,
       m.situacionorigen AS SITUACIONORIGEN, pe.codigopersona AS CODIGOPERSONA,
       m.agenciadescri AS AGENCIADESCRI, c.tbldescri AS ESTADORENUNCIA,
       CAST(NULL AS DATE) AS FECHAAPROBACIONREN, CAST(NULL AS VARCHAR) AS USUARIORENUNCIA
FROM persons pe
JOIN members m ON m.codigopersona = pe.codigopersona AND m.situacion <> 7
JOIN resignations r ON r.codigopersona = pe.codigopersona
JOIN codes c ON c.tblcodtab = 35 AND c.tblcodarg = r.estadorenuncia
WHERE pe.dw_fechacarga = (SELECT max(dw_fechacarga) FROM accounts)
  AND pe.cip IS NOT NULL AND pe.codigoagencia <> 12
"""

MONTHLY_MEMBER_FLOWS_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
ds AS (SELECT DISTINCT * FROM members WHERE dw_fechacarga = (SELECT as_of FROM p)),
altas AS (SELECT strftime(fechaingresocoop, '%Y-%m') AS Mes, agenciadescri AS Agencia,
                 count(DISTINCT codigopersona) AS n
          FROM ds WHERE fechaingresocoop >= DATE '2022-01-01' GROUP BY ALL),
salida AS (SELECT codigopersona, max(fechaaprobacion) AS f FROM resignations
           WHERE estadorenuncia IN (2, 4) GROUP BY codigopersona),
bajas AS (SELECT strftime(s.f, '%Y-%m') AS Mes, ds.agenciadescri AS Agencia,
                 count(DISTINCT ds.codigopersona) AS n
          FROM ds JOIN salida s ON s.codigopersona = ds.codigopersona
          WHERE ds.situacion = 3 AND s.f BETWEEN DATE '2022-01-01' AND (SELECT as_of FROM p)
          GROUP BY ALL)
SELECT coalesce(a.Mes, b.Mes) AS Mes, coalesce(a.Agencia, b.Agencia) AS Agencia,
       coalesce(a.n, 0) AS Altas, coalesce(b.n, 0) AS Bajas
FROM altas a FULL JOIN bajas b
  ON a.Mes = b.Mes AND a.Agencia IS NOT DISTINCT FROM b.Agencia
"""

MEMBER_STATUS_HISTORY_SQL = """
WITH s AS (SELECT codigopersona, dw_fechacarga, max(situacion) AS situacion
           FROM members GROUP BY ALL),
m AS (SELECT *, CASE WHEN lag(situacion) OVER w IS NULL OR lag(situacion) OVER w <> situacion
                     THEN 1 ELSE 0 END AS chg
      FROM s WINDOW w AS (PARTITION BY codigopersona ORDER BY dw_fechacarga)),
g AS (SELECT *, sum(chg) OVER (PARTITION BY codigopersona ORDER BY dw_fechacarga
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM m),
i AS (SELECT codigopersona, situacion AS Situacion, min(dw_fechacarga) AS Desde,
             max(dw_fechacarga) AS Hasta, count(*) AS Snapshots
      FROM g GROUP BY codigopersona, grp, situacion)
SELECT codigopersona, Situacion, Desde, Hasta, Snapshots,
       Hasta = max(Hasta) OVER (PARTITION BY codigopersona) AS Vigente
FROM i
"""
