"""Restating term-deposit fresh money from the consolidation run.

The consolidation job recomputes the fresh and non-fresh parts of each
term deposit.  Deposits whose consolidated figures differ (a non-zero
``diferencia``) are first written to an audit log with their old and new
values and then updated in the current table.  Both steps read the same
(old) version of the current table; the update is published as a new
version, so a stopped run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooplens.functions.expressions import ntz_literal
from cooplens.operators.relational import keys_repeated, sequential_ids

KEY = ("codcippersona", "numerocuenta", "fechaapertura")
MEASURES = ("df", "dnf", "df_cons", "dnf_cons")
LOG_MONEY = "decimal(38,2)"


def repeated_consolidated_keys(consolidated: DataFrame) -> DataFrame:
    """Side output: keys that occur more than once in the consolidated figures."""
    return keys_repeated(consolidated, list(KEY))


def _restated(consolidated: DataFrame) -> DataFrame:
    """Consolidated rows with a unique key and a non-zero difference.

    Key multiplicity is a count over a window on the key, so the
    consolidated figures are scanned and shuffled once (by key, which a
    following join on the key reuses).
    """
    per_key = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    unique = consolidated.withColumn("_n", per_key).where(F.col("_n") == 1)
    return unique.where(F.col("diferencia") != 0).select(
        *KEY, *[F.col(m).alias(f"{m}_actualizado") for m in MEASURES],
        F.lit(True).alias("_restated"))


def restatement_log(current: DataFrame, consolidated: DataFrame, now: dt.datetime,
                    last_id: int = 0) -> DataFrame:
    """Audit rows for deposits whose consolidated figures differ.

    ``id`` continues the log's identity after ``last_id`` without gaps, in
    key order (numbered by :func:`sequential_ids`, which does not gather
    the rows into one task).
    """
    matches = current.join(_restated(consolidated), list(KEY), "inner")
    rows = matches.select(
        "codcippersona", "numerocuenta", "fechaapertura",
        F.col("montoapertura").cast(LOG_MONEY).alias("montoapertura"),
        *[c for m in MEASURES for c in (F.col(m).cast(LOG_MONEY).alias(m),
                                        F.col(f"{m}_actualizado").cast(LOG_MONEY)
                                        .alias(f"{m}_actualizado"))],
        F.col("fecha_proceso"),
        ntz_literal(now).alias("fecha_actualizacion"),
    )
    numbered = sequential_ids(rows, list(KEY), "id", last_id)
    return numbered.select(
        "id", "codcippersona", "fechaapertura", "montoapertura",
        "df", "df_actualizado", "dnf", "dnf_actualizado", "df_cons", "df_cons_actualizado",
        "dnf_cons", "dnf_cons_actualizado", "fecha_proceso", "fecha_actualizacion")


def apply_restatement(current: DataFrame, consolidated: DataFrame, now: dt.datetime) -> DataFrame:
    """The new version of the current table: matched rows take the consolidated
    figures and ``fecha_proceso = now``; every other row is unchanged."""
    rows = current.join(_restated(consolidated), list(KEY), "left")
    hit = F.col("_restated").isNotNull()
    return rows.select(
        "codcippersona", "numerocuenta", "fechaapertura", "montoapertura",
        *[F.when(hit, F.col(f"{m}_actualizado")).otherwise(F.col(m)).alias(m) for m in MEASURES],
        F.when(hit, ntz_literal(now)).otherwise(F.col("fecha_proceso"))
        .alias("fecha_proceso"),
    )


_RESTATED_SQL = """
WITH rep AS (SELECT codcippersona, numerocuenta, fechaapertura FROM fresh_deposits_consolidated
             GROUP BY ALL HAVING count(*) > 1),
u AS (
  SELECT c.* FROM fresh_deposits_consolidated c
  WHERE c.diferencia <> 0
    AND NOT EXISTS (SELECT 1 FROM rep WHERE rep.codcippersona = c.codcippersona
                    AND rep.numerocuenta = c.numerocuenta AND rep.fechaapertura = c.fechaapertura)
),
run AS (SELECT CAST(max(dw_fechacarga) + 1 AS TIMESTAMP) + INTERVAL 6 HOUR AS now FROM accounts)
"""

RESTATEMENT_LOG_SQL = _RESTATED_SQL + """
SELECT row_number() OVER (ORDER BY f.codcippersona, f.numerocuenta, f.fechaapertura) AS id,
       f.codcippersona, f.fechaapertura, CAST(f.montoapertura AS DECIMAL(38,2)) AS montoapertura,
       CAST(f.df AS DECIMAL(38,2)) AS df, CAST(u.df AS DECIMAL(38,2)) AS df_actualizado,
       CAST(f.dnf AS DECIMAL(38,2)) AS dnf, CAST(u.dnf AS DECIMAL(38,2)) AS dnf_actualizado,
       CAST(f.df_cons AS DECIMAL(38,2)) AS df_cons, CAST(u.df_cons AS DECIMAL(38,2)) AS df_cons_actualizado,
       CAST(f.dnf_cons AS DECIMAL(38,2)) AS dnf_cons, CAST(u.dnf_cons AS DECIMAL(38,2)) AS dnf_cons_actualizado,
       f.fecha_proceso, (SELECT now FROM run) AS fecha_actualizacion
FROM fresh_deposits f
JOIN u ON u.codcippersona = f.codcippersona AND u.numerocuenta = f.numerocuenta
      AND u.fechaapertura = f.fechaapertura
"""

APPLY_RESTATEMENT_SQL = _RESTATED_SQL + """
SELECT f.codcippersona, f.numerocuenta, f.fechaapertura, f.montoapertura,
       CASE WHEN u.codcippersona IS NOT NULL THEN u.df ELSE f.df END AS df,
       CASE WHEN u.codcippersona IS NOT NULL THEN u.dnf ELSE f.dnf END AS dnf,
       CASE WHEN u.codcippersona IS NOT NULL THEN u.df_cons ELSE f.df_cons END AS df_cons,
       CASE WHEN u.codcippersona IS NOT NULL THEN u.dnf_cons ELSE f.dnf_cons END AS dnf_cons,
       CASE WHEN u.codcippersona IS NOT NULL THEN (SELECT now FROM run)
            ELSE f.fecha_proceso END AS fecha_proceso
FROM fresh_deposits f
LEFT JOIN u ON u.codcippersona = f.codcippersona AND u.numerocuenta = f.numerocuenta
           AND u.fechaapertura = f.fechaapertura
"""
