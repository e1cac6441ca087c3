"""Risk outflows: money leaving individuals' accounts.

The daily risk report lists teller withdrawals in cash or cheque from
individuals' deposit accounts together with liquidated bank transfers of
natural persons, as one deduplicated list.  Companion reports give the
first outflow branch of each individual on a day and daily totals per
branch and currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooplens.functions.expressions import (
    clean_code,
    code_key,
    currency_letter_from_code,
    first_letter,
    payment_method_label,
    time_of_day_rounded,
)
from cooplens.functions.rules import NATURAL_PERSON, OUTFLOW_PRODUCTS, OUTFLOW_RATE_TYPE
from cooplens.operators.relational import as_date, first_per_group, snapshot
from cooplens.plans.fresh_money import ACCOUNT_GRAIN, PERSON_GRAIN, entered_between

OUTFLOW_COLUMNS = ("CODIGOSOCIO", "NUMEROCUENTA", "NOMBRECOMPLETO", "PRODUCTO", "FORMAPAGO",
                   "MONEDA", "IMPORTE", "FECHA", "HORA", "AGENCIA", "USUARIO", "OBSERVACION")


def _outflow_moves(movements: DataFrame) -> DataFrame:
    return movements.where((F.col("estado") == 1) & (F.col("tipomovimiento") % 2 == 0))


def _individual_accounts(accounts: DataFrame, persons: DataFrame, snap: dt.date,
                         products: tuple[str, ...] | None) -> DataFrame:
    """Accounts of the snapshot owned by natural persons (optionally of some products)."""
    accts = snapshot(accounts.select("numerocuenta", "codigopersona", "monedadescri",
                                     "productocodigo", "dw_fechacarga"), snap, ACCOUNT_GRAIN)
    if products is not None:
        accts = accts.where(code_key("productocodigo").isin(list(products)))
    people = snapshot(persons.select("codigopersona", "cip", "nombrecompleto", "tipopersona",
                                     "dw_fechacarga"), snap, PERSON_GRAIN)
    people = people.where(F.col("tipopersona") == NATURAL_PERSON)
    return (accts.drop("dw_fechacarga")
            .join(people.drop("dw_fechacarga", "tipopersona"), "codigopersona", "inner"))


def teller_outflows(movements: DataFrame, accounts: DataFrame, persons: DataFrame,
                    snap: dt.date | str) -> DataFrame:
    """Active cash or cheque withdrawals from individuals' deposit accounts."""
    snap = as_date(snap)
    moves = _outflow_moves(movements).where(F.col("formapago").isin(1, 2))
    return moves.join(_individual_accounts(accounts, persons, snap, OUTFLOW_PRODUCTS),
                      "numerocuenta", "inner")


def liquidated_transfers(transfers: DataFrame) -> DataFrame:
    """Settled bank transfers of natural persons (status and type ignore case
    and surrounding spaces)."""
    return transfers.where((clean_code("descestado") == "LIQUIDADO")
                           & (clean_code("personeria") == "NATURAL"))


def risk_outflows(movements: DataFrame, accounts: DataFrame, persons: DataFrame,
                  transfers: DataFrame, snap: dt.date | str) -> DataFrame:
    """Daily risk report: teller outflows plus liquidated transfers, deduplicated."""
    teller = teller_outflows(movements, accounts, persons, snap).select(
        F.col("cip").alias("CODIGOSOCIO"),
        F.col("numerocuenta").alias("NUMEROCUENTA"),
        F.col("nombrecompleto").alias("NOMBRECOMPLETO"),
        clean_code("productocodigo").alias("PRODUCTO"),
        payment_method_label("formapago").alias("FORMAPAGO"),
        first_letter("monedadescri").alias("MONEDA"),
        F.col("importe1").alias("IMPORTE"),
        F.to_date("fechausuario").alias("FECHA"),
        time_of_day_rounded("fechausuario").alias("HORA"),
        F.col("codigoagencia").cast("string").alias("AGENCIA"),
        F.col("codigousuario").alias("USUARIO"),
        F.col("observacion").alias("OBSERVACION"),
    )
    bank = liquidated_transfers(transfers).select(
        F.col("codigosocio").alias("CODIGOSOCIO"),
        F.col("numerocuenta").alias("NUMEROCUENTA"),
        F.col("nombres").alias("NOMBRECOMPLETO"),
        F.lit("").alias("PRODUCTO"),
        F.lit("Transf. Bancaria").alias("FORMAPAGO"),
        currency_letter_from_code("moneda").alias("MONEDA"),
        F.col("importesolicitud").alias("IMPORTE"),
        F.col("fechasolicitudtruncada").alias("FECHA"),
        time_of_day_rounded("horaliquida").alias("HORA"),
        F.col("agencia2").alias("AGENCIA"),
        F.lit("").alias("USUARIO"),
        F.lit("").alias("OBSERVACION"),
    )
    return teller.unionByName(bank).distinct()


def first_outflow_branch(movements: DataFrame, accounts: DataFrame, persons: DataFrame,
                         day: dt.date | str, snap: dt.date | str) -> DataFrame:
    """Each individual's first outflow of ``day`` and its branch.

    The earliest entry time wins, then the smallest till number and branch.
    The pick is an aggregate (``min`` of a struct) with a map-side partial
    step, so an individual with very many outflows is reduced before the
    shuffle.
    """
    day = as_date(day)
    moves = _outflow_moves(movements).where(entered_between(day, day))
    rows = moves.join(_individual_accounts(accounts, persons, as_date(snap), None),
                      "numerocuenta", "inner")
    first = first_per_group(rows, ["codigopersona"],
                            ["fechausuario", "numerocaja", "codigoagencia"],
                            ["fechausuario", "numerocaja", "codigoagencia", "cip"])
    return first.select(
        F.col("codigopersona").alias("CODIGOPERSONA"),
        F.col("cip").alias("CIP"),
        F.col("codigoagencia").alias("AGENCIA"),
        F.col("fechausuario").alias("HORA"),
        F.col("numerocaja").alias("NUMEROCAJA"),
    )


def outflow_totals_by_branch(movements: DataFrame, accounts: DataFrame, persons: DataFrame,
                             snap: dt.date | str) -> DataFrame:
    """Daily teller outflow totals of individuals per branch and currency.

    Re-delivered movements (same till number) count once: the rows are
    reduced to distinct projected values, which are equal for copies.
    """
    moves = (_outflow_moves(movements).where(F.col("formapago").isin(1, 2))
             .select("numerocaja", "numerocuenta", "importe1", "fechausuario", "codigoagencia")
             .distinct())
    rows = moves.join(_individual_accounts(accounts, persons, as_date(snap), OUTFLOW_PRODUCTS),
                      "numerocuenta", "inner")
    return (rows.groupBy(F.to_date("fechausuario").alias("Fecha"),
                         F.col("codigoagencia").alias("Agencia"),
                         first_letter("monedadescri").alias("Moneda"))
            .agg(F.sum("importe1").alias("Importe"),
                 F.count(F.lit(1)).alias("Movimientos"),
                 F.count_distinct("codigopersona").alias("Personas")))



def daily_rate(rates: DataFrame, rate_type: int = OUTFLOW_RATE_TYPE) -> DataFrame:
    """One average rate per date for one rate type.

    Repeated identical rows count once.  Two different averages for the
    same date and type make the rate ambiguous, and reading the rate table
    then fails, as the report's scalar lookup would.
    """
    per_day = (rates.where(F.col("codigotipocambio") == rate_type)
               .groupBy("fecha")
               .agg(F.min("promedio").alias("_lo"), F.max("promedio").alias("_hi")))
    rate = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.raise_error(F.concat(F.lit("several exchange rates on "), F.col("fecha").cast("string"))))
    return per_day.select(F.col("fecha").alias("_fecha"),
                          rate.cast("decimal(15,3)").alias("TIPOCAMBIO"))


def outflows_in_soles(outflows: DataFrame, rates: DataFrame,
                      rate_type: int = OUTFLOW_RATE_TYPE) -> DataFrame:
    """Risk outflows with their amount in soles.

    Soles rows keep their amount; dollar rows are multiplied by the
    average rate of ``rate_type`` on the outflow's own date and rounded
    half up to cents.  A dollar row whose date has no rate keeps a NULL
    amount in soles rather than being dropped.

    The rate side has one row per calendar date after its aggregation
    (a few hundred rows a year, whatever the size of the outflows), so
    broadcasting it is safe and the outflows are never shuffled for it.
    """
    per_day = F.broadcast(daily_rate(rates, rate_type))
    joined = outflows.join(per_day, outflows["FECHA"] == per_day["_fecha"], "left")
    soles = F.col("MONEDA") == "S"
    converted = F.round(F.col("IMPORTE") * F.col("TIPOCAMBIO"), 2)
    return joined.select(
        *OUTFLOW_COLUMNS,
        F.when(soles, F.lit(None).cast("decimal(15,3)")).otherwise(F.col("TIPOCAMBIO"))
         .alias("TIPOCAMBIO"),
        F.when(soles, F.col("IMPORTE")).otherwise(converted).cast("decimal(18,2)")
         .alias("IMPORTESOLES"),
    )


_TELLER_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS snap FROM accounts),
a AS (SELECT DISTINCT * FROM accounts WHERE dw_fechacarga = (SELECT snap FROM p)),
pe AS (SELECT DISTINCT * FROM persons WHERE dw_fechacarga = (SELECT snap FROM p)),
teller AS (
  SELECT m.*, a.codigopersona, a.monedadescri, a.productocodigo, pe.cip, pe.nombrecompleto
  FROM movements m
  JOIN a ON a.numerocuenta = m.numerocuenta
  JOIN pe ON pe.codigopersona = a.codigopersona
  WHERE m.estado = 1 AND m.tipomovimiento % 2 = 0 AND m.formapago IN (1, 2)
    AND upper(rtrim(a.productocodigo)) IN ('AHV', 'CDE', 'AHC', 'AHP', 'AHF', 'CDJ', 'CDP')
    AND pe.tipopersona = 1
)
"""

RISK_OUTFLOWS_SQL = _TELLER_SQL + """
SELECT cip AS CODIGOSOCIO, numerocuenta AS NUMEROCUENTA, nombrecompleto AS NOMBRECOMPLETO,
       upper(trim(productocodigo)) AS PRODUCTO,
       CASE formapago WHEN 1 THEN 'Efectivo' WHEN 2 THEN 'Cheque' END AS FORMAPAGO,
       left(upper(monedadescri), 1) AS MONEDA, importe1 AS IMPORTE,
       CAST(fechausuario AS DATE) AS FECHA,
       strftime(fechausuario + INTERVAL 500 MILLISECOND, '%H:%M:%S') AS HORA,
       CAST(codigoagencia AS VARCHAR) AS AGENCIA, codigousuario AS USUARIO,
       observacion AS OBSERVACION
FROM teller
UNION
SELECT codigosocio, numerocuenta, nombres, '', 'Transf. Bancaria',
       CASE WHEN moneda = 1 THEN 'S' ELSE 'D' END, importesolicitud, fechasolicitudtruncada,
       strftime(horaliquida + INTERVAL 500 MILLISECOND, '%H:%M:%S'), agencia2, '', ''
FROM transfers
WHERE upper(trim(descestado)) = 'LIQUIDADO' AND upper(trim(personeria)) = 'NATURAL'
"""

OUTFLOW_TOTALS_BY_BRANCH_SQL = _TELLER_SQL + """
SELECT CAST(fechausuario AS DATE) AS Fecha, codigoagencia AS Agencia,
       left(upper(monedadescri), 1) AS Moneda, sum(importe1) AS Importe,
       count(*) AS Movimientos, count(DISTINCT codigopersona) AS Personas
FROM (SELECT DISTINCT numerocaja, numerocuenta, importe1, fechausuario, codigoagencia,
                      codigopersona, monedadescri FROM teller)
GROUP BY ALL
"""

FIRST_OUTFLOW_BRANCH_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS snap FROM accounts),
a AS (SELECT DISTINCT * FROM accounts WHERE dw_fechacarga = (SELECT snap FROM p)),
pe AS (SELECT DISTINCT * FROM persons WHERE dw_fechacarga = (SELECT snap FROM p)),
o AS (
  SELECT a.codigopersona, pe.cip, m.codigoagencia, m.fechausuario, m.numerocaja,
         row_number() OVER (PARTITION BY a.codigopersona
                            ORDER BY m.fechausuario, m.numerocaja, m.codigoagencia) AS rn
  FROM movements m
  JOIN a ON a.numerocuenta = m.numerocuenta
  JOIN pe ON pe.codigopersona = a.codigopersona
  WHERE CAST(m.fechausuario AS DATE) = (SELECT snap FROM p)
    AND m.estado = 1 AND m.tipomovimiento % 2 = 0 AND pe.tipopersona = 1
)
SELECT codigopersona AS CODIGOPERSONA, cip AS CIP, codigoagencia AS AGENCIA,
       fechausuario AS HORA, numerocaja AS NUMEROCAJA
FROM o WHERE rn = 1
"""
