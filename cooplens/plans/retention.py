"""How long fresh money stays: deposits matched with later withdrawals.

A withdrawal takes the oldest deposited money that is still there, and what
goes beyond was in the account before.  So with ``neto`` the running sum of
deposits less withdrawals and ``fondo`` the lowest it has been (0 at most),
``neto - fondo`` is the deposited money left, and a withdrawal that lowers
``fondo`` takes just that much of older money.

On the scale of all money ever deposited, every deposit is an interval, and so
is what each withdrawal takes of it.  Both kinds of interval ends, in one
order, cut the scale into pieces; each piece belongs to the deposit and the
withdrawal that end next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooplens.functions.expressions import clean_code, contains_any_ignore_case
from cooplens.functions.rules import (
    DEFAULT_EXCLUDED_USERS,
    EXCLUDED_BRANCHES,
    FRESH_MONEY_MEMO_PATTERNS,
    FRESH_MONEY_PAYMENT_METHODS,
    SAVINGS_PRODUCT,
)
from cooplens.operators.relational import as_date, snapshot
from cooplens.operators.running import BLOCK_ROWS, in_blocks, inside_block, with_earlier_blocks

KEY = "numerocuenta"


def _money(c: F.Column | str) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(28,2)")


def _savings_movements(movements: DataFrame, accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """Active movements of savings accounts: ``_entra`` and ``_sale``, and whether they are fresh."""
    savings = (snapshot(accounts.select(KEY, "productocodigo", "dw_fechacarga"), as_of, [KEY])
               .where(clean_code("productocodigo") == SAVINGS_PRODUCT).select(KEY))
    fresh = (F.col("formapago").isin(list(FRESH_MONEY_PAYMENT_METHODS))
             & ~F.col("codigoagencia").isin(list(EXCLUDED_BRANCHES))
             & ~F.col("codigousuario").isin(list(DEFAULT_EXCLUDED_USERS))
             & contains_any_ignore_case("observacion", FRESH_MONEY_MEMO_PATTERNS))
    enters = F.col("tipomovimiento") % 2 != 0
    zero = F.lit(0).cast("decimal(18,2)")
    rows = movements.where((F.col("estado") == 1) & (F.col("importe1") > 0)).select(
        KEY, "fechausuario", "numerocaja", F.when(enters, F.col("importe1")).otherwise(zero).alias("_entra"),
        F.when(enters, zero).otherwise(F.col("importe1")).alias("_sale"),
        F.coalesce(enters & fresh, F.lit(False)).alias("Fresco"))
    return rows.dropDuplicates(["numerocaja"]).join(savings, KEY, "left_semi")


def _ends(rows: DataFrame, block_rows: int) -> DataFrame:
    """Where each movement ends on the scale of deposited money (``_hasta``), and what a
    withdrawal takes of older money (``_previo``)."""
    rows = in_blocks(rows, KEY, ["fechausuario", "numerocaja"], block_rows)
    inside = inside_block(KEY)
    rows = rows.withColumns({"_neto": _money(F.sum(F.col("_entra") - F.col("_sale")).over(inside)),
                             "_total": _money(F.sum("_entra").over(inside))})
    rows = rows.withColumns({"_fondo": F.min("_neto").over(inside),
                             "_antes": F.min("_neto").over(inside.rowsBetween(Window.unboundedPreceding, -1))})
    rows = with_earlier_blocks(
        rows, KEY, {"_suma": F.sum(F.col("_entra") - F.col("_sale")), "_depositos": F.sum("_entra")},
        {"_neto0": F.sum("_suma"), "_total0": F.sum("_depositos")})
    start = _money(F.coalesce("_neto0", F.lit(0)))
    rows = with_earlier_blocks(rows, KEY, {"_bajo": F.min(start + F.col("_neto"))}, {"_fondo0": F.min("_bajo")})
    lowest = lambda c: _money(F.least(F.lit(0), "_fondo0", start + F.col(c)))
    return (rows.withColumns({"_fondo1": lowest("_fondo"), "_fondo2": lowest("_antes")})
            .withColumns({"_previo": _money(F.col("_fondo2") - F.col("_fondo1")),
                          "_final": _money(F.coalesce("_total0", F.lit(0)) + F.col("_total"))})
            .select(KEY, "numerocaja", "fechausuario", "Fresco", "_entra", "_sale", "_previo",
                    F.when(F.col("_entra") > 0, F.col("_final"))
                    .otherwise(_money(F.col("_final") - (start + F.col("_neto") - F.col("_fondo1")))).alias("_hasta")))


def fresh_money_retention(movements: DataFrame, accounts: DataFrame, as_of: dt.date | str,
                          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each savings deposit with the withdrawals that take it out again, first in, first out.

    One row per deposit and withdrawal that share money.  What is left of a
    deposit has no ``Retiro``; what a withdrawal takes of older money has no
    ``Deposito``.  ``Dias`` lie between the two.  An account with any share of all
    movements is spread over many tasks.
    """
    ends = _ends(_savings_movements(movements, accounts, as_date(as_of)), block_rows)
    older = ends.where("_previo > 0").select(
        KEY, F.lit(None).cast("bigint").alias("Deposito"), F.col("numerocaja").alias("Retiro"),
        F.col("_previo").cast("decimal(18,2)").alias("Importe"), F.lit(None).cast("int").alias("Dias"),
        F.lit(False).alias("Fresco"))

    # A withdrawal of older money alone ends where the one before it does, and takes no piece.
    taking = ends.where((F.col("_entra") > 0) | (F.col("_sale") > F.col("_previo")))
    one = F.struct("numerocaja", "fechausuario", "Fresco")
    rows = in_blocks(taking.select(KEY, "_hasta", "numerocaja", F.when(F.col("_entra") > 0, one).alias("_deposito"),
                                   F.when(F.col("_sale") > 0, one).alias("_retiro")),
                     KEY, ["_hasta", "numerocaja"], block_rows)
    ahead = inside_block(KEY, backwards=True)
    rows = rows.withColumns({"_desde": F.lag("_hasta").over(Window.partitionBy(KEY, "_bloque").orderBy("_n")),
                             "_d": F.last("_deposito", ignorenulls=True).over(ahead),
                             "_r": F.last("_retiro", ignorenulls=True).over(ahead)})
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_n")))
    rows = with_earlier_blocks(rows, KEY, {"_d1": first("_deposito"), "_r1": first("_retiro")},
                               {"_d2": F.last("_d1", ignorenulls=True), "_r2": F.last("_r1", ignorenulls=True)}, later=True)
    rows = with_earlier_blocks(rows, KEY, {"_fin": F.max("_hasta")}, {"_desde0": F.max("_fin")})
    begin = F.coalesce("_desde", "_desde0", F.lit(0))
    pieces = rows.select(KEY, F.coalesce("_d", "_d2").alias("d"), F.coalesce("_r", "_r2").alias("r"),
                         (F.col("_hasta") - begin).cast("decimal(18,2)").alias("Importe")).where("Importe > 0")
    days = F.datediff(F.to_date("r.fechausuario"), F.to_date("d.fechausuario"))
    return pieces.select(KEY, F.col("d.numerocaja").alias("Deposito"), F.col("r.numerocaja").alias("Retiro"),
                         "Importe", days.alias("Dias"), F.col("d.Fresco").alias("Fresco")).unionByName(older)


FRESH_MONEY_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT numerocuenta FROM accounts
           WHERE dw_fechacarga = (SELECT max(dw_fechacarga) FROM accounts) AND upper(trim(productocodigo)) = 'AHV'),
m AS (SELECT DISTINCT ON (numerocaja) *, tipomovimiento % 2 = 1 AS entra,
             CASE WHEN tipomovimiento % 2 = 1 THEN importe1 ELSE -importe1 END AS x
      FROM movements WHERE estado = 1 AND importe1 > 0 AND numerocuenta IN (SELECT numerocuenta FROM a)),
s AS (SELECT *, sum(x) OVER w AS neto, coalesce(sum(importe1) FILTER (WHERE entra) OVER w, 0) AS total
      FROM m WINDOW w AS (PARTITION BY numerocuenta ORDER BY fechausuario, numerocaja)),
f AS (SELECT *, least(0, min(neto) OVER w) AS fondo FROM s
      WINDOW w AS (PARTITION BY numerocuenta ORDER BY fechausuario, numerocaja)),
g AS (SELECT *, coalesce(lag(fondo) OVER (PARTITION BY numerocuenta ORDER BY fechausuario, numerocaja), 0) - fondo
             AS previo FROM f),
d AS (SELECT *, total - importe1 AS desde, total AS hasta FROM g WHERE entra),
r AS (SELECT *, total - (neto - fondo) - (importe1 - previo) AS desde, total - (neto - fondo) AS hasta
      FROM g WHERE NOT entra),
b AS (SELECT d.numerocaja AS deposito, r.numerocaja AS retiro, r.fechausuario AS salida,
             least(d.hasta, r.hasta) - greatest(d.desde, r.desde) AS importe
      FROM d JOIN r ON d.numerocuenta = r.numerocuenta AND d.desde < r.hasta AND r.desde < d.hasta),
q AS (SELECT numerocaja AS deposito, NULL AS retiro, NULL AS salida,
             importe1 - coalesce((SELECT sum(importe) FROM b WHERE b.deposito = d.numerocaja), 0) AS importe FROM d),
p AS (SELECT * FROM b UNION ALL SELECT * FROM q WHERE importe > 0)
SELECT d.numerocuenta, d.numerocaja AS Deposito, p.retiro AS Retiro, CAST(p.importe AS DECIMAL(18,2)) AS Importe,
       CAST(p.salida AS DATE) - CAST(d.fechausuario AS DATE) AS Dias,
       coalesce(formapago IN (1, 2, 3, 8) AND codigoagencia NOT IN (9, 12) AND codigousuario <> 'BATCHDF'
         AND (contains(upper(observacion), 'DEPOSITO EN CUENTA') OR contains(upper(observacion), 'REMESA KYODAI')
              OR contains(observacion, '22889') OR contains(observacion, '12117')
              OR contains(upper(observacion), 'LIBERACION DE CHEQUE')), false) AS Fresco
FROM p JOIN d ON d.numerocaja = p.deposito
UNION ALL
SELECT numerocuenta, NULL, numerocaja, CAST(previo AS DECIMAL(18,2)), NULL, false FROM r WHERE previo > 0
"""
