"""Fresh money: which deposits bring new money into the cooperative.

A movement is fresh money when it is an active inflow at a teller
(not the virtual branch or back office) and one of three rules holds:

* savings (``AHV``) paid in cash, cheque, bank or credit note whose memo
  names a deposit, a remittance or a released cheque;
* a severance account (service 103) paid by one of those methods;
* a term deposit (service 102) paid in cash.

The weekly report applies all three rules in a single scan of the
movement fact (one OR filter) rather than one scan per rule.  Accounts
are joined with their owners first, and the movements then join the
result once, by account.  Adaptive execution broadcasts that side when its
measured size is small, and splits the hot collection account when it is
not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooplens.functions.expressions import (
    code_key,
    contains_any_ignore_case,
    currency_letter_from_code,
    first_letter,
    last_letter,
    null_safe_not_in,
    payment_method_label,
    period_key,
)
from cooplens.functions.rules import (
    CODE_TABLE_MOVEMENT_TYPE,
    CODE_TABLE_PAYMENT_METHOD,
    DEFAULT_EXCLUDED_USERS,
    EXCLUDED_BRANCHES,
    FRESH_MONEY_MEMO_PATTERNS,
    FRESH_MONEY_PAYMENT_METHODS,
    INFLOW_MOVEMENT_TYPES,
    PERIOD_EXCLUDED_USERS,
    SAVINGS_PRODUCT,
    SEVERANCE_SERVICE,
    TERM_DEPOSIT_SERVICE,
)
from cooplens.operators.relational import (
    as_date,
    keys_repeated,
    latest_snapshot,
    rows_not_in,
    snapshot,
    with_code_text,
)

ACCOUNT_GRAIN = ("numerocuenta",)
PERSON_GRAIN = ("codigopersona",)

REPORT_COLUMNS = (
    "CodSocio", "NombreCompleto", "Moneda", "NumeroCuenta", "Importe", "PeriodoCaja",
    "NumeroCaja", "Observacion", "FormaPago", "FormaPagoFinal", "FechaUsuario",
    "CODIGOUSUARIO", "FECHAMOVIMIENTO", "PRODUCTOCODIGO",
)


def _ts(day: dt.date) -> F.Column:
    """Midnight of a day as a ``timestamp_ntz`` literal."""
    return F.lit(day).cast("timestamp_ntz")


def entered_between(first: dt.date, last: dt.date, column: str = "fechausuario") -> F.Column:
    """``date(column)`` in ``[first, last]`` written as a timestamp range, so the
    Parquet scan can skip row groups by their min/max statistics."""
    return (F.col(column) >= _ts(first)) & (F.col(column) < _ts(last + dt.timedelta(days=1)))


def savings_rule() -> F.Column:
    """Savings account, fresh-money payment method, deposit-like memo."""
    return ((code_key("productocodigo") == SAVINGS_PRODUCT)
            & F.col("formapago").isin(list(FRESH_MONEY_PAYMENT_METHODS))
            & contains_any_ignore_case("observacion", FRESH_MONEY_MEMO_PATTERNS))


def severance_rule() -> F.Column:
    """Severance (CTS) deposits: service 103 paid by one of the fresh-money methods."""
    return ((F.col("tablaservicio") == SEVERANCE_SERVICE)
            & F.col("formapago").isin(list(FRESH_MONEY_PAYMENT_METHODS)))


def term_deposit_rule() -> F.Column:
    """Term deposits (DPF): service 102 paid in cash."""
    return (F.col("tablaservicio") == TERM_DEPOSIT_SERVICE) & (F.col("formapago") == 1)


def teller_inflows(movements: DataFrame) -> DataFrame:
    """Active inflows outside the virtual branch and the back office."""
    return movements.where(
        (F.col("estado") == 1)
        & F.col("tipomovimiento").isin(list(INFLOW_MOVEMENT_TYPES))
        & ~F.col("codigoagencia").isin(list(EXCLUDED_BRANCHES))
    )


def account_snapshot(accounts: DataFrame, as_of: dt.date) -> DataFrame:
    """The ``as_of`` account snapshot, one row per account, with the columns the
    fresh-money rules read."""
    cols = ["numerocuenta", "codigopersona", "moneda", "monedadescri", "productocodigo",
            "tablaservicio", "dw_fechacarga"]
    return snapshot(accounts.select(*cols), as_of, ACCOUNT_GRAIN).drop("dw_fechacarga")


def person_snapshot(persons: DataFrame, as_of: dt.date,
                    cols: Sequence[str] = ("codigopersona", "cip", "nombrecompleto")) -> DataFrame:
    """The ``as_of`` person snapshot, one row per person, with ``cols``."""
    return snapshot(persons.select(*cols, "dw_fechacarga"), as_of, PERSON_GRAIN).drop("dw_fechacarga")


def _with_owner(moves: DataFrame, accounts: DataFrame, persons: DataFrame) -> DataFrame:
    """Movements with their account and owner; both must be in the snapshots.

    The accounts meet their owners first.  That leaves them partitioned by
    owner, so the join with the movements shuffles both of its sides and
    can split an account that holds a large share of the movements.
    """
    owned = accounts.join(persons, "codigopersona", "inner")
    return moves.join(owned, "numerocuenta", "inner")


def fresh_money_report(
    movements: DataFrame,
    accounts: DataFrame,
    persons: DataFrame,
    codes: DataFrame,
    as_of: dt.date | str,
    excluded_users: Sequence[str | None] | DataFrame = DEFAULT_EXCLUDED_USERS,
    with_branch: bool = False,
) -> DataFrame:
    """Weekly fresh-money report: the seven days ending at ``as_of``.

    One row per distinct output tuple (14 columns).  ``excluded_users``
    (a list, or a one-column DataFrame such as
    ``cooplens.plans.ledger.support_keys`` of the support table) follows
    ``NOT IN`` semantics: a NULL in the list empties the report and a NULL
    user passes only when the list is empty.  With
    ``with_branch`` the movement's branch is kept as ``Agencia`` (it is
    determined by the till number, so the row count is unchanged).
    """
    as_of = as_date(as_of)
    moves = (teller_inflows(movements)
             .where(entered_between(as_of - dt.timedelta(days=6), as_of))
             .where(F.col("periodocaja").isNotNull())
             .where(F.col("formapago").isin(list(FRESH_MONEY_PAYMENT_METHODS))))
    moves = (rows_not_in(moves, "codigousuario", excluded_users) if isinstance(excluded_users, DataFrame)
             else moves.where(null_safe_not_in("codigousuario", excluded_users)))
    accts = account_snapshot(accounts, as_of).where(
        (code_key("productocodigo") == SAVINGS_PRODUCT)
        | F.col("tablaservicio").isin(SEVERANCE_SERVICE, TERM_DEPOSIT_SERVICE))
    joined = _with_owner(moves, accts, person_snapshot(persons, as_of))
    fresh = joined.where(savings_rule() | severance_rule() | term_deposit_rule())
    fresh = with_code_text(fresh, codes, CODE_TABLE_PAYMENT_METHOD, "formapago", "_formapago")
    out = fresh.select(
        F.col("cip").alias("CodSocio"),
        F.col("nombrecompleto").alias("NombreCompleto"),
        first_letter("monedadescri").alias("Moneda"),
        F.col("numerocuenta").alias("NumeroCuenta"),
        F.col("importe1").alias("Importe"),
        F.col("periodocaja").alias("PeriodoCaja"),
        F.col("numerocaja").alias("NumeroCaja"),
        F.col("observacion").alias("Observacion"),
        F.col("_formapago").alias("FormaPago"),
        payment_method_label("formapago").alias("FormaPagoFinal"),
        F.col("fechausuario").alias("FechaUsuario"),
        F.col("codigousuario").alias("CODIGOUSUARIO"),
        F.to_date("fechausuario").alias("FECHAMOVIMIENTO"),
        F.col("productocodigo").alias("PRODUCTOCODIGO"),
        *([F.col("codigoagencia").alias("Agencia")] if with_branch else []),
    )
    return out.distinct()


def fresh_money_for_period(
    movements: DataFrame,
    accounts: DataFrame,
    persons: DataFrame,
    codes: DataFrame,
    snap: dt.date | str,
    period: int,
    start: dt.date | str,
    end: dt.date | str,
    excluded_users: Sequence[str] = PERIOD_EXCLUDED_USERS,
) -> DataFrame:
    """Savings-rule fresh money of one cash period and date range.

    Repeated movement rows stay repeated (no ``DISTINCT``); the member is
    the account owner's person code and the currency is ``S`` for code 1,
    ``D`` otherwise.
    """
    snap, start, end = as_date(snap), as_date(start), as_date(end)
    moves = (teller_inflows(movements)
             .where(F.col("periodocaja") == period)
             .where(entered_between(start, end))
             .where(F.col("formapago").isin(list(FRESH_MONEY_PAYMENT_METHODS)))
             .where(F.col("codigousuario").isNotNull())
             .where(null_safe_not_in("codigousuario", excluded_users))
             .where(contains_any_ignore_case("observacion", FRESH_MONEY_MEMO_PATTERNS)))
    accts = account_snapshot(accounts, snap).where(code_key("productocodigo") == SAVINGS_PRODUCT)
    joined = _with_owner(moves, accts, person_snapshot(persons, snap))
    joined = with_code_text(joined, codes, CODE_TABLE_PAYMENT_METHOD, "formapago", "_formapago")
    return joined.select(
        F.col("codigopersona").alias("CodSocio"),
        F.col("nombrecompleto").alias("NombreCompleto"),
        currency_letter_from_code("moneda").alias("Moneda"),
        F.col("numerocuenta").alias("NumeroCuenta"),
        F.col("importe1").alias("Importe"),
        F.col("periodocaja").alias("PeriodoCaja"),
        F.col("numerocaja").alias("NumeroCaja"),
        F.col("observacion").alias("Observacion"),
        F.col("_formapago").alias("FormaPago"),
        payment_method_label("formapago").alias("FormaPagoFinal"),
        F.col("fechausuario").alias("FechaUsuario"),
    )


def fresh_money_rolling(
    movements: DataFrame,
    accounts: DataFrame,
    persons: DataFrame,
    codes: DataFrame,
    as_of: dt.date | str,
) -> DataFrame:
    """Eight-day savings extract ending at ``as_of``, limited to the cash period
    of its first day; repeated movement rows stay.

    The currency letter is the *last* letter of the description, which
    is ``S`` for both soles and dollars; the field is kept as published.
    """
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=7)
    moves = (teller_inflows(movements)
             .where(entered_between(first, as_of))
             .where(F.col("periodocaja") == int(first.strftime("%Y%m")))
             .where(F.col("formapago").isin(list(FRESH_MONEY_PAYMENT_METHODS)))
             .where(contains_any_ignore_case("observacion", FRESH_MONEY_MEMO_PATTERNS)))
    accts = account_snapshot(accounts, as_of).where(code_key("productocodigo") == SAVINGS_PRODUCT)
    joined = _with_owner(moves, accts, person_snapshot(persons, as_of))
    joined = with_code_text(joined, codes, CODE_TABLE_PAYMENT_METHOD, "formapago", "_formapago")
    return joined.select(
        F.col("codigopersona").alias("CodSocio"),
        F.col("nombrecompleto").alias("NombreCompleto"),
        last_letter("monedadescri").alias("Moneda"),
        F.col("numerocuenta").alias("NumeroCuenta"),
        F.col("importe1").alias("Importe"),
        F.col("periodocaja").alias("PeriodoCaja"),
        F.col("numerocaja").alias("NumeroCaja"),
        F.col("observacion").alias("Observacion"),
        F.col("_formapago").alias("FormaPago"),
        payment_method_label("formapago").alias("FormaPagoFinal"),
        F.col("fechausuario").alias("FechaUsuario"),
        F.col("codigousuario").alias("CODIGOUSUARIO"),
    )


def opening_balances(accounts: DataFrame, fresh: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Balance in the snapshot a week before ``as_of`` of each account that
    received fresh money, per account and currency."""
    week_before = as_date(as_of) - dt.timedelta(days=7)
    fresh_accounts = fresh.select(F.col("NumeroCuenta").alias("numerocuenta")).distinct()
    snap = snapshot(accounts.select("numerocuenta", "moneda", "saldoimporte1", "dw_fechacarga"),
                    week_before, ACCOUNT_GRAIN)
    return (snap.join(fresh_accounts, "numerocuenta", "left_semi")
            .groupBy("numerocuenta", "moneda")
            .agg(F.sum("saldoimporte1").alias("SaldoInicial"))
            .select(F.col("numerocuenta").alias("NumeroCuenta"),
                    F.col("moneda").alias("Moneda"), "SaldoInicial"))


def inflow_by_account(fresh: DataFrame) -> DataFrame:
    """Total fresh-money inflow and row count per member and account."""
    return fresh.groupBy("CodSocio", "NumeroCuenta").agg(
        F.sum("Importe").alias("Importe"), F.count(F.lit(1)).alias("Filas"))


def grain_audit(fresh: DataFrame) -> DataFrame:
    """Rows against distinct tills, accounts, members and account-time pairs."""
    return fresh.agg(
        F.count(F.lit(1)).alias("Filas"),
        F.count_distinct("NumeroCaja").alias("Cajas"),
        F.count_distinct("NumeroCuenta").alias("Cuentas"),
        F.count_distinct("CodSocio").alias("Socios"),
        F.count_distinct("NumeroCuenta", "FechaUsuario").alias("CuentaHora"),
    )


def repeated_accounts(fresh: DataFrame) -> DataFrame:
    """Accounts with more than one row in an extract."""
    return keys_repeated(fresh, ["NumeroCuenta"])


def fresh_money_by_branch(report_with_branch: DataFrame) -> DataFrame:
    """Weekly fresh money per branch, currency and product code."""
    return (report_with_branch
            .groupBy(F.col("Agencia"), F.col("Moneda"),
                     F.upper(F.trim("PRODUCTOCODIGO")).alias("Producto"))
            .agg(F.sum("Importe").alias("Importe"),
                 F.count(F.lit(1)).alias("Movimientos"),
                 F.count_distinct("CodSocio").alias("Socios")))


def fresh_money_history(movements: DataFrame, accounts: DataFrame, persons: DataFrame,
                        excluded_users: DataFrame) -> DataFrame:
    """Weekly fresh money since the first snapshot, per currency and product.

    Every account snapshot closes a week of seven days.  ``excluded_users`` has one
    column of user codes; what they entered is totalled apart.  The movements
    of all weeks are read once.
    """
    weeks = accounts.select("dw_fechacarga").distinct()
    # One row per day and week that it belongs to.
    days = weeks.select(F.col("dw_fechacarga").alias("Fecha"), F.explode(F.sequence(
        F.date_sub("dw_fechacarga", 6), F.col("dw_fechacarga"))).alias("_dia"))
    moves = (teller_inflows(movements).where(F.col("periodocaja").isNotNull()).dropDuplicates(["numerocaja"])
             .withColumn("_dia", F.to_date("fechausuario")).join(F.broadcast(days), "_dia"))
    owners = persons.select("codigopersona", F.col("dw_fechacarga").alias("Fecha")).distinct()
    owned = (accounts.select("numerocuenta", "codigopersona", "monedadescri", "productocodigo", "tablaservicio",
                             F.col("dw_fechacarga").alias("Fecha"))
             .dropDuplicates(["numerocuenta", "Fecha"]).join(owners, ["codigopersona", "Fecha"], "left_semi"))
    fresh = moves.join(owned, ["numerocuenta", "Fecha"]).where(
        savings_rule() | severance_rule() | term_deposit_rule())
    keys = excluded_users.toDF("_usuario").where(F.col("_usuario").isNotNull()).distinct()
    fresh = fresh.join(keys, F.col("codigousuario") == F.col("_usuario"), "left")
    out = F.col("_usuario").isNotNull()
    total = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("importe1"))), F.lit(0)).cast("decimal(28,2)")
    return (fresh.groupBy("Fecha", first_letter("monedadescri").alias("Moneda"),
                          F.upper(F.trim("productocodigo")).alias("Producto"))
            .agg(total(~out).alias("Importe"), F.count_if(~out).alias("Movimientos"),
                 total(out).alias("ImporteExcluido"), F.count_if(out).alias("MovimientosExcluidos")))


def member_statement(
    movements: DataFrame,
    accounts: DataFrame,
    persons: DataFrame,
    codes: DataFrame,
    person: str,
    start: dt.date | str,
    end: dt.date | str,
) -> DataFrame:
    """One person's active movements in ``[start, end]`` (type 5 left out),
    labelled inflow or outflow, ordered by accounting time and till."""
    start, end = as_date(start), as_date(end)
    snap = latest_snapshot(accounts, end)
    own = (snapshot(accounts.where(F.col("codigopersona") == person)
                    .select("numerocuenta", "codigopersona", "moneda", "dw_fechacarga"),
                    snap, ACCOUNT_GRAIN)
           .drop("dw_fechacarga"))
    cip = person_snapshot(persons.where(F.col("codigopersona") == person), snap,
                          ("codigopersona", "cip"))
    moves = (movements.where((F.col("estado") == 1)
                             & entered_between(start, end, "fechamovimiento")
                             & F.col("tipomovimiento").isNotNull()
                             & (F.col("tipomovimiento") != 5)))
    tipo = (F.when(F.col("tipomovimiento").isin(1, 3, 5, 7), F.lit("ENTRADA"))
            .when(F.col("tipomovimiento").isin(2, 4, 6, 8), F.lit("SALIDA"))
            .otherwise(F.lit(" ")))
    # One person's accounts: a handful of rows in any warehouse.
    own = F.broadcast(own.join(cip, "codigopersona", "left"))
    rows = moves.join(own, "numerocuenta", "inner")
    rows = with_code_text(rows, codes, CODE_TABLE_MOVEMENT_TYPE, "tipomovimiento", "_tipo")
    return rows.select(
        F.col("cip").alias("CIP"),
        F.col("numerocuenta").alias("NUMEROCUENTA"),
        F.col("numerocaja").alias("NUMEROCAJA"),
        F.col("fechamovimiento").alias("FECHAMOVIMIENTO"),
        F.col("importe1").alias("IMPORTE"),
        tipo.alias("TIPO"),
        currency_letter_from_code("moneda").alias("MONEDA"),
        F.col("_tipo").alias("DESCRIPCION"),
        F.col("observacion").alias("OBSERVACION"),
    ).orderBy("FECHAMOVIMIENTO", "NUMEROCAJA")


def period_of(day: dt.date) -> int:
    """Cash period ``yyyyMM`` of a day."""
    return int(day.strftime("%Y%m"))


__all__ = [
    "fresh_money_report", "fresh_money_for_period", "fresh_money_rolling",
    "opening_balances", "inflow_by_account", "grain_audit", "repeated_accounts",
    "fresh_money_by_branch", "member_statement", "period_key", "period_of",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return for the
# latest snapshot of a warehouse extract.  The weekly report is written as
# three unioned branches, one per rule, to check the single-scan rewrite.
# ---------------------------------------------------------------------------

_FRESH_BASE_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
a AS (SELECT DISTINCT * FROM accounts WHERE dw_fechacarga = (SELECT as_of FROM p)),
pe AS (SELECT DISTINCT * FROM persons WHERE dw_fechacarga = (SELECT as_of FROM p)),
fp AS (SELECT tblcodarg, tbldescri FROM codes WHERE tblcodtab = 21),
base AS (
  SELECT pe.cip AS CodSocio, pe.nombrecompleto AS NombreCompleto,
         left(upper(a.monedadescri), 1) AS Moneda, m.numerocuenta AS NumeroCuenta,
         m.importe1 AS Importe, m.periodocaja AS PeriodoCaja, m.numerocaja AS NumeroCaja,
         m.observacion AS Observacion, fp.tbldescri AS FormaPago,
         CASE m.formapago WHEN 1 THEN 'Efectivo' WHEN 2 THEN 'Cheque' WHEN 3 THEN 'Bancos'
              WHEN 8 THEN 'Nota Abono' END AS FormaPagoFinal,
         m.fechausuario AS FechaUsuario, m.codigousuario AS CODIGOUSUARIO,
         CAST(m.fechausuario AS DATE) AS FECHAMOVIMIENTO, a.productocodigo AS PRODUCTOCODIGO,
         m.formapago AS fpago, a.tablaservicio AS servicio, m.codigoagencia AS Agencia
  FROM movements m
  JOIN a ON m.numerocuenta = a.numerocuenta
  JOIN pe ON pe.codigopersona = a.codigopersona
  LEFT JOIN fp ON fp.tblcodarg = m.formapago
  WHERE CAST(m.fechausuario AS DATE) BETWEEN (SELECT as_of FROM p) - 6 AND (SELECT as_of FROM p)
    AND m.periodocaja IS NOT NULL AND m.estado = 1 AND m.tipomovimiento IN (1, 3, 5, 7)
    AND m.codigoagencia NOT IN (9, 12) AND m.codigousuario NOT IN ('BATCHDF')
),
report AS (
  SELECT CodSocio, NombreCompleto, Moneda, NumeroCuenta, Importe, PeriodoCaja, NumeroCaja,
         Observacion, FormaPago, FormaPagoFinal, FechaUsuario, CODIGOUSUARIO, FECHAMOVIMIENTO,
         PRODUCTOCODIGO{extra}
  FROM base WHERE upper(rtrim(PRODUCTOCODIGO)) = 'AHV' AND fpago IN (1, 2, 3, 8)
    AND (upper(Observacion) LIKE '%DEPOSITO EN CUENTA%' OR upper(Observacion) LIKE '%REMESA KYODAI%'
         OR upper(Observacion) LIKE '%22889%' OR upper(Observacion) LIKE '%12117%'
         OR upper(Observacion) LIKE '%LIBERACION DE CHEQUE%')
  UNION
  SELECT CodSocio, NombreCompleto, Moneda, NumeroCuenta, Importe, PeriodoCaja, NumeroCaja,
         Observacion, FormaPago, FormaPagoFinal, FechaUsuario, CODIGOUSUARIO, FECHAMOVIMIENTO,
         PRODUCTOCODIGO{extra}
  FROM base WHERE servicio = 103 AND fpago IN (1, 2, 3, 8)
  UNION
  SELECT CodSocio, NombreCompleto, Moneda, NumeroCuenta, Importe, PeriodoCaja, NumeroCaja,
         Observacion, FormaPago, FormaPagoFinal, FechaUsuario, CODIGOUSUARIO, FECHAMOVIMIENTO,
         PRODUCTOCODIGO{extra}
  FROM base WHERE servicio = 102 AND fpago = 1
)
"""

FRESH_MONEY_REPORT_SQL = _FRESH_BASE_SQL.format(extra="") + "SELECT * FROM report"

FRESH_MONEY_BY_BRANCH_SQL = _FRESH_BASE_SQL.format(extra=", Agencia") + """
SELECT Agencia, Moneda, upper(trim(PRODUCTOCODIGO)) AS Producto, sum(Importe) AS Importe,
       count(*) AS Movimientos, count(DISTINCT CodSocio) AS Socios
FROM report GROUP BY ALL
"""

FRESH_MONEY_FOR_PERIOD_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS snap FROM accounts),
a AS (SELECT DISTINCT * FROM accounts WHERE dw_fechacarga = (SELECT snap FROM p)),
pe AS (SELECT DISTINCT * FROM persons WHERE dw_fechacarga = (SELECT snap FROM p)),
fp AS (SELECT tblcodarg, tbldescri FROM codes WHERE tblcodtab = 21)
SELECT a.codigopersona AS CodSocio, pe.nombrecompleto AS NombreCompleto,
       CASE WHEN a.moneda = 1 THEN 'S' ELSE 'D' END AS Moneda, m.numerocuenta AS NumeroCuenta,
       m.importe1 AS Importe, m.periodocaja AS PeriodoCaja, m.numerocaja AS NumeroCaja,
       m.observacion AS Observacion, fp.tbldescri AS FormaPago,
       CASE m.formapago WHEN 1 THEN 'Efectivo' WHEN 2 THEN 'Cheque' WHEN 3 THEN 'Bancos'
            WHEN 8 THEN 'Nota Abono' END AS FormaPagoFinal,
       m.fechausuario AS FechaUsuario
FROM movements m
JOIN a ON m.numerocuenta = a.numerocuenta
JOIN pe ON pe.codigopersona = a.codigopersona
LEFT JOIN fp ON fp.tblcodarg = m.formapago
WHERE m.periodocaja = CAST(strftime((SELECT snap FROM p), '%Y%m') AS INTEGER)
  AND CAST(m.fechausuario AS DATE) BETWEEN CAST(date_trunc('month', (SELECT snap FROM p)) AS DATE)
                                       AND (SELECT snap FROM p)
  AND m.estado = 1 AND m.tipomovimiento IN (1, 3, 5, 7) AND m.formapago IN (1, 2, 3, 8)
  AND m.codigoagencia NOT IN (9, 12) AND m.codigousuario IS NOT NULL
  AND m.codigousuario NOT IN ('BATCHDF', 'ATM01')
  AND upper(rtrim(a.productocodigo)) = 'AHV'
  AND (upper(m.observacion) LIKE '%DEPOSITO EN CUENTA%' OR upper(m.observacion) LIKE '%REMESA KYODAI%'
       OR upper(m.observacion) LIKE '%22889%' OR upper(m.observacion) LIKE '%12117%'
       OR upper(m.observacion) LIKE '%LIBERACION DE CHEQUE%')
"""

_ROLLING_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS as_of FROM accounts),
a AS (SELECT DISTINCT * FROM accounts WHERE dw_fechacarga = (SELECT as_of FROM p)),
pe AS (SELECT DISTINCT * FROM persons WHERE dw_fechacarga = (SELECT as_of FROM p)),
fp AS (SELECT tblcodarg, tbldescri FROM codes WHERE tblcodtab = 21),
rolling AS (
  SELECT a.codigopersona AS CodSocio, pe.nombrecompleto AS NombreCompleto,
         right(upper(rtrim(a.monedadescri)), 1) AS Moneda, m.numerocuenta AS NumeroCuenta,
         m.importe1 AS Importe, m.periodocaja AS PeriodoCaja, m.numerocaja AS NumeroCaja,
         m.observacion AS Observacion, fp.tbldescri AS FormaPago,
         CASE m.formapago WHEN 1 THEN 'Efectivo' WHEN 2 THEN 'Cheque' WHEN 3 THEN 'Bancos'
              WHEN 8 THEN 'Nota Abono' END AS FormaPagoFinal,
         m.fechausuario AS FechaUsuario, m.codigousuario AS CODIGOUSUARIO
  FROM movements m
  JOIN a ON m.numerocuenta = a.numerocuenta
  JOIN pe ON pe.codigopersona = a.codigopersona
  LEFT JOIN fp ON fp.tblcodarg = m.formapago
  WHERE CAST(m.fechausuario AS DATE) BETWEEN (SELECT as_of FROM p) - 7 AND (SELECT as_of FROM p)
    AND m.periodocaja = CAST(strftime((SELECT as_of FROM p) - 7, '%Y%m') AS INTEGER)
    AND m.estado = 1 AND m.tipomovimiento IN (1, 3, 5, 7) AND m.formapago IN (1, 2, 3, 8)
    AND m.codigoagencia NOT IN (9, 12) AND upper(rtrim(a.productocodigo)) = 'AHV'
    AND (upper(m.observacion) LIKE '%DEPOSITO EN CUENTA%' OR upper(m.observacion) LIKE '%REMESA KYODAI%'
         OR upper(m.observacion) LIKE '%22889%' OR upper(m.observacion) LIKE '%12117%'
         OR upper(m.observacion) LIKE '%LIBERACION DE CHEQUE%')
)
"""

FRESH_MONEY_ROLLING_SQL = _ROLLING_SQL + "SELECT * FROM rolling"

OPENING_BALANCES_SQL = _ROLLING_SQL + """
SELECT a7.numerocuenta AS NumeroCuenta, a7.moneda AS Moneda, sum(a7.saldoimporte1) AS SaldoInicial
FROM (SELECT DISTINCT * FROM accounts WHERE dw_fechacarga = (SELECT as_of FROM p) - 7) a7
WHERE a7.numerocuenta IN (SELECT NumeroCuenta FROM rolling)
GROUP BY a7.numerocuenta, a7.moneda
"""

INFLOW_BY_ACCOUNT_SQL = _ROLLING_SQL + """
SELECT CodSocio, NumeroCuenta, sum(Importe) AS Importe, count(*) AS Filas
FROM rolling GROUP BY CodSocio, NumeroCuenta
"""

FRESH_MONEY_GRAIN_AUDIT_SQL = _ROLLING_SQL + """
SELECT count(*) AS Filas, count(DISTINCT NumeroCaja) AS Cajas, count(DISTINCT NumeroCuenta) AS Cuentas,
       count(DISTINCT CodSocio) AS Socios,
       (SELECT count(*) FROM (SELECT DISTINCT NumeroCuenta, FechaUsuario FROM rolling
                              WHERE NumeroCuenta IS NOT NULL AND FechaUsuario IS NOT NULL)) AS CuentaHora
FROM rolling
"""

REPEATED_FRESH_ACCOUNTS_SQL = _ROLLING_SQL + """
SELECT NumeroCuenta, count(*) AS Filas FROM rolling GROUP BY NumeroCuenta HAVING count(*) > 1
"""

MEMBER_STATEMENT_SQL = """
WITH p AS (SELECT max(dw_fechacarga) AS snap,
                  CAST(date_trunc('year', max(dw_fechacarga)) AS DATE) AS start_day
           FROM accounts),
who AS (SELECT min(codigopersona) AS person FROM accounts WHERE dw_fechacarga = (SELECT snap FROM p)),
own AS (SELECT DISTINCT numerocuenta, codigopersona, moneda FROM accounts
        WHERE dw_fechacarga = (SELECT snap FROM p) AND codigopersona = (SELECT person FROM who)),
c AS (SELECT DISTINCT codigopersona, cip FROM persons
      WHERE dw_fechacarga = (SELECT snap FROM p) AND codigopersona = (SELECT person FROM who)),
t AS (SELECT tblcodarg, tbldescri FROM codes WHERE tblcodtab = 15)
SELECT c.cip AS CIP, m.numerocuenta AS NUMEROCUENTA, m.numerocaja AS NUMEROCAJA,
       m.fechamovimiento AS FECHAMOVIMIENTO, m.importe1 AS IMPORTE,
       CASE WHEN m.tipomovimiento IN (1, 3, 5, 7) THEN 'ENTRADA'
            WHEN m.tipomovimiento IN (2, 4, 6, 8) THEN 'SALIDA' ELSE ' ' END AS TIPO,
       CASE WHEN own.moneda = 1 THEN 'S' ELSE 'D' END AS MONEDA, t.tbldescri AS DESCRIPCION,
       m.observacion AS OBSERVACION
FROM movements m
JOIN own ON own.numerocuenta = m.numerocuenta
LEFT JOIN c ON c.codigopersona = own.codigopersona
LEFT JOIN t ON t.tblcodarg = m.tipomovimiento
WHERE m.estado = 1 AND m.tipomovimiento IS NOT NULL AND m.tipomovimiento <> 5
  AND CAST(m.fechamovimiento AS DATE) BETWEEN (SELECT start_day FROM p) AND (SELECT snap FROM p)
ORDER BY FECHAMOVIMIENTO, NUMEROCAJA
"""
