"""Column expressions shared by the pipelines.

All are built-in Spark expressions, so they run inside whole-stage code
generation on the executors; none needs Python at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cooplens.functions.rules import PAYMENT_METHOD_LABELS


def col_(c: str | Column) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal with exactly the wall clock of ``value``.

    ``F.lit`` of a naive ``datetime`` goes through the Python process's local
    time zone, so its wall clock can shift when that differs from the
    session's; casting ISO text does not depend on either zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def code_key(c: str | Column) -> Column:
    """Text code compared ignoring case and trailing spaces: ``'ahv '`` equals
    ``'AHV'``; leading spaces stay significant."""
    return F.upper(F.rtrim(col_(c)))


def clean_code(c: str | Column) -> Column:
    """Text code for display: trimmed on both sides and upper case."""
    return F.upper(F.trim(col_(c)))


def contains_any_ignore_case(c: str | Column, patterns: Iterable[str]) -> Column:
    """True when the text contains any pattern as a substring, ignoring case
    (accents stay significant).  NULL text gives NULL, which filters out."""
    upper = F.upper(col_(c))
    tests = [upper.contains(p.upper()) for p in patterns]
    return reduce(lambda a, b: a | b, tests)


def first_letter(c: str | Column) -> Column:
    """First letter of the upper-cased text (currency letter ``S``/``D``)."""
    return F.substring(F.upper(col_(c)), 1, 1)


def last_letter(c: str | Column) -> Column:
    """Last letter of the upper-cased text without trailing spaces."""
    return F.right(F.upper(F.rtrim(col_(c))), F.lit(1))


def currency_letter_from_code(c: str | Column) -> Column:
    """``S`` for currency code 1 (soles), ``D`` for anything else, NULL included."""
    return F.when(col_(c) == 1, F.lit("S")).otherwise(F.lit("D"))


def decode_map(c: str | Column, mapping: Mapping[object, str]) -> Column:
    """CASE expression mapping literal codes to labels; unmatched -> NULL."""
    expr = None
    for key, label in mapping.items():
        expr = (F.when(col_(c) == key, F.lit(label)) if expr is None
                else expr.when(col_(c) == key, F.lit(label)))
    return expr


def payment_method_label(c: str | Column) -> Column:
    """The report's own label of a payment method (1, 2, 3, 8)."""
    return decode_map(c, PAYMENT_METHOD_LABELS)


def loan_code(period: str | Column, number: str | Column) -> Column:
    """Loan code ``PPPP-NNNNNNN`` from its period and number parts."""
    return F.concat(
        F.lpad(col_(period).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(col_(number).cast("string"), 7, "0"),
    )


def time_of_day_rounded(c: str | Column) -> Column:
    """``HH:mm:ss`` of a timestamp, rounded half up to the second."""
    shifted = col_(c) + F.expr("INTERVAL 500 MILLISECONDS")
    return F.date_format(shifted, "HH:mm:ss")


def month_key(c: str | Column) -> Column:
    """``yyyy-MM`` month of a date or timestamp."""
    return F.date_format(col_(c), "yyyy-MM")


def period_key(c: str | Column) -> Column:
    """``yyyyMM`` cash period of a date, as an integer."""
    return F.date_format(col_(c), "yyyyMM").cast("int")


def movement_direction(c: str | Column) -> Column:
    """ENTRADA for odd movement types, SALIDA for even ones, NULL otherwise."""
    t = col_(c)
    return F.when(t % 2 == 1, F.lit("ENTRADA")).when(t % 2 == 0, F.lit("SALIDA"))


def null_safe_not_in(c: str | Column, values: Iterable[object]) -> Column:
    """``c NOT IN (values)`` with SQL semantics: a NULL among the values makes
    every row fail; a NULL ``c`` passes only when ``values`` is empty."""
    values = list(values)
    if not values:
        return F.lit(True)
    return ~col_(c).isin(values)
