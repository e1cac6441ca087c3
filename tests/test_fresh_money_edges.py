"""Fresh-money rules on hand-built rows (made-up accounts and people)."""

from __future__ import annotations

import datetime as dt

from builders import CODES, account, frame, movement, person
from cooplens.plans import fresh_money as fm

AS_OF = dt.date(2024, 1, 30)


def _inputs(spark, moves, persons=None, accounts=None):
    return (frame(spark, "movements", moves),
            frame(spark, "accounts", accounts or [account()]),
            frame(spark, "persons", persons or [person()]),
            frame(spark, "codes", CODES))


def test_report_window_is_seven_days_inclusive(spark):
    moves = [movement(1, dt.datetime(2024, 1, 23, 23, 59)),
             movement(2, dt.datetime(2024, 1, 24, 0, 0)),
             movement(3, dt.datetime(2024, 1, 30, 23, 59))]
    out = fm.fresh_money_report(*_inputs(spark, moves), AS_OF)
    assert sorted(r.NumeroCaja for r in out.collect()) == [2, 3]


def test_identical_movements_give_one_row_and_unknown_owner_none(spark):
    same = movement(1, dt.datetime(2024, 1, 25, 10, 0))
    other = movement(2, dt.datetime(2024, 1, 25, 11, 0), numerocuenta="000000000002")
    accts = [account(), account("000000000002", codigopersona="0000099")]
    out = fm.fresh_money_report(*_inputs(spark, [same, same, other], accounts=accts), AS_OF)
    assert [r.NumeroCaja for r in out.collect()] == [1]


def test_null_in_exclusion_list_empties_the_report(spark):
    moves = [movement(1, dt.datetime(2024, 1, 25, 10, 0))]
    out = fm.fresh_money_report(*_inputs(spark, moves), AS_OF, ["BATCHDF", None])
    assert out.count() == 0


def test_null_user_passes_only_with_empty_list(spark):
    moves = [movement(1, dt.datetime(2024, 1, 25, 10, 0), codigousuario=None)]
    assert fm.fresh_money_report(*_inputs(spark, moves), AS_OF, ["BATCHDF"]).count() == 0
    assert fm.fresh_money_report(*_inputs(spark, moves), AS_OF, []).count() == 1


def test_memo_match_ignores_case_but_not_accents(spark):
    moves = [movement(1, dt.datetime(2024, 1, 25, 10, 0), observacion="deposito en cuenta"),
             movement(2, dt.datetime(2024, 1, 25, 11, 0), observacion="Liberación de Cheque")]
    out = fm.fresh_money_report(*_inputs(spark, moves), AS_OF)
    assert [r.NumeroCaja for r in out.collect()] == [1]


def test_severance_and_term_deposit_rules(spark):
    accts = [account("000000000003", productocodigo="CTS", tablaservicio=103),
             account("000000000004", productocodigo="DPF", tablaservicio=102)]
    moves = [movement(1, dt.datetime(2024, 1, 25, 9), "000000000003", formapago=3, observacion=None),
             movement(2, dt.datetime(2024, 1, 25, 9), "000000000004", formapago=1, observacion=None),
             movement(3, dt.datetime(2024, 1, 25, 9), "000000000004", formapago=2, observacion=None)]
    out = fm.fresh_money_report(*_inputs(spark, moves, accounts=accts), AS_OF)
    rows = {r.NumeroCaja: r for r in out.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].FormaPago == "Bancos" and rows[2].FormaPagoFinal == "Efectivo"
    assert rows[1].CodSocio == "0000002" and rows[1].Moneda == "S"


def test_rolling_extract_drops_the_new_months_period(spark):
    as_of = dt.date(2024, 2, 3)
    moves = [movement(1, dt.datetime(2024, 2, 3, 10), periodocaja=202402),
             movement(2, dt.datetime(2024, 1, 29, 10), periodocaja=202401),
             movement(3, dt.datetime(2024, 1, 29, 10), periodocaja=202401)]
    accts = [account(dw_fechacarga=as_of)]
    people = [person(dw_fechacarga=as_of)]
    out = fm.fresh_money_rolling(*_inputs(spark, moves, people, accts), as_of)
    assert sorted(r.NumeroCaja for r in out.collect()) == [2, 3]
    assert {r.Moneda for r in out.collect()} == {"S"}


def test_period_extract_keeps_repeated_rows(spark):
    same = movement(1, dt.datetime(2024, 1, 25, 10, 0))
    out = fm.fresh_money_for_period(*_inputs(spark, [same, same]), AS_OF, 202401,
                                    dt.date(2024, 1, 1), AS_OF)
    assert out.count() == 2


def test_grain_audit_counts_pairs_with_both_parts_and_is_zero_when_empty(spark):
    moves = [movement(1, dt.datetime(2024, 1, 25, 10, 0)), movement(1, dt.datetime(2024, 1, 25, 10, 0)),
             movement(2, dt.datetime(2024, 1, 26, 10, 0))]
    rolling = fm.fresh_money_rolling(*_inputs(spark, moves), AS_OF)
    row = fm.grain_audit(rolling).first()
    assert (row.Filas, row.Cajas, row.Cuentas, row.Socios, row.CuentaHora) == (3, 2, 1, 1, 2)
    empty = fm.grain_audit(rolling.where("false")).collect()
    assert [tuple(r) for r in empty] == [(0, 0, 0, 0, 0)]
