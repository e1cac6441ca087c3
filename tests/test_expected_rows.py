"""Reports on hand-built tables (made-up rows), with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import cooplens.jobs as jobs
from builders import CODES, account, frame, movement, person
from cooplens.plans import fresh_money, outflows, quality, runoff

WEEKS = [dt.date(2024, 1, 7), dt.date(2024, 1, 14), dt.date(2024, 1, 21), dt.date(2024, 1, 28)]


def test_snapshot_gaps(spark):
    seen = {"always": WEEKS, "returns": [WEEKS[0], WEEKS[2], WEEKS[3]], "gone": WEEKS[:2],
            "new": WEEKS[2:], None: [WEEKS[0]]}
    rows = [(k, day) for k, days in seen.items() for day in days] + [("gone", WEEKS[1])]
    df = spark.createDataFrame(rows, "k string, dw_fechacarga date")
    got = quality.snapshot_gaps({"t": (df, "k")}).collect()
    assert sorted(map(tuple, got)) == [("t", "gone", WEEKS[1], WEEKS[2], False),
                                       ("t", "returns", WEEKS[0], WEEKS[1], True)]


def test_account_snapshot_changes(spark):
    at = lambda a, week, saldo, product="AHV": account(a, saldo=saldo, productocodigo=product,
                                                       dw_fechacarga=WEEKS[week])
    rows = [at("A", 0, D("1.00")), at("A", 1, D("1.00")), at("A", 2, D("3.00")),
            at("B", 0, D("5.00")), at("B", 2, D("5.00")),
            at("C", 0, D("7.00")), at("C", 1, D("7.00"), "CTS"), at("C", 1, D("9.00"), "DPF"), at("C", 2, D("7.00"), "CTS")]
    got = quality.account_snapshot_changes(frame(spark, "accounts", rows)).collect()
    assert sorted(((r.numerocuenta, r.Fecha, r.Cambio, r.SaldoAntes, r.SaldoDespues) for r in got)) == [
        ("A", WEEKS[2], "CAMBIO", D("1.00"), D("3.00")),
        ("B", WEEKS[1], "BAJA", D("5.00"), None), ("B", WEEKS[2], "NUEVA", None, D("5.00")),
        ("C", WEEKS[1], "CAMBIO", D("7.00"), D("7.00"))]


def test_first_outflow_branch(spark):
    day = WEEKS[3]
    at = lambda hour: dt.datetime(2024, 1, 28, hour)
    out = lambda till, hour, a, branch, **k: movement(till, at(hour), numerocuenta=a, codigoagencia=branch,
                                                      **{"tipomovimiento": 2, **k})
    moves = [out(5, 9, "A", 3), out(4, 9, "A2", 7), out(4, 9, "A2", 7), out(9, 8, "A", 1, estado=0),
             out(8, 8, "A", 1, tipomovimiento=1), out(7, 10, "B", 2), out(6, 7, "L", 5), out(3, 7, "X", 5)]
    accounts = [account(a, p, dw_fechacarga=day) for a, p in (("A", "P1"), ("A2", "P1"), ("B", "P2"), ("L", "P3"))]
    people = [person("P1", "C1", dw_fechacarga=day), person("P2", None, dw_fechacarga=day),
              person("P3", "C3", tipopersona=2, dw_fechacarga=day)]
    got = outflows.first_outflow_branch(frame(spark, "movements", moves), frame(spark, "accounts", accounts),
                                        frame(spark, "persons", people), day, day).collect()
    assert sorted(map(tuple, got)) == [("P1", "C1", 7, at(9), 4), ("P2", None, 2, at(10), 7)]


def test_member_statement(spark):
    at = lambda d: dt.datetime(2024, 1, d, 9)
    moves = [movement(2, at(3)), movement(1, at(3), tipomovimiento=2), movement(1, at(3), tipomovimiento=2),
             movement(3, at(4), tipomovimiento=5), movement(4, at(4), estado=0), movement(5, at(30)),
             movement(6, at(4), numerocuenta="D", tipomovimiento=9, importe1=None), movement(7, at(4), numerocuenta="X")]
    day = WEEKS[3]
    accounts = [account(dw_fechacarga=day), account(dw_fechacarga=day), account("D", moneda=2, dw_fechacarga=day),
                account("X", "0000009", dw_fechacarga=day)]
    got = fresh_money.member_statement(
        frame(spark, "movements", moves), frame(spark, "accounts", accounts), frame(spark, "persons", []),
        frame(spark, "codes", CODES), "0000001", "2024-01-01", day).collect()
    assert [(r.CIP, r.NUMEROCAJA, r.TIPO, r.MONEDA, r.DESCRIPCION, r.IMPORTE) for r in got] == [
        (None, 1, "SALIDA", "S", "RETIRO", D("100.00")), (None, 1, "SALIDA", "S", "RETIRO", D("100.00")),
        (None, 2, "ENTRADA", "S", "DEPOSITO", D("100.00")), (None, 6, " ", "D", None, None)]


def test_control_totals_compare(spark):
    schema = "dw_fechacarga date, monto decimal(18,2), n int"
    left = spark.createDataFrame([(WEEKS[0], D("1.00"), None), (WEEKS[0], D("1.00"), None), (WEEKS[1], D("2.00"), 4)], schema)
    right = spark.createDataFrame([(WEEKS[0], D("1.00"), 3), (WEEKS[1], D("2.00"), 4)], schema)
    got = quality.control_totals_compare(left, right, "dw_fechacarga").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (WEEKS[0], "MONTO", D("2.00"), D("1.00"), D("1.00")), (WEEKS[0], "QTY", D("2.00"), D("1.00"), D("1.00")),
        (WEEKS[0], "N", None, D("3.00"), None)], key=str)


def test_posting_payments_twice_changes_nothing_more(spark):
    instalment = lambda n, state, due, amount: (
        "2024-0000001", n, state, due, D(amount), "PROPIA", "C1", 2, D("300.00"), D("200.00"), *[None] * 6)
    schedule = frame(spark, "loan_schedule", [
        instalment(1, 1, dt.date(2024, 1, 1), "50.00"), instalment(2, 2, dt.date(2024, 2, 1), "100.00"),
        instalment(3, 0, dt.date(2024, 9, 1), "100.00"), instalment(4, 0, dt.date(2024, 10, 1), "100.00")])
    pay = lambda n, amount, day: (2024, 1, n, dt.date(2024, 2, day), D(amount))
    payments = frame(spark, "instalment_payments", [
        pay(1, "50.00", 1), pay(2, "60.00", 1), pay(2, "60.00", 1), pay(2, "40.00", 2), pay(3, "100.00", 3),
        pay(4, "1.00", 3), pay(9, "5.00", 3)])
    once = runoff.post_instalment_payments(schedule, payments, "2024-06-30")
    twice = runoff.post_instalment_payments(once, payments, "2024-06-30")
    for result in (once, twice):
        assert sorted((r.n, r.estado, r.saldo_sbs, r.totalcapitalvencido_sbs, r.nrocuotasatrasadas)
                      for r in result.collect()) == [
            (n, s, D("100.00"), D("100.00"), 1) for n, s in ((1, 1), (2, 1), (3, 1), (4, 2))]


def test_overdue_loan_names_the_smallest_member_code_of_any_instalment(spark):
    row = lambda n, state, member: ("L", n, state, dt.date(2024, 1, n), D("5.00"), "PROPIA", member, *[None] * 9)
    rows = [row(1, 1, "C1"), row(2, 0, "C2"), row(3, 2, "C3")]
    got = runoff.overdue_loans(frame(spark, "loan_schedule", rows), "2024-01-31").collect()
    assert [tuple(r) for r in got] == [("L", "C1", 2, D("10.00"), 29)]


def test_the_support_table_names_the_excluded_users(spark, sf001):
    support = lambda *keys: spark.createDataFrame([(k, "Dinero fresco") for k in keys] + [("WEBAPP", "Otro")],
                                                  "key string, comentario string")
    every = jobs.fresh_money_report(spark, sf001, excluded_users=[]).collect()
    users = sorted({r.CODIGOUSUARIO for r in every})
    left = jobs.fresh_money_report(spark, sf001, support=support(*users[:3])).collect()
    assert {r.CODIGOUSUARIO for r in left} == set(users[3:])
    assert jobs.fresh_money_report(spark, sf001, support=support(users[0], None)).count() == 0
