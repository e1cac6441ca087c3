"""Lending KPIs on hand-built loans (made-up members and amounts)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from builders import frame
from cooplens.plans import lending

SNAP = dt.date(2024, 3, 3)


def loan(code, socio, amount, day, rate, currency="SOLES"):
    return (code, socio, "CONSUMO", currency, D(amount), day, None if rate is None else D(rate), SNAP)


def member(code, joined, situacion=1):
    return (f"P{code}", code, joined, situacion, "HABIL", 1, "AGENCIA 1", SNAP)


def test_month_to_date_ticket_and_rate(spark):
    loans = frame(spark, "loans", [
        loan("2024-0000001", "S1", "100.00", dt.date(2024, 1, 30), "0.1000"),
        loan("2024-0000002", "S1", "300.00", dt.date(2024, 1, 30), "0.2000"),
        loan("2024-0000003", "S1", "200.00", dt.date(2024, 1, 31), None),
        loan("2024-0000004", "S1", "50.00", dt.date(2024, 2, 1), "0.0500"),
    ])
    metrics = lending.month_to_date_metrics(lending.daily_disbursements(loans, SNAP))
    got = {r.Fecha: (r.ticket_ponderado, r.monto_por_tasa) for r in metrics.collect()}
    assert got[dt.date(2024, 1, 30)] == (D("200.000000"), D("0.175000"))
    assert got[dt.date(2024, 1, 31)] == (D("200.000000"), D("0.116667"))
    assert got[dt.date(2024, 2, 1)] == (D("50.000000"), D("0.050000"))


def test_new_member_flag_clamps_to_month_end_and_has_no_lower_bound(spark):
    loans = frame(spark, "loans", [
        loan("L1", "S1", "10.00", dt.date(2023, 8, 1), None),
        loan("L2", "S1", "10.00", dt.date(2024, 2, 29), None),
        loan("L3", "S1", "10.00", dt.date(2024, 3, 1), None),
        loan("L4", "UNKNOWN", "10.00", dt.date(2024, 3, 1), None),
    ])
    members = frame(spark, "members", [member("S1", dt.date(2023, 8, 31))])
    flags = {r.codigosolicitud: (r.NuevoSocio, r.DiasRestantes)
             for r in lending.flag_new_member_loans(loans, members, SNAP).collect()}
    assert flags == {"L1": ("Si", 212), "L2": ("Si", 0), "L3": ("No", -1), "L4": ("No", None)}


def test_share_has_no_row_for_days_without_new_members(spark):
    loans = frame(spark, "loans", [
        loan("L1", "NEW", "30.00", dt.date(2024, 2, 1), None),
        loan("L2", "OLD", "70.00", dt.date(2024, 2, 1), None),
        loan("L3", "OLD", "70.00", dt.date(2024, 2, 2), None),
    ])
    members = frame(spark, "members", [member("NEW", dt.date(2024, 1, 15)),
                                       member("OLD", dt.date(2010, 1, 15))])
    flagged = lending.flag_new_member_loans(loans, members, SNAP)
    share = {r.Fecha: r.desembolsosNuevosSocios
             for r in lending.new_member_share(flagged, SNAP).collect()}
    assert share == {dt.date(2024, 2, 1): D("0.300000")}
