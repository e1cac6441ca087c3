"""Membership report on hand-built members (made-up people)."""

from __future__ import annotations

import datetime as dt

from builders import CODES, frame, person
from cooplens.plans import members

AS_OF = dt.date(2024, 1, 30)


def test_leaver_who_joined_after_since_is_in_both_sets(spark):
    persons = frame(spark, "persons", [
        person("P1", "C1", situacion=3, fechaingreso=dt.datetime(2023, 1, 1), dw_fechacarga=AS_OF)])
    mem = frame(spark, "members", [("P1", "C1", dt.date(2023, 1, 1), 3, "RETIRADO", 1, "AG 1", AS_OF)])
    res = frame(spark, "resignations", [("P1", dt.date(2023, 3, 1), "U1", 2),
                                        ("P1", None, "U1", 3)])
    rows = members.member_lifecycle(persons, mem, res, AS_OF).collect()
    got = sorted((r.ESTADOCIP, r.DIASDURACION, r.SEXO, r.EDAD, r.FECHA) for r in rows)
    assert got == [("ACTIVO", 394, "Sin informacion", "Sin informacion", dt.date(2023, 1, 1)),
                   ("RETIRADO", 59, "Sin informacion", "Sin informacion", dt.date(2023, 3, 1))]
    basic = members.member_lifecycle(persons, mem, res, AS_OF, basic=True)
    assert len(basic.columns) == 16 and basic.first().SEXO is None


def test_status_history_merges_across_a_missing_snapshot(spark):
    def m(day, situacion):
        return ("P1", "C1", dt.date(2020, 1, 1), situacion, "", 1, "AG", day)
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(5)]
    rows = [m(weeks[0], 1), m(weeks[1], 1), m(weeks[3], 1), m(weeks[4], 3), m(weeks[4], 1)]
    hist = members.member_status_history(frame(spark, "members", rows)).orderBy("Desde").collect()
    assert [(r.Situacion, r.Desde, r.Hasta, r.Snapshots, r.Vigente) for r in hist] == [
        (1, weeks[0], weeks[3], 3, False), (3, weeks[4], weeks[4], 1, True)]


def test_resignation_status_has_a_row_per_member_state_and_described_request(spark):
    persons = frame(spark, "persons", [person(p, c, dw_fechacarga=AS_OF, codigoagencia=b) for p, c, b in [
        ("P1", "C1", 1), ("P2", "C2", 12), ("P3", None, 1), ("P4", "C4", 1), ("P5", "C5", 1)]])
    before = AS_OF - dt.timedelta(days=7)
    member = lambda p, s, text, day: (p, "C", dt.date(2020, 1, 1), s, text, 1, "AG", day)
    mem = frame(spark, "members", [
        member("P1", 1, "HABIL", before), member("P1", 2, "INHABIL", AS_OF), member("P1", 7, "EXCLUIDO", AS_OF),
        member("P2", 1, "HABIL", AS_OF), member("P3", 1, "HABIL", AS_OF), member("P4", 1, "HABIL", AS_OF),
        member("P5", 7, "EXCLUIDO", AS_OF)])
    res = frame(spark, "resignations", [(p, None, "U", s) for p, s in [
        ("P1", 2), ("P1", 2), ("P1", 99), ("P2", 2), ("P3", 2), ("P4", 99), ("P5", 2)]])
    rows = members.resignation_status(persons, mem, res, frame(spark, "codes", CODES), AS_OF).collect()
    assert sorted((r.CODIGOPERSONA, r.ESTADOCIP, r.ESTADORENUNCIA) for r in rows) == [
        ("P1", "HABIL", "APROBADA"), ("P1", "INHABIL", "APROBADA")]
