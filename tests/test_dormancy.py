"""Accounts that fall silent: alerts over made-up movements, against a plain loop."""

from __future__ import annotations

import datetime as dt
import os
import random

from builders import frame, movement
from cooplens.streaming import dormancy
from cooplens.streaming.movements import read_movement_stream

FIRST = dt.datetime(2024, 1, 1, 9)


def on_day(account, day, **changes):
    return movement(day, FIRST + dt.timedelta(days=day), numerocuenta=account, **changes)


def plain_periods(rows, days):
    seen = {}
    for account, day in rows:
        seen.setdefault(account, set()).add(day)
    latest = max(day for _, day in rows)
    found = set()
    for account, active in seen.items():
        active = sorted(active)
        found |= {(account, a, b) for a, b in zip(active, active[1:]) if b - a > days}
        if latest - active[-1] > days:
            found.add((account, active[-1], None))
    return found


def as_numbers(rows):
    number = lambda day: None if day is None else (day - FIRST.date()).days
    return {(r.numerocuenta, number(r.Desde), number(r.Hasta)) for r in rows}


def test_alerts_add_up_to_the_silences_after_every_batch(spark, scratch):
    """Random order of days, so most movements are late; every batch runs twice, as
    after a stop."""
    chance = random.Random(5)
    rows = [(f"{account}", chance.randrange(200)) for account in range(6) for _ in range(5)]
    chance.shuffle(rows)
    watch = dormancy.watch_into(scratch, 20)
    for number in range(5):
        batch = rows[number * 6:number * 6 + 6]
        made = frame(spark, "movements", [on_day(*row) for row in batch + batch[:2]])
        watch(made, number)
        watch(made, number)
        standing = dormancy.standing_alerts(spark, scratch).collect()
        assert as_numbers(standing) == plain_periods(rows[:number * 6 + 6], 20)
        assert len(standing) == len(as_numbers(standing))


def test_silence_alone_raises_an_alert_that_movements_close_or_withdraw(spark, scratch):
    watch = dormancy.watch_into(scratch, 30)
    batches = [[on_day("a", 0), on_day("b", 0)],
               [on_day("b", 31), on_day("b", 10)],
               [on_day("a", 40), on_day("a", 35, estado=0), on_day(None, 300)],
               [on_day("a", 20)], []]
    for number, rows in enumerate(batches):
        watch(frame(spark, "movements", rows), number)
    alerts = sorted((r._lote, r.numerocuenta, r.Aviso, (r.Desde - FIRST.date()).days)
                    for r in dormancy.read_alerts(spark, scratch).collect())
    assert alerts == [(1, "a", "SILENCIO", 0), (2, "a", "CERRADO", 0), (3, "a", "RETIRADO", 0)]
    assert dormancy.standing_alerts(spark, scratch).collect() == []


def test_a_restarted_stream_repeats_no_alert(spark, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")

    def load(rows):
        frame(spark, "movements", rows).coalesce(1).write.mode("append").parquet(landing)
        stream = read_movement_stream(spark, landing)
        dormancy.watch_accounts(stream, out, os.path.join(scratch, "progress")).awaitTermination()
        return dormancy.read_alerts(spark, out).count()

    assert load([on_day("a", 0), on_day("b", 50)]) == 1
    assert load([on_day("b", 51)]) == 1
    assert load([on_day("b", 200)]) == 2
