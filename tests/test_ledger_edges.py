"""Reference-data loads and sequential keys on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cooplens.operators.relational import sequential_ids


def test_sequential_ids_are_gap_free_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    for parts in (1, 3, 17):
        ids = sequential_ids(df.repartition(parts), ["k"], "id", start=10)
        rows = ids.collect()
        assert sorted(r.id for r in rows) == list(range(11, 5011))
        assert all(r.id == r.k + 11 for r in rows)


def test_code_text_takes_the_smallest_text_of_a_repeated_code(spark):
    from cooplens.operators import relational

    codes = spark.createDataFrame([(21, 1, "Efectivo "), (21, 1, "Caja"), (21, 2, None), (21, 4, "Tab\t ")],
                                  "tblcodtab int, tblcodarg int, tbldescri string")
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "formapago int")
    got = relational.with_code_text(df, codes, 21, "formapago", "t", rstrip=True)
    assert sorted((r.formapago, r.t) for r in got.collect()) == [
        (1, "Caja"), (2, None), (3, None), (4, "Tab\t")]


def test_update_where_changes_only_rows_whose_test_is_true(spark):
    from cooplens.operators.relational import stamped, update_where

    df = spark.createDataFrame([("a", 1, 10), ("b", None, 20), ("c", 3, 30)],
                               "k string, flag int, v int")
    out = update_where(df, {"v": 0, "k": F.upper("k")}, F.col("flag") > 1)
    assert sorted(tuple(r) for r in out.collect()) == [("C", 3, 0), ("a", 1, 10), ("b", None, 20)]
    everything = update_where(df, {"v": F.col("v") + 1})
    assert sorted(r.v for r in everything.collect()) == [11, 21, 31]
    with_date = stamped(df, Estado=1, FechaActualizacion=dt.date(2024, 6, 30))
    assert with_date.columns == ["k", "flag", "v", "Estado", "FechaActualizacion"]
    assert {r.FechaActualizacion for r in with_date.collect()} == {dt.date(2024, 6, 30)}
