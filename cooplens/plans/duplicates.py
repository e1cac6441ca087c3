"""People who are registered more than once, in spite of typing errors.

Two records match when their documents differ in one place at most and their
names in two characters at most.  Documents like that are equal once the same
place is masked, so every record joins one block per place of its document.  Most
blocks are tiny.  A document that very many records share, such as a filler,
gives a large one; there records must share a piece of their names as well: of a
name cut in three, two errors leave one piece whole, moved by two places at most.
So all matches are found, and no block has to compare all of its pairs.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.operators.graph import connected_components
from cooplens.operators.relational import latest_snapshot, snapshot
from cooplens.session import ensure_checkpoint_dir

#: Characters that may be inserted, deleted or replaced between two names.
NAME_ERRORS = 2
#: Records of a block beyond which names take part in the blocking.
LARGE_BLOCK = 200
MASK = "\x00"
ACCENTED, PLAIN = "ÁÀÂÄÃÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ", "AAAAAEEEEIIIIOOOOOUUUUNC"


def plain_name(name: str | Column) -> Column:
    """A name in upper case without accents, with single blanks and none around it."""
    return F.trim(F.regexp_replace(F.translate(F.upper(name), ACCENTED, PLAIN), r"\s+", " "))


def register(persons: DataFrame) -> DataFrame:
    """``codigopersona``, ``nombre`` and ``documento`` of the latest snapshot."""
    rows = snapshot(persons.select("codigopersona", "nombrecompleto", "numerodocumentoid", "dw_fechacarga"),
                    latest_snapshot(persons), ["codigopersona"])
    return rows.select("codigopersona", plain_name("nombrecompleto").alias("nombre"),
                       F.col("numerodocumentoid").alias("documento"))


def _masked(document: Column) -> Column:
    """The document once for each place, with that place masked."""
    places = F.sequence(F.lit(1), F.greatest(F.length(document), F.lit(1)))
    return F.transform(places, lambda i: F.concat(
        F.substring(document, F.lit(1), i - 1), F.lit(MASK), F.substring(document, i + 1, F.length(document))))


def _name_pieces(name: Column, moved: bool) -> Column:
    """The parts of a name, marked with the name's length and their number; ``moved``, those
    that a name with few errors may have instead."""
    parts, errors = NAME_ERRORS + 1, range(-NAME_ERRORS, NAME_ERRORS + 1)
    cuts = product(errors, range(parts), errors) if moved else [(0, i, 0) for i in range(parts)]
    options = F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("part"), F.lit(c).alias("shift"))
                        for a, b, c in cuts])

    def piece(o: Column) -> Column:
        size = F.length(name) + o.longer
        begin = F.floor(size * o.part / parts).cast("int")
        length = F.floor(size * (o.part + 1) / parts).cast("int") - begin
        text = F.when((length > 0) & (begin + o["shift"] >= 0), F.substring(name, begin + o["shift"] + 1, length))
        return F.concat_ws(":", size, o.part, F.when(length <= 0, "").otherwise(text))

    return F.array_distinct(F.transform(options, piece))


def matching_records(records: DataFrame, large_block: int = LARGE_BLOCK) -> DataFrame:
    """Pairs ``a``, ``b`` of matching records (``codigopersona``, ``nombre``, ``documento``)."""
    ensure_checkpoint_dir(records.sparkSession)
    keyed = records.select("*", F.explode(_masked(F.col("documento"))).alias("clave")).checkpoint()
    large = keyed.groupBy("clave").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > large_block).select("clave")
    side = lambda df, name: df.select("bloque", F.struct("codigopersona", "nombre").alias(name))
    small = keyed.join(large, "clave", "left_anti").withColumn("bloque", F.struct("clave", F.lit("").alias("parte")))
    parts = lambda moved: keyed.join(large, "clave", "left_semi").select(
        "clave", "codigopersona", "nombre", F.explode(_name_pieces(F.col("nombre"), moved)).alias("parte")
    ).withColumn("bloque", F.struct("clave", "parte"))
    pairs = (side(small, "x").join(side(small, "y"), "bloque")
             .unionByName(side(parts(False), "x").join(side(parts(True), "y"), "bloque")))
    near = F.levenshtein("x.nombre", "y.nombre", NAME_ERRORS).between(0, NAME_ERRORS)
    return (pairs.where((F.col("x.codigopersona") != F.col("y.codigopersona")) & near)
            .select(F.least("x.codigopersona", "y.codigopersona").alias("a"),
                    F.greatest("x.codigopersona", "y.codigopersona").alias("b")).distinct())


def duplicate_members(records: DataFrame, large_block: int = LARGE_BLOCK) -> DataFrame:
    """The records of people with several: ``codigopersona``, ``Grupo`` and ``Registros``.

    ``records`` is a :func:`register`.  ``Grupo`` is the first code of the group and
    ``Registros`` its size.  Records that agree in name and document are compared as one.
    """
    ensure_checkpoint_dir(records.sparkSession)
    alike = (records.groupBy("nombre", "documento").agg(F.min("codigopersona").alias("codigopersona"))).checkpoint()
    groups = connected_components(matching_records(alike, large_block)).select(
        F.col("node").alias("_primero"), "component")
    first = alike.select(F.struct("nombre", "documento").alias("_persona"), F.col("codigopersona").alias("_primero"))
    rows = (records.join(first, F.struct("nombre", "documento").eqNullSafe(F.col("_persona")))
            .join(groups, "_primero", "left")
            .select("codigopersona", F.coalesce("component", "_primero").alias("Grupo")).checkpoint())
    sizes = rows.groupBy("Grupo").agg(F.count(F.lit(1)).alias("Registros")).where("Registros > 1")
    return rows.join(sizes, "Grupo").select("codigopersona", "Grupo", "Registros")
