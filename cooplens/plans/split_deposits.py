"""Cash deposits split into smaller ones that reach the reporting limit together.

A deposit's series is the shortest run of deposits from it on that adds up to the
limit.  On the scale of an account's running total that is a look-up: which total is the
first to reach the limit counted from here?  Totals and wanted totals are sorted
together, so one pass answers it for all deposits.

An account is searched from its oldest deposit on, and after a find the search
goes on behind it.  So every series that counts points to the next one that
would be looked at, and the result is what can be reached from the first.  The
pointers are followed in doubling steps, which takes few passes for an account of
any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooplens.operators.running import BLOCK_ROWS, in_blocks, inside_block, with_earlier_blocks

KEY = "numerocuenta"
CASH = 1


def _series(movements: DataFrame, limit: float, days: int, block_rows: int) -> DataFrame:
    """Every deposit below the limit by its place ``_n``, with the end ``_hasta`` of its series,
    and whether it counts (``_vale``)."""
    amount = F.col("importe1")
    deposits = movements.where(
        (F.col("estado") == 1) & (F.col("tipomovimiento") % 2 != 0) & (F.col("formapago") == CASH)
        & (amount > 0) & (amount < limit)).select(KEY, "fechausuario", "numerocaja", "importe1").dropDuplicates(["numerocaja"])
    rows = in_blocks(deposits, KEY, ["fechausuario", "numerocaja"], block_rows)
    rows = with_earlier_blocks(rows.withColumn("_suma", F.sum("importe1").over(inside_block(KEY))), KEY,
                               {"_total": F.sum("importe1")}, {"_antes": F.sum("_total")})
    total = (F.coalesce("_antes", F.lit(0)) + F.col("_suma")).cast("decimal(28,2)")
    own = F.struct("_n", "fechausuario", "numerocaja", total.alias("total"))
    begun = (total - amount).cast("decimal(28,2)")
    no_one = F.lit(None).cast(rows.select(own.alias("s")).schema["s"].dataType)
    # A wanted total comes before an equal one that is reached.
    points = rows.select(KEY, F.explode(F.array(
        F.struct(total.alias("valor"), F.lit(1).alias("orden"), own.alias("fin"), no_one.alias("inicio"), begun.alias("desde")),
        F.struct((begun + F.lit(limit).cast("decimal(18,2)")).cast("decimal(28,2)").alias("valor"), F.lit(0).alias("orden"),
                 no_one.alias("fin"), own.alias("inicio"), begun.alias("desde")))).alias("p")).select(KEY, "p.*")
    merged = in_blocks(points, KEY, ["valor", "orden"], block_rows)
    merged = merged.withColumn("_aqui", F.last("fin", ignorenulls=True).over(inside_block(KEY, backwards=True)))
    merged = with_earlier_blocks(
        merged, KEY, {"_fin1": F.min_by("fin", F.when(F.col("fin").isNotNull(), F.col("_n")))},
        {"_luego": F.last("_fin1", ignorenulls=True)}, later=True)
    end = F.coalesce("_aqui", "_luego")
    found = merged.where("inicio IS NOT NULL").select(KEY, "inicio", "desde", end.alias("fin"))
    lasts = F.datediff(F.to_date("fin.fechausuario"), F.to_date("inicio.fechausuario"))
    return found.select(
        KEY, F.col("inicio._n").alias("_n"), F.col("fin._n").alias("_hasta"),
        F.coalesce(lasts < days, F.lit(False)).alias("_vale"), F.col("inicio.numerocaja").alias("Primero"),
        F.col("inicio.fechausuario").alias("Inicio"), F.col("fin.fechausuario").alias("Fin"),
        (F.col("fin._n") - F.col("inicio._n") + 1).alias("Depositos"),
        (F.col("fin.total") - F.col("desde")).cast("decimal(28,2)").alias("Importe"))


def _reached(first: DataFrame, pointers: DataFrame) -> DataFrame:
    """All ``_n`` that pointers (``_n`` to ``_otro``) lead to from those in ``first``."""
    reached = first.checkpoint()
    while True:
        there = reached.join(pointers, "_n").select(F.col("_otro").alias("_n")).checkpoint()
        if there.isEmpty():
            return reached
        # What was reached lies within a distance that doubles, so nothing is reached twice.
        reached = reached.unionByName(there).checkpoint()
        beyond = pointers.select(F.col("_n").alias("_otro"), F.col("_otro").alias("_lejos"))
        pointers = pointers.join(beyond, "_otro").select("_n", F.col("_lejos").alias("_otro")).checkpoint()


def split_deposit_patterns(movements: DataFrame, limit: float = 10_000, days: int = 7,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Series of cash deposits, each below ``limit``, that reach it in less than ``days`` days.

    No deposit is in two series.  An account with any share of all deposits is
    spread over many tasks.
    """
    series = _series(movements, limit, days, block_rows).checkpoint()
    blocks = series.withColumn("_bloque", F.floor(F.col("_n") / block_rows))
    counting = F.when(F.col("_vale"), F.col("_n"))
    blocks = blocks.withColumn("_aqui", F.min(counting).over(inside_block(KEY, backwards=True)))
    blocks = with_earlier_blocks(blocks, KEY, {"_primera": F.min(counting)}, {"_luego": F.min("_primera")}, later=True)
    following = blocks.select(KEY, F.col("_n").alias("_lugar"), F.coalesce("_aqui", "_luego").alias("_otro"))
    counted = series.where("_vale")
    pointers = (counted.select(KEY, "_n", (F.col("_hasta") + 1).alias("_lugar"))
                .join(following.where("_otro IS NOT NULL"), [KEY, "_lugar"]).select("_n", "_otro").checkpoint())
    found = _reached(counted.groupBy(KEY).agg(F.min("_n").alias("_n")).select("_n"), pointers)
    return counted.join(found, "_n").select(KEY, "Primero", "Inicio", "Fin", "Depositos", "Importe")
