"""Comparing the distribution of money and rate columns between successive loads.

A load in wrong units, without a branch or with shifted values can keep its row
count.  So every load is reduced once to a small quantile sketch per column,
which is stored.  Later runs read only loads that have none yet, and
compare loads by their sketches.  Sketches of several loads can be merged
(``kll_merge_agg_double``), for instance to a month's.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOAD = "dw_fechacarga"
KEYS = ("TableName", "ColumnsName", "Fecha")

#: Size of a sketch (about 27 KB).  Ranks are off by less than 0.2% of the values in 99
#: of 100 sketches, and loads with fewer values than this are kept exactly.
SKETCH_SIZE = 2048

#: Steps in which two distributions are compared.
STEPS = 400


def load_summaries(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``KEYS``, ``Filas``, ``Nulos`` and the sketch ``Resumen`` of each load and column.

    A load without values has no sketch.  Repeated rows count.  Rows without a load
    date belong to no load.
    """
    measures = [F.struct(F.lit(c.lower()).alias("ColumnsName"), F.count(F.lit(1)).alias("Filas"),
                         F.count_if(F.col(c).isNull()).alias("Nulos"),
                         F.when(F.count(c) > 0, F.kll_sketch_agg_double(
                             F.col(c).cast("double"), F.lit(SKETCH_SIZE)))
                         .alias("Resumen")).alias(c) for c in columns]
    return (df.where(F.col(LOAD).isNotNull()).groupBy(F.col(LOAD).alias("Fecha")).agg(*measures)
            .select("Fecha", F.explode(F.array(*columns)).alias("m"))
            .select(F.lit(table.lower()).alias("TableName"), "m.ColumnsName", "Fecha",
                    "m.Filas", "m.Nulos", "m.Resumen"))


def record_summaries(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
                     path: str) -> None:
    """Store summaries of the loads that the history at ``path`` lacks, in one write.

    ``tables`` gives the rows and the columns to watch by table name.  A load is
    known by its date; one that is known is not read again.
    """
    try:
        # One row per table and load date.
        known = spark.read.parquet(path).select("TableName", "Fecha").distinct().collect()
    except AnalysisException:
        known = []
    parts = []
    for table, (df, columns) in tables.items():
        dates = [r.Fecha for r in known if r.TableName == table.lower()]
        parts.append(load_summaries(df.where(~F.col(LOAD).isin(dates)) if dates else df, table, columns))
    reduce(DataFrame.unionByName, parts).write.mode("append").parquet(path)


def drift(summaries: DataFrame) -> DataFrame:
    """``KEYS``, ``Filas``, ``Nulos``, ``Mediana`` and ``Distancia`` of each load.

    ``Distancia`` is the largest difference, over all amounts, between the shares of
    values up to that amount in this load and in the load before.  Each load is
    taken as the values at :data:`STEPS` equal steps of its sketch, so it is off by
    less than one step and the ranks' own errors, under 0.01 in all.  It is
    NULL for the first load and where one of the two has no values.
    """
    by_load = Window.partitionBy("TableName", "ColumnsName").orderBy("Fecha")
    following = summaries.select(*KEYS, F.lead("Fecha").over(by_load).alias("Siguiente"))
    filled = summaries.where("Resumen IS NOT NULL")
    steps = F.array(*[F.lit((i + 1) / STEPS) for i in range(STEPS)])
    # A load's values count upwards for itself and downwards for the load after it.
    sides = F.array(F.struct(F.col("Fecha").alias("f"), F.lit(1).alias("lado")),
                    F.struct(F.col("Siguiente").alias("f"), F.lit(-1).alias("lado")))
    values = (filled.join(following, list(KEYS))
              .select("TableName", "ColumnsName", F.explode(sides).alias("s"),
                      F.kll_sketch_get_quantile_double("Resumen", steps).alias("valores"))
              .where("s.f IS NOT NULL")
              .select("TableName", "ColumnsName", F.col("s.f").alias("Fecha"), "s.lado",
                      F.explode("valores").alias("valor")))
    up_to = Window.partitionBy(*KEYS).orderBy("valor")
    apart = (values.groupBy(*KEYS, "valor")
             .agg(F.sum("lado").alias("paso"), F.max("lado").alias("este"), F.min("lado").alias("otro"))
             .withColumn("suma", F.sum("paso").over(up_to))
             .groupBy(*KEYS).agg((F.max(F.abs("suma")) / STEPS).alias("Distancia"),
                                 F.max("este").alias("este"), F.min("otro").alias("otro"))
             .where("este = 1 AND otro = -1").drop("este", "otro"))
    middle = filled.select(*KEYS, F.kll_sketch_get_quantile_double("Resumen", F.lit(0.5))
                           .cast("decimal(20,4)").alias("Mediana"))
    return (summaries.select(*KEYS, "Filas", "Nulos").join(middle, list(KEYS), "left")
            .join(apart, list(KEYS), "left"))
