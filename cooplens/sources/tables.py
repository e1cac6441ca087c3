"""Reading the warehouse tables.

Tables are Parquet datasets named after the entity (``movements``,
``accounts`` ...).  A dataset may be a single file ``<name>.parquet`` or a
folder partitioned by its load date; both are read through the same
call, with the declared schema so that a type drift fails the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cooplens.schemas import REFERENCE_DDL, SOURCE_DDL, ddl_schema, source_schema


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` its columns are checked against the
    declared schema (missing or mistyped columns raise at read time)."""
    reader = spark.read
    if declared and name in SOURCE_DDL:
        reader = reader.schema(source_schema(name))
    elif declared and name in REFERENCE_DDL:
        reader = reader.schema(ddl_schema(REFERENCE_DDL[name]))
    return reader.parquet(table_path(folder, name))
