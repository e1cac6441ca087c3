"""Loading delivered files into the warehouse fact and snapshot tables.

Raw movement files are read with the declared schema (a type drift fails
the load), validated, deduplicated and written partitioned by accounting
date.  Rejected rows go to a quarantine table with the first rule they
break.  A rerun of a load date replaces all rows of that load in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooplens.operators.relational import distinct_rows
from cooplens.schemas import SOURCE_DDL, source_schema
from cooplens.sources.sinks import LoadedTable, write_partitions

QUARANTINE_DDL = "numerocaja BIGINT, numerocuenta STRING, dw_fechacarga DATE, Motivo STRING"


def movement_rules() -> list[tuple[str, F.Column]]:
    """Validation rules of the movement feed, in the order they are checked."""
    return [
        ("SIN_CUENTA", F.col("numerocuenta").isNull() | (F.trim(F.col("numerocuenta")) == "")),
        ("SIN_CAJA", F.col("numerocaja").isNull()),
        ("SIN_FECHA", F.col("fechausuario").isNull() | F.col("fechamovimiento").isNull()
         | F.col("dw_fechacarga").isNull()),
        ("IMPORTE", F.col("importe1").isNull() | (F.col("importe1") < 0)),
        ("TIPO", F.col("tipomovimiento").isNull() | ~F.col("tipomovimiento").between(1, 8)),
    ]


def read_movement_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read delivered movement Parquet files with the declared schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(source_schema("movements")).parquet(*paths)


def _first_broken_rule() -> F.Column:
    expr = None
    for name, broken in movement_rules():
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


def _invalid() -> F.Column:
    """True when a row breaks the fact table's own rules (its columns must be
    present, the amount non-negative and the type one of 1 to 8)."""
    return (F.col("numerocuenta").isNull() | F.col("numerocaja").isNull()
            | F.col("fechausuario").isNull() | F.col("fechamovimiento").isNull()
            | F.col("dw_fechacarga").isNull() | F.col("importe1").isNull()
            | (F.col("importe1") < 0) | F.col("tipomovimiento").isNull()
            | ~F.col("tipomovimiento").between(1, 8))


def valid_movements(raw: DataFrame) -> DataFrame:
    """Valid delivered rows with exact repeats removed, columns unchanged."""
    return distinct_rows(raw.where(~_invalid()))


def movement_quarantine(raw: DataFrame) -> DataFrame:
    """Distinct delivered rows that break a rule, with the first rule broken."""
    return (raw.withColumn("Motivo", _first_broken_rule())
            .where(F.col("Motivo").isNotNull()).distinct()
            .select("numerocaja", "numerocuenta", "dw_fechacarga", "Motivo"))


def clustered_for_write(rows: DataFrame, parts: list[str], tie: str) -> DataFrame:
    """Rows range-partitioned on the output partition columns plus a
    fine-grained column, into ``spark.sql.shuffle.partitions`` tasks.

    Each task then writes a contiguous run of output partitions, so small
    partitions (late loads) share a task and few files, while a large one
    (a day's on-time load) is split across several tasks instead of
    landing in one.  The explicit task count keeps adaptive execution
    from coalescing the write into a single task.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, *parts, tie)


def movement_fact(spark: SparkSession, path: str) -> LoadedTable:
    """The movement fact, replaced by load date."""
    return LoadedTable(spark, path, SOURCE_DDL["movements"], "dw_fechacarga")


def quarantine_table(spark: SparkSession, path: str) -> LoadedTable:
    """The rejected movement rows, replaced by load date."""
    return LoadedTable(spark, path, QUARANTINE_DDL, "dw_fechacarga")


def ingest_movements(raw: DataFrame, fact: LoadedTable, quarantine: LoadedTable) -> None:
    """Load a delivery: valid rows to the fact, rejected rows to the quarantine.

    Both replace the load dates of the delivery as a whole.  The fact is
    partitioned by accounting date, and its files are sorted by entry time, so
    that reports over a few days read few row groups.
    """
    loads = raw.select("dw_fechacarga").distinct()
    rows = valid_movements(raw).withColumn("fecha", F.to_date("fechamovimiento"))
    rows = clustered_for_write(rows, ["fecha"], "fechausuario").sortWithinPartitions("fecha", "fechausuario")
    fact.replace(rows, loads, ["fecha"])
    rejected = movement_quarantine(raw).withColumn("regla", F.col("Motivo"))
    quarantine.replace(rejected, loads, ["regla"])


def account_snapshot_rows(accounts: DataFrame) -> DataFrame:
    """Distinct snapshot rows with a key and a load date."""
    return accounts.where(F.col("numerocuenta").isNotNull()
                          & F.col("dw_fechacarga").isNotNull()).distinct()


def load_account_snapshots(accounts: DataFrame, path: str) -> DataFrame:
    """Write weekly account snapshots partitioned by load date; reloading a date
    replaces only that partition.  Returns the loaded rows."""
    rows = account_snapshot_rows(accounts)
    write_partitions(clustered_for_write(rows, ["dw_fechacarga"], "numerocuenta"), path,
                     ["dw_fechacarga"])
    return rows


INGEST_MOVEMENTS_SQL = """
SELECT DISTINCT * FROM movements
WHERE numerocuenta IS NOT NULL AND numerocaja IS NOT NULL AND fechausuario IS NOT NULL
  AND fechamovimiento IS NOT NULL AND dw_fechacarga IS NOT NULL AND importe1 IS NOT NULL
  AND importe1 >= 0 AND tipomovimiento BETWEEN 1 AND 8
"""

MOVEMENT_QUARANTINE_SQL = """
SELECT numerocaja, numerocuenta, dw_fechacarga, Motivo FROM (
  SELECT *, CASE WHEN numerocuenta IS NULL OR trim(numerocuenta) = '' THEN 'SIN_CUENTA'
                 WHEN numerocaja IS NULL THEN 'SIN_CAJA'
                 WHEN fechausuario IS NULL OR fechamovimiento IS NULL OR dw_fechacarga IS NULL THEN 'SIN_FECHA'
                 WHEN importe1 IS NULL OR importe1 < 0 THEN 'IMPORTE'
                 WHEN tipomovimiento IS NULL OR tipomovimiento NOT BETWEEN 1 AND 8 THEN 'TIPO' END AS Motivo
  FROM (SELECT DISTINCT * FROM movements))
WHERE Motivo IS NOT NULL
"""

LOAD_ACCOUNT_SNAPSHOTS_SQL = """
SELECT DISTINCT * FROM accounts WHERE numerocuenta IS NOT NULL AND dw_fechacarga IS NOT NULL
"""
