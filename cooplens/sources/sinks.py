"""Writing report and warehouse tables.

Parquet folders cannot be updated in place, so every table that is
"replaced" or "updated" is written as a new *version* folder and becomes
current only when a commit record is appended to the table's version
log.  A run that stops midway leaves an uncommitted folder that readers
never see, and the previous version stays readable throughout (a job can
read version *n* while writing *n+1*).  Only Spark's own readers and
writers are used, so the same code works on any file system.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cooplens.functions.expressions import ntz_literal

VERSION_LOG = "_versions"


class VersionedTable:
    """A Parquet table published as immutable, numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/{VERSION_LOG}")
        except AnalysisException:
            return None

    def current(self) -> tuple[int, str] | None:
        """``(version, folder)`` of the committed version, or ``None``."""
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "folder").first()
        return None if row is None else (row[0], row[1])

    def read(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(f"{self.path}/{cur[1]}")

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns the version."""
        cur = self.current()
        version = 1 if cur is None else cur[0] + 1
        folder = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{folder}")
        commit = self.spark.createDataFrame(
            [(version, folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            "version BIGINT, folder STRING, committed_at TIMESTAMP_NTZ")
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/{VERSION_LOG}")
        return version


def publish(df: DataFrame, path: str) -> int:
    """Replace a published report table with ``df`` (a new committed version)."""
    return VersionedTable(df.sparkSession, path).write(df)


def append_once(df: DataFrame, path: str, run_column: str, run_value: object) -> bool:
    """Append ``df`` to a table unless rows of this run are already there.

    The run is identified by ``run_column == run_value`` (e.g. the
    processing timestamp of an audit run), so a retried run appends
    nothing twice.  Returns whether rows were appended.
    """
    spark = df.sparkSession
    value = (ntz_literal(run_value) if isinstance(run_value, dt.datetime)
             else F.lit(run_value))
    try:
        existing = spark.read.parquet(path)
        if existing.where(F.col(run_column) == value).limit(1).count() > 0:
            return False
    except AnalysisException:
        pass
    df.write.mode("append").parquet(path)
    return True


def max_value(spark: SparkSession, path: str, column: str, default: int = 0) -> int:
    """Largest value of a column in a table (``default`` when the table is absent
    or empty), e.g. the last identity value of an audit log."""
    try:
        value = spark.read.parquet(path).agg(F.max(column)).first()[0]
    except AnalysisException:
        return default
    return default if value is None else int(value)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions it contains (dynamic partition overwrite).  Other partitions
    stay untouched, and a failed run leaves the previous files in place."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """``df`` shaped as the table declared by ``ddl``, matching columns by name.

    Names match ignoring case, each value is cast to the declared type and
    a declared column that ``df`` lacks becomes a typed NULL, as an
    ``INSERT INTO t (columns) SELECT ...`` would fill it.  A column of
    ``df`` that the table does not declare is an error.
    """
    from pyspark.sql.types import StructType

    declared = StructType.fromDDL(ddl)
    given = {c.lower(): c for c in df.columns}
    extra = set(given) - {f.name.lower() for f in declared.fields}
    if extra:
        raise ValueError(f"columns not in the target table: {sorted(extra)}")
    return df.select(*[
        (F.col(given[f.name.lower()]) if f.name.lower() in given else F.lit(None))
        .cast(f.dataType).alias(f.name)
        for f in declared.fields])


def append_by_name(df: DataFrame, path: str, ddl: str) -> None:
    """Append ``df`` to the table at ``path`` by column name with declared types."""
    conform(df, ddl).write.mode("append").parquet(path)


class LoadedTable:
    """A Parquet table that is replaced load by load.

    Every delivery is written to a folder of its own, and a log entry per load
    date then makes that folder the date's current one.  A redelivered load so
    replaces all of its earlier rows, also those that it moved to another
    partition or left out, and a run that stops midway changes nothing.
    """

    LOG = "_loads"
    RUN = "corrida"

    def __init__(self, spark: SparkSession, path: str, ddl: str, load_column: str):
        self.spark, self.path, self.ddl = spark, path.rstrip("/"), ddl
        self.load_column = load_column

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.path}/{self.LOG}")
        except AnalysisException:
            return self.spark.createDataFrame([], "load DATE, run STRING, number BIGINT")

    def replace(self, rows: DataFrame, loads: DataFrame, partition_by: list[str]) -> None:
        """Write ``rows`` as the new state of the load dates in the one column of ``loads``."""
        number = (self._log().agg(F.max("number")).first()[0] or 0) + 1
        run = f"r{number:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/{self.RUN}={run}")
        dates = loads.toDF("load").distinct()
        (dates.withColumns({"run": F.lit(run), "number": F.lit(number).cast("bigint")})
         .coalesce(1).write.mode("append").parquet(f"{self.path}/{self.LOG}"))

    def read(self) -> DataFrame:
        """The current rows of all loads."""
        from pyspark.sql.types import StructType

        schema = StructType.fromDDL(self.ddl)
        rows = (self.spark.read.schema(StructType.fromDDL(f"{self.ddl}, {self.RUN} STRING"))
                .parquet(self.path))
        # One row per load date.
        current = F.broadcast(self._log().groupBy("load").agg(F.max_by("run", "number").alias("run")))
        kept = rows.join(current, (rows[self.RUN] == current["run"])
                         & rows[self.load_column].eqNullSafe(current["load"]), "left_semi")
        return kept.select(*schema.fieldNames())


def append_new_keys(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` does not
    hold yet, so rerunning the same batch appends nothing twice.

    The existing keys are anti-joined lazily (the table's files are listed
    when the plan is built, before the new files are written).
    """
    spark = df.sparkSession
    try:
        existing = spark.read.parquet(path).select(*keys)
        df = df.join(existing, [df[k].eqNullSafe(existing[k]) for k in keys], "left_anti")
    except AnalysisException:
        pass
    df.write.mode("append").parquet(path)


def append_changed(df: DataFrame, path: str, keys: list[str], value: str, run: str) -> None:
    """Append the rows of ``df`` whose ``value`` differs from the one that the table
    at ``path`` holds for their ``keys`` from the latest ``run``; a rerun without
    changes appends nothing."""
    try:
        stored = (df.sparkSession.read.parquet(path).groupBy(*keys)
                  .agg(F.max_by(value, run).alias("_stored")))
        same = [df[k].eqNullSafe(stored[k]) for k in keys] + [df[value].eqNullSafe(stored["_stored"])]
        df = df.join(stored, same, "left_anti")
    except AnalysisException:
        pass
    df.write.mode("append").parquet(path)
