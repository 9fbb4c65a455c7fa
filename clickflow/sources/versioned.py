"""A table kept as numbered, committed versions in a shared folder.

Layout under ``root``::

    data/<part>/version=<n>/   the rows of each named part of version n (Parquet)
    commits/version=<n>/       a one-row JSON record written after all parts

A version exists for readers only once its commit record is written, so a
job that stops midway leaves at most uncommitted folders that the next run
overwrites; all parts of a version become visible together. Writing version
n twice gives the same result (idempotent), which is what a retried batch or
a replayed stream epoch needs. Only one writer may work on a table at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([T.StructField("parts", T.LongType()), T.StructField("version", T.LongType())])

MAIN = "rows"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType] | T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas if isinstance(schemas, dict) else {MAIN: schemas}

    def _data(self, part: str, version: int) -> str:
        return f"{self.root}/data/{part}/version={version}"

    def latest_version(self, below: int | None = None) -> int:
        """The highest committed version (below ``below`` if given); 0 if none."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        if below is not None:
            commits = commits.where(F.col("version") < F.lit(below))
        latest = commits.agg(F.max("version")).first()[0]
        return int(latest or 0)

    def read(self, version: int | None = None, part: str = MAIN) -> DataFrame:
        """Rows of ``part`` at ``version`` (default: latest committed); empty before the first."""
        schema = self.schemas[part]
        v = self.latest_version() if version is None else version
        if v <= 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._data(part, v))

    def read_appended(self, part: str = MAIN, upto: int | None = None) -> DataFrame:
        """All committed versions of ``part`` (up to ``upto``), for tables that grow by appending."""
        schema = self.schemas[part]
        latest = self.latest_version()
        if upto is not None:
            latest = min(latest, upto)
        if latest <= 0:
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("version", T.LongType())])
        rows = self.spark.read.schema(full).parquet(f"{self.root}/data/{part}")
        return rows.where(F.col("version") <= F.lit(latest)).select(*schema.fieldNames())

    def write(self, parts: dict[str, DataFrame] | DataFrame, version: int) -> int:
        """Write every part as ``version``, then commit them together; returns the version."""
        frames = parts if isinstance(parts, dict) else {MAIN: parts}
        for name, df in frames.items():
            schema = self.schemas[name]
            cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
            df.select(*cols).write.mode("overwrite").parquet(self._data(name, version))
        record = self.spark.createDataFrame([(len(frames), version)], _COMMIT_SCHEMA).select("parts")
        record.coalesce(1).write.mode("overwrite").json(f"{self.root}/commits/version={version}")
        return version
