"""Catalog tables that later steps, notebooks and dashboards can query.

``save_table`` writes the rows to a fresh folder first and only then points the
table name at it. That makes every save repeatable on a fresh or an existing
catalog, lets a table be replaced by a query that reads the same table, and never
deletes files of an earlier run (the old version stays until its owner removes it).
``LiveTable`` removes the outdated versions of a table that a stream keeps replacing.
The pointer swap itself is not atomic: a reader in that instant may find no table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway.storage import table_location


def _drop_pointer(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as table ``name``, replacing any table of that name; return the table."""
    return _publish(df, name, table_location(df.sparkSession, name))


def _publish(df: DataFrame, name: str, location: str) -> DataFrame:
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    _drop_pointer(spark, name)
    spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` by ``df``, which may itself read ``name``."""
    return save_table(df, name)


class LiveTable:
    """A table that one running job replaces again and again.

    Each version is a folder of its own, so readers of an earlier one are not disturbed.
    A version goes when ``keep`` newer ones exist, so their number stays the same however
    long the job runs. Versions that this object did not write are never removed.
    """

    def __init__(self, name: str, keep: int = 3):
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.name, self.keep = name, keep
        self.versions: list[str] = []

    def replace(self, df: DataFrame) -> DataFrame:
        """Make ``df`` the newest version and return the table."""
        spark = df.sparkSession
        self.versions.append(table_location(spark, self.name))
        table = _publish(df, self.name, self.versions[-1])
        while len(self.versions) > self.keep:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.versions.pop(0))
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return table


def snapshot_table(
    spark: SparkSession, store_path: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Freeze what a stream has committed to ``store_path`` so far as table ``name``.

    Only files the stream's commit log lists are read, so a snapshot never sees a
    half-written batch, and rows committed later are not in it.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return save_table(reader.parquet(store_path), name)


def register_views(**frames: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
