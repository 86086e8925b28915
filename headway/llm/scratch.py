"""Intermediate tables: written once to shared storage, read back by later steps.

Cutting a long job this way keeps finished work when executors are lost, and stops
later steps from computing earlier ones again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.storage import checkpoint_root, new_run_id


class Scratch:
    """A fresh folder of one job's intermediate tables, under the checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/headway/{job}/{new_run_id()}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table of this job and return the written rows."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote and no later step reads."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
