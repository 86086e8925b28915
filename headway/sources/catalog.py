"""The stop catalogue: documents of named places (groups) and their platforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.schema import STOP_CATALOG_SCHEMA


def read_stop_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every catalogue document, one row each, with the declared schema.

    ``fmt="json"`` reads exported multi-line JSON documents; the declared schema
    replaces the inference pass over the files.
    """
    reader = spark.read.schema(STOP_CATALOG_SCHEMA)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)
