"""Stop names from the catalogue, and checks of the catalogue itself.

Documents are unnested one array level at a time (groups, then platforms, then
ids) with ``explode``, which runs inside each task: nothing is collected to the
driver, and every document is read, not only the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _platforms(catalog: DataFrame) -> DataFrame:
    groups = catalog.select(F.explode("stopGroups").alias("g"))
    return groups.select(
        F.col("g.fullName").alias("stop_name"), F.explode("g.stops").alias("s")
    ).select("stop_name", F.col("s.gtfsIds").alias("ids"))


def stop_names(catalog: DataFrame) -> DataFrame:
    """``(stop_name, station_id)`` per platform: its place name and its first (main) id.

    Platforms without ids and groups without platforms give no row; names are kept
    exactly as given, and nothing is de-duplicated.
    """
    return (
        _platforms(catalog)
        .where(F.size("ids") > 0)
        .select("stop_name", F.get("ids", 0).alias("station_id"))
    )


def stop_names_all_ids(catalog: DataFrame) -> DataFrame:
    """``(stop_name, station_id)`` for every id of every platform, not only the first."""
    return _platforms(catalog).select("stop_name", F.explode("ids").alias("station_id"))


def duplicate_ids(all_ids: DataFrame) -> DataFrame:
    """Ids listed more than once, with how often and under how many distinct names."""
    return (
        all_ids.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_distinct("stop_name").alias("names"),
        )
        .where(F.col("listings") > 1)
    )


def _len(array_col) -> F.Column:
    return F.coalesce(F.size(array_col), F.lit(0))


def catalog_sizes(catalog: DataFrame) -> DataFrame:
    """One row of catalogue sizes: documents, groups, platforms and id coverage.

    Counts are summed per document with array functions, so each document is
    measured where it is read and only one row per document reaches the sum.
    """
    per_doc = catalog.select(
        _len("stopGroups").alias("groups"),
        F.aggregate(
            F.coalesce(F.col("stopGroups"), F.array()),
            F.lit(0).cast("long"),
            lambda acc, g: acc + _len(g["stops"]),
        ).alias("platforms"),
        F.aggregate(
            F.coalesce(F.col("stopGroups"), F.array()),
            F.lit(0).cast("long"),
            lambda acc, g: acc
            + F.size(F.filter(F.coalesce(g["stops"], F.array()), lambda s: _len(s["gtfsIds"]) == 0)),
        ).alias("platforms_without_ids"),
    )
    return per_doc.agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(F.sum("groups"), F.lit(0)).cast("long").alias("groups"),
        F.coalesce(F.sum("platforms"), F.lit(0)).cast("long").alias("platforms"),
        F.coalesce(F.sum("platforms_without_ids"), F.lit(0)).cast("long").alias("platforms_without_ids"),
    ).withColumn("named_ids", F.col("platforms") - F.col("platforms_without_ids"))
