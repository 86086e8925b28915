"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its size to its target share.
A document is repeated as often as a Poisson variable with that mean says; the
variable comes from inverting the distribution at a number hashed from the document,
so a rerun gives the same mix. All copies are then put in one global random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch
from headway.llm.text import free_name


def uniform(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the columns' values alone."""
    hashed = F.xxhash64(F.lit(seed), *cols)
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(float(1 << 53))


def repetition_rates(
    docs: DataFrame, by: str, size: Column, weights: DataFrame | None, smoothing: float
) -> DataFrame:
    """Per source: its size and the mean number of copies that meets its target.

    ``weights`` has the columns ``by`` and ``weight``; a source that it does not name
    has weight 0. Without it, a source weighs its size to the power ``smoothing``.
    The mix as a whole keeps the size of the input.
    """
    sizes = docs.groupBy(F.col(by).alias("_source")).agg(F.sum(size).cast("double").alias("_size"))
    if weights is None:
        weighed = sizes.withColumn("_weight", F.pow("_size", F.lit(smoothing)))
    else:
        named = weights.select(F.col(by).alias("_named"), F.col("weight").cast("double").alias("_weight"))
        weighed = (
            sizes.join(named, F.col("_source").eqNullSafe(F.col("_named")), "left")
            .drop("_named")
            .fillna(0.0, ["_weight"])
        )
    everything = Window.partitionBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.try_divide(F.col("_weight"), F.sum("_weight").over(everything))
    rate = F.try_divide(share * F.sum("_size").over(everything), F.col("_size"))
    return weighed.select("_source", "_size", F.coalesce(rate, F.lit(0.0)).alias("_rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Per source the ascending cumulative probabilities of 0, 1, 2, ... copies.

    They go so far beyond the mean that what is left out is below double precision.
    """
    last = F.ceil(F.col("_rate") + 12 * F.sqrt("_rate") + 20).cast("int")
    upto = Window.partitionBy("_source").orderBy("_k")
    log_factorial = F.sum(F.log(F.greatest("_k", F.lit(1)))).over(upto)
    log_rate = F.log(F.when(F.col("_rate") > 0, F.col("_rate")))
    chance = F.when(F.col("_k") == 0, F.exp(-F.col("_rate"))).otherwise(
        F.coalesce(F.exp(F.col("_k") * log_rate - F.col("_rate") - F.col("_log_factorial")), F.lit(0.0))
    )
    return (
        rates.withColumn("_k", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("_log_factorial", log_factorial)
        .withColumn("_chance", chance)
        .withColumn("_upto", F.sum("_chance").over(upto))
        .groupBy("_source")
        .agg(F.sort_array(F.collect_list("_upto")).alias("_steps"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    *,
    by: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    smoothing: float = 0.5,
    seed: int = 17,
) -> DataFrame:
    """The documents repeated to their sources' target weights, in random order.

    Sizes are bytes of text plus one per document. All columns stay as they are, and
    ``copy`` numbers a document's copies from 1 (``_copy`` if there is such a column). A null source is a source of its
    own. Null and empty texts take part. Rows that repeat an id and text get the same
    number of copies. An empty table gives an empty mix.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    rates = repetition_rates(docs, by, size, weights, smoothing)
    steps = Scratch(docs.sparkSession, "mixing").save("steps", poisson_steps(rates))
    # The input's columns travel as one, so that none can clash with those of the steps.
    drawn = docs.select(
        F.struct(*docs.columns).alias("_doc"),
        F.col(by).alias("_by"),
        uniform(seed, F.col(id_col), F.col(text_col)).alias("_drawn"),
    )
    copies = F.size(F.filter("_steps", lambda upto: upto <= F.col("_drawn")))
    return (
        drawn.join(steps, F.col("_by").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select("_doc", "_drawn", F.explode(F.expr("sequence(1, _copies)")).alias("_copy"))
        .orderBy(F.xxhash64(F.lit(seed), F.col("_drawn"), F.col("_copy")))
        .select("_doc.*", F.col("_copy").alias(free_name(docs.columns, "copy")))
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table mixed to the square roots of its sources' sizes."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
