"""Feed records in, decoded pings out.

A feed is a log of Kafka-shaped records (``key, value, topic, partition, offset,
timestamp, timestampType``) whose ``value`` is a JSON ping. The same record shape
comes from a live broker (``read_kafka_stream``), from a replayed Parquet copy read
in batch (``read_feed``) or as a stream (``read_feed_stream``), so every later step
is identical for all three.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.json import decode_json
from headway.schema import FEED_RECORD_SCHEMA, PING_LEAVES, PING_SCHEMA, flat_name, prune_schema

RECORD_COLUMNS = [f.name for f in FEED_RECORD_SCHEMA.fields]


@dataclass(frozen=True)
class FeedPaths:
    """Locations of the two feeds and the stop catalogue."""

    city_feed: str
    regional_feed: str
    stop_catalog: str

    @classmethod
    def in_dir(cls, data_dir: str) -> "FeedPaths":
        """The conventional layout: one Parquet table per input inside ``data_dir``."""
        base = data_dir.rstrip("/")
        return cls(
            city_feed=f"{base}/city_feed.parquet",
            regional_feed=f"{base}/regional_feed.parquet",
            stop_catalog=f"{base}/stop_catalog.parquet",
        )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a replayed feed with the fixed record schema (no inference).

    Decoding JSON is the costly step and runs in as many tasks as the scan has splits:
    size them with ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.schema(FEED_RECORD_SCHEMA).parquet(path)


def _exact_glob(path: str) -> str:
    # The file stream source refuses a single-file path. Bracketing the last
    # character makes a glob that matches exactly that file or folder.
    if any(ch in path for ch in "*?[{"):
        return path
    trimmed = path.rstrip("/")
    return trimmed[:-1] + "[" + trimmed[-1] + "]"


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a replayed feed: a Parquet file or a folder that keeps receiving files.

    Files are read in arrival order from the earliest one; progress lives in the
    writing query's checkpoint, so a restart resumes where it stopped.
    """
    reader = spark.readStream.schema(FEED_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_exact_glob(path))


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    username: str | None = None,
    password: str | None = None,
    mechanism: str = "SCRAM-SHA-512",
    protocol: str = "SASL_SSL",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for Spark's Kafka source with a SASL/SCRAM login.

    Credentials come from the caller (a secret store, an environment the job
    owns); nothing is built in. ``earliest`` replays the retained log, so an
    ingest started late still sees every record; ``max_offsets_per_trigger``
    bounds each micro-batch, so that replay does not arrive as one huge batch.
    ``min_partitions`` splits offset ranges so decoding uses more cores than the
    topic has partitions. If the broker has expired records before they were read,
    the stream stops, unless ``fail_on_data_loss`` is turned off.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    if username is not None:
        login = (
            "org.apache.kafka.common.security.scram.ScramLoginModule required "
            f'username="{username}" password="{password}";'
        )
        options.update(
            {
                "kafka.security.protocol": protocol,
                "kafka.sasl.mechanism": mechanism,
                "kafka.sasl.jaas.config": login,
            }
        )
    return options


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to a broker topic; needs the spark-sql-kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**options).load().select(*RECORD_COLUMNS)


def decode_pings(
    records: DataFrame, keep: tuple[str, ...] = (), fields: list[str] | None = None
) -> DataFrame:
    """Records to nested pings: ``geometry, properties, type`` plus ``keep`` columns.

    One row per record, retries included; an unreadable value gives NULL fields.
    ``fields`` (dotted ping paths such as ``properties.trip.gtfs.trip_id``) limits
    decoding to what the caller reads; only the top-level columns holding them are
    returned. Decoding runs inside a generator, so filters on the decoded fields
    stay above it and each record is parsed once.
    """
    return records.select(F.inline(F.array(decode_json("value", _ping_schema(fields)))), *keep)


def readable_pings(
    records: DataFrame, keep: tuple[str, ...] = (), fields: list[str] | None = None
) -> DataFrame:
    """``decode_pings`` without the records whose value is not one complete JSON object."""
    ping = F.explode(F.array(decode_json("value", _ping_schema(fields)))).alias("_ping")
    return records.select(ping, *keep).where("_ping is not null").select("_ping.*", *keep)


def _ping_schema(fields: list[str] | None) -> T.StructType:
    if fields is None:
        return PING_SCHEMA
    return prune_schema(PING_SCHEMA, [tuple(f.split(".")) for f in fields])


def _leaf(path: tuple[str, ...]) -> Column:
    return F.col(".".join(f"`{p}`" for p in path))


#: Column that tells a present but empty geometry from a missing one in flat pings.
GEOMETRY_PRESENT = "geometry_present"


def frozen_pings(records: DataFrame) -> DataFrame:
    """Records as flat pings with ``GEOMETRY_PRESENT``, which ``nested_pings`` turns back unchanged."""
    pings = decode_pings(records).withColumn(GEOMETRY_PRESENT, F.col("geometry").isNotNull())
    return flat_pings(pings, (GEOMETRY_PRESENT,))


def flat_pings(pings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nested pings to the 40-column flat form used by the ping store."""
    return pings.select(*[_leaf(path).alias(flat_name(path)) for path, _ in PING_LEAVES], *keep)


def nested_pings(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The flat store back to nested pings, so one set of operators serves both.

    A struct whose leaves are all NULL reads back as NULL, as the store cannot tell an
    empty JSON object from a missing one; for the geometry, ``GEOMETRY_PRESENT`` can.
    """

    def build(dtype: T.DataType, path: tuple[str, ...]) -> Column:
        if not isinstance(dtype, T.StructType):
            return F.col(flat_name(path))
        children = [build(f.dataType, path + (f.name,)).alias(f.name) for f in dtype.fields]
        leaves = [F.col(flat_name(p)) for p, _ in PING_LEAVES if p[: len(path)] == path]
        any_present = reduce(lambda a, b: a | b, [c.isNotNull() for c in leaves])
        if path == ("geometry",) and GEOMETRY_PRESENT in flat.columns:
            any_present = F.col(GEOMETRY_PRESENT)
        return F.when(any_present, F.struct(*children))

    top = [build(f.dataType, (f.name,)).alias(f.name) for f in PING_SCHEMA.fields]
    return flat.select(*top, *keep)
