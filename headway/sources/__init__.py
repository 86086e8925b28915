"""Readers and writers: feed records (Parquet replay, file stream or Kafka), the
decoded ping, the stop catalogue and catalog tables."""

from headway.sources.catalog import read_stop_catalog
from headway.sources.feeds import (
    FeedPaths,
    decode_pings,
    flat_pings,
    kafka_options,
    nested_pings,
    read_feed,
    read_feed_stream,
    read_kafka_stream,
)
from headway.sources.tables import register_views, replace_table, save_table, snapshot_table

__all__ = [
    "FeedPaths",
    "decode_pings",
    "flat_pings",
    "kafka_options",
    "nested_pings",
    "read_feed",
    "read_feed_stream",
    "read_kafka_stream",
    "read_stop_catalog",
    "register_views",
    "replace_table",
    "save_table",
    "snapshot_table",
]
