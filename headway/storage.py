"""Where the library keeps what it writes: catalog tables, stream checkpoints and
stores, and lineage cuts.

Everything lands under shared storage the cluster already names:

* ``spark.checkpoint.dir`` for checkpoints, stream state and stream outputs; when
  it is unset in a local session, a folder under the warehouse is used and
  registered as the checkpoint directory; on a cluster it must be set.
* the warehouse (``spark.sql.warehouse.dir``) for catalog tables.

Every write goes to a fresh folder named by a new run id, so a job never deletes or
overwrites files of an earlier run and never writes where a query is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def new_run_id() -> str:
    """A unique, sortable-enough name for one run's output folder."""
    return uuid.uuid4().hex


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set to a default if unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    fallback = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(fallback)
    return fallback


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable in this session."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def stream_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one stream run: holds ``checkpoint/`` and ``output/``."""
    return _join(checkpoint_root(spark), "headway", "streams", name, run_id or new_run_id())


def table_location(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one version of a catalog table."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _join(warehouse, "_headway_tables", name, run_id or new_run_id())
