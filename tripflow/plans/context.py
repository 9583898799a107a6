"""Shared loading and scratch locations for the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.enrich import enrich_trips
from tripflow.sources.tables import load_trips, load_zones


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips of a data folder: typed trips joined with the lookup at both ends."""
    return enrich_trips(load_trips(spark, data_dir), load_zones(spark, data_dir))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context's setting."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tripflow/{name}-{uuid.uuid4().hex}"
