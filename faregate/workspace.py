"""Where jobs write stages, quarantines and warehouse tables.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to ``spark.sql.warehouse.dir``), so that
stages survive the loss of an executor and lineage can be cut by reading a
written table back. Each job run takes a fresh sub-folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, unique across runs and sessions."""
    return join_path(shared_root(spark), "faregate", job, uuid.uuid4().hex)


def join_path(*parts: str) -> str:
    """Join a folder (local path or URI) and names with '/'."""
    return "/".join([parts[0].rstrip("/"), *(p.strip("/") for p in parts[1:])])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting its lineage.

    Used where a result is both written somewhere and returned, or used by
    several later steps, so it is computed once and reused from reliable storage.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
