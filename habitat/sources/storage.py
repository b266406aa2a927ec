"""Shared storage locations taken from the Spark session.

Lineage cuts (``DataFrame.checkpoint``) and the outputs of jobs that publish
tables live in the shared folder that the cluster names in
``spark.checkpoint.dir``. The setting is read from the session; only a
local session without it gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"
_OUTPUT_KEY = "spark.habitat.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new scratch folder; a cluster
    session without it is an error, since executors need shared storage.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"{_CONF_KEY} must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="habitat-")
    spark.conf.set(_CONF_KEY, scratch)
    sc.setCheckpointDir(scratch)
    return scratch


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    checkpoint_root(spark)


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's published outputs.

    It lies under ``spark.habitat.output.dir``, or under the checkpoint folder
    where that is not set.
    """
    root = checkpoint_root(spark)
    return "/".join([(spark.conf.get(_OUTPUT_KEY, None) or root).rstrip("/"), "habitat", *parts])
