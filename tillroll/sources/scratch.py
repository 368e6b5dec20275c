"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


def resolve_output_dir(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if provided, otherwise a unique path under the checkpoint directory."""
    return (
        str(output).rstrip("/")
        if output
        else f"{get_checkpoint_dir(spark)}/{job_name}-{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage.

    The files are deleted on application exit at the latest, regardless of session config.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    checkpointed_df = rows.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    Location(spark, checkpoint_path).discard_at_exit()
    return checkpointed_df


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and observe an integer aggregate without running an extra Spark job."""
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, metric.alias("figure")))
    return checkpointed_df, observation.get["figure"] or 0


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` as Parquet, an alternative to ``materialize`` for fact-table-sized data.

    Parquet is several times smaller than a checkpoint and faster to read back. Each call writes
    to a new directory, which is deleted on application exit.
    """
    spark = rows.sparkSession
    staging_dir = f"{get_checkpoint_dir(spark)}/staged-{uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staging_dir)
    Location(spark, staging_dir).discard_at_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillroll-")
