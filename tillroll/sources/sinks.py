"""Writers for job output. Each returns the written table, read back from storage.

A write replaces the same job's previous output using Spark's overwrite mode and leaves an owner
marker file containing the job name. Non-empty directories without a matching marker are rejected,
so a mistyped path cannot overwrite a source table or another job's output. If ``output`` is not
set, results go to a new directory under the checkpoint directory.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.sources.files import Location
from tillroll.sources.scratch import resolve_output_dir, stage

OWNER_MARKER_FILE = "_WRITTEN_BY"


def write_table(
    df: DataFrame,
    output: str | None,
    job_name: str,
    files: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the job's table, first repartitioning into ``files`` output files if specified."""
    spark = df.sparkSession
    with _claim_output_dir(spark, output, job_name) as output_dir:
        output_df = df if files is None else df.repartition(files)
        output_df.write.mode("overwrite").format(file_format).save(output_dir)
    return spark.read.schema(df.schema).format(file_format).load(output_dir)


def write_partitions(
    df: DataFrame,
    output: str | None,
    job_name: str,
    partition_col: str,
    only: Iterable[date] | None = None,
) -> DataFrame:
    """Write ``df`` partitioned by the date column ``partition_col`` and return the full table.

    If ``only`` is set, just those partitions are overwritten, including any that are now empty,
    and all other partitions are left untouched. Otherwise the entire table is overwritten.
    """
    spark = df.sparkSession
    with _claim_output_dir(spark, output, job_name) as output_dir:
        if only is not None:
            only = set(only)
            df = stage(df.filter(col(partition_col).isin(sorted(only))))
            non_empty_dates = {
                row[partition_col]
                for row in df.select(partition_col).distinct().collect()
            }
            for day in only - non_empty_dates:
                partition_path = f"{output_dir}/{partition_col}={day}"
                if Location(spark, partition_path).exists():
                    df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                        partition_path
                    )
        (
            df.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static" if only is None else "dynamic")
            .partitionBy(partition_col)
            .parquet(output_dir)
        )
    return spark.read.schema(df.schema).parquet(output_dir).select(*df.columns)


@contextmanager
def _claim_output_dir(
    spark: SparkSession, output: str | None, job_name: str
) -> Iterator[str]:
    """Yield a directory that is empty or owned by the job, marking ownership even on failure."""
    output_dir = resolve_output_dir(spark, output, job_name)
    marker = Location(spark, f"{output_dir}/{OWNER_MARKER_FILE}")
    owner = marker.read_text() if marker.exists() else None
    if owner != job_name and not Location(spark, output_dir).is_vacant():
        content = f"the result of {owner}" if owner else "other data"
        raise FileExistsError(
            f"{output_dir} holds {content}, not an earlier result of {job_name}"
        )
    try:
        yield output_dir
    finally:
        if not marker.exists():
            marker.publish_text(job_name)
