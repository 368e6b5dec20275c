"""SparkSession setup for the CLI. Library callers provide their own session."""

from pyspark.sql import SparkSession


def open_session(job_name: str) -> SparkSession:
    """Get or create a session named after the job; ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName(f"tillroll {job_name}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
