"""SparkSession configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to sort-merge when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Enlarge the codegen cache: jobs share many plan fragments, and iterative jobs repeat theirs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each application runs one job, so per-session class loaders would only slow down codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression dominates the runtime of short jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    # Use the parallel GC, since throughput matters more than pause times for batch jobs.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
    "spark.sql.shuffle.partitions": "8",
    # With few cores and a large heap, Spark defaults to pages of 32 MB or more even for small tasks.
    "spark.buffer.pageSize": "2m",
    # Allow a small file to be split across several cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``.

    These settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("tillroll").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
