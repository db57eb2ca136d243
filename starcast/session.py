"""SparkSession setup with defaults tuned for these jobs. The jobs also run on any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which hides hot keys from
    # adaptive query execution unless skewed block sizes are recorded accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs and micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The plan description is regenerated after every stage, which is expensive in verbose explain modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Unix domain sockets avoid about 40 ms of TCP latency per Python task. On a cluster they also require
# spark.python.unix.domain.socket.dir to point to a directory with a short path.
LOCAL_SPARK_CONF = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``."""
    defaults = SPARK_CONF | (
        LOCAL_SPARK_CONF if (master or "").startswith("local") else {}
    )
    builder = SparkSession.builder.appName("starcast").config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_memory_per_core(spark: SparkSession) -> float:
    """Return the heap bytes available per core, or 0 if the executor core count is not configured."""
    sc = spark.sparkContext
    if is_local(spark):
        runtime = spark._jvm.java.lang.Runtime.getRuntime()
        return runtime.maxMemory() / max(
            runtime.availableProcessors(), sc.defaultParallelism
        )
    cores = spark.conf.get("spark.executor.cores", None)
    return sc._jsc.sc().executorMemory() * 2**20 / int(cores) if cores else 0
