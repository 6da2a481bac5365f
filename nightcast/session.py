"""SparkSession configuration for the jobs. The library also works with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose broadcast joins and split skewed partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Training and micro-batches reuse more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM does not JIT-compile longer methods, which makes a wide scoring stage several times slower.
    METHOD_LIMIT_SETTING: "8000",
    # Recording a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``conf`` overrides ``DEFAULT_SPARK_CONF``; ``spark-submit`` sets the rest."""
    builder = SparkSession.builder.appName("nightcast").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def apply_codegen_method_limit(spark: SparkSession) -> None:
    """Apply the codegen method size limit from ``DEFAULT_SPARK_CONF`` unless the session already sets one."""
    if spark.conf.get(METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(METHOD_LIMIT_SETTING, DEFAULT_SPARK_CONF[METHOD_LIMIT_SETTING])
