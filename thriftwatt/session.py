"""Spark session configuration tuned for these jobs. Job results do not depend on it."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SPARK_CONF = {
    "spark.app.name": "thriftwatt",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Input file sizes vary widely. Spark's higher default packs all the large files into one task.
    "spark.sql.files.openCostInBytes": "524288",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which wide schemas can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. `overrides` win over `spark-submit --conf`, which wins over `RECOMMENDED`."""
    overrides = dict(overrides or {})
    # SparkConf only picks up `spark-submit` settings once the JVM gateway is initialized.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list((RECOMMENDED_SPARK_CONF | overrides).items()))
    )
    return SparkSession.builder.config(
        map=RECOMMENDED_SPARK_CONF | dict(SparkConf().getAll()) | overrides
    ).getOrCreate()
