"""Spark session setup for the command-line interface."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# These settings do not affect results; values passed to spark-submit take precedence.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Uses runtime size statistics. Broadcasting the catalogue avoids shuffling the fact table.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Jobs run the same stages many times, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_or_create_session(app_name: str = "tillstock") -> SparkSession:
    """Return the active session unchanged, or create one with the library's defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    # SparkConf cannot read spark-submit settings until the JVM gateway is initialised.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
