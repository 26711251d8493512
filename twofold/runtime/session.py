"""SparkSession setup for the CLI. Library functions accept any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training runs many short Python tasks, and each can wait 40 ms for a TCP acknowledgement.
    "spark.python.unix.domain.socket.enabled": "true",
    # Deduplication without a watermark needs more state than fits on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. ``settings`` and ``spark-submit`` configs override the defaults."""
    overrides = list((settings or {}).items())
    # SparkConf only picks up spark-submit settings once the JVM is running.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.appName("twofold").config(conf=conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
