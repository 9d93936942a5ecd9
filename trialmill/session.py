"""SparkSession setup with default settings tuned for trialmill jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs compress so well that a megabyte of shuffle data can take seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods above this size, so Spark should split them instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Java's built-in lowercasing is enough for headers and flags, and ICU's tables take seconds to load.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and shared folder come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
