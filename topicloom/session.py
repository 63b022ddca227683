"""SparkSession setup with tuned defaults. The jobs also run with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "500",
    # Capturing the Python call site of every column costs more than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_SQL_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions (popular titles, shared accounts) even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. SQL settings passed here or to ``spark-submit`` override the library defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    _apply_default_settings(spark, _DEFAULT_SQL_CONFIG)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
