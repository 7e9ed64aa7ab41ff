"""Spark session helpers and the settings that the library requires."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

REQUIRED_SETTINGS = {
    # Day, week and month boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A type mismatch in one payload field must not null out the other fields.
    "spark.sql.json.enablePartialResults": "true",
    # Unlike the INT96 default, this encoding lets timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split a skewed join key across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # On a local relation, Spark would rebuild constants such as the lexicon for every word.
    "spark.sql.execution.arrow.localRelationThreshold": "0",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "postpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a configured session. Omit `master` when running under spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return configure(spark)


def configure(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS`. Every source calls this, so sources accept any session.

    Local sessions also get single-machine defaults for settings that the user has not set.
    """
    defaults = (
        _filter_unset_settings(spark, _get_local_defaults(spark))
        if is_local(spark)
        else {}
    )
    for name, value in {**defaults, **REQUIRED_SETTINGS}.items():
        spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def temporary_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like `temporary_settings`, but apply only the `settings` that the user has not set."""
    return temporary_settings(spark, _filter_unset_settings(spark, settings))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with `settings` as overrides, isolated from concurrent queries."""
    cloned_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if cloned_session.conf.isModifiable(name):
            cloned_session.conf.set(name, value)
    return cloned_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to another session of this application, to plan it with that session's settings."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def _get_local_defaults(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Local files are cheap to open. The default cost packs a hot topic's files into one task.
        "spark.sql.files.openCostInBytes": "128k",
    }
