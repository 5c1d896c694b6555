"""Spark session creation, temporary config overrides and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Let the repeated stages of iterative jobs and micro-batches reuse cached generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM round trips per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session ID, setting name) to the original value, then each active override in entry order.
_overrides: dict[tuple[str, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources are left to ``spark-submit``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Overrides from different threads may overlap. The most recent active one takes precedence.
    """
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Actions inherit the caller's job group. All of them finish before the first error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    override_key = (spark._jsparkSession.sessionUUID(), name)
    token = object()
    with _overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values_by_token = _overrides.setdefault(override_key, {None: previous_value})
        values_by_token[token] = value
    try:
        yield
    finally:
        with _overrides_lock:
            del values_by_token[token]
            if len(values_by_token) == 1:
                del _overrides[override_key]
            *_, value_to_restore = values_by_token.values()
            if value_to_restore is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value_to_restore)
