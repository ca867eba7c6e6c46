"""SparkSession creation, temporary config overrides and concurrent job execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results, so jobs can run in any session.
_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of each column expression costs several JVM round trips.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, setting name) to the original value and the active override values, newest first.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "tierhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's default settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _settings_lock:
        original, overrides = _active_overrides.setdefault(
            (spark, name), (spark.conf.get(name, None), [])
        )
        overrides.insert(0, value)
    try:
        spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            overrides.remove(value)
            if not overrides:
                del _active_overrides[spark, name]
            if (restored := next(iter(overrides), original)) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, restored)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Blocks may overlap across threads; the last to exit restores the originals."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
