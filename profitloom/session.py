"""SparkSession helpers. Jobs run in any session and only override its settings temporarily."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Disable unused features and enlarge the codegen cache. These settings reduce planning time
# and do not affect results.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_suffix: str) -> SparkSession.Builder:
    """Return a session builder tuned for applications that only run this library."""
    return SparkSession.builder.appName(f"profitloom {app_suffix}").config(
        map=_SESSION_DEFAULTS
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings inside the block, and restore the previous state afterwards."""
    # Skip settings that already have the requested value, as another thread may own them.
    current = {key: spark.conf.get(key, None) for key in settings}
    previous = {key: value for key, value in current.items() if value != settings[key]}
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
