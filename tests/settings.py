"""Spark settings that make small inputs behave like large ones."""

from contextlib import contextmanager


@contextmanager
def configured(spark, settings):
    """Apply ``settings`` to the Spark session and unset them on exit."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
