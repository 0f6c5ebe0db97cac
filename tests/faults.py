"""Fault injection helpers that make a job fail at a chosen point."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, raise_error

FAULT_MESSAGE = "injected fault"


def inject_column_failure(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` with ``column`` replaced by an expression that raises on the executors."""
    error_expr = raise_error(lit(FAULT_MESSAGE)).cast(df.schema[column].dataType)
    return df.repartition(2).withColumn(column, error_expr)


@contextmanager
def stopped_at(name: str):
    """Patch the dotted path ``name`` to raise, and assert that the enclosed block fails with that error."""
    with mock.patch(name, side_effect=RuntimeError(FAULT_MESSAGE)), pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        yield


def fail_first_write_attempts():
    """Return a patch that fails each write task's first attempt after it has produced all its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(FAULT_MESSAGE)

    failing_writer = property(
        lambda df: DataFrameWriter(df.mapInArrow(yield_then_fail_once, df.schema))
    )
    return mock.patch("pyspark.sql.classic.dataframe.DataFrame.write", failing_writer)
