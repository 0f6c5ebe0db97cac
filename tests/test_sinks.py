"""Tests for failure recovery and idempotency of table loads."""

from datetime import date

import pytest
from bindery.sinks import publish
from tests.comparing import assert_rows_equal

OLD = [(1, "old"), (2, None)]
NEW = [(2, "new"), (3, "")]


@pytest.fixture
def new(frame):
    return frame("k int, v string", *NEW)


def test_only_new_keys_are_appended(warehouse, frame, new):
    table = warehouse.table("log")
    for batch_df in (frame("k int, v string", *OLD), new, new):
        publish.append_new_rows(batch_df, table, "k")
    assert_rows_equal(table.read(), [*OLD, NEW[1]])
