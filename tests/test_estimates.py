"""Tests that approximate queries stay within their error bounds of the exact results."""

import pytest

from bindery import queries
from tests.awkward import write_tables
from tests.brute_force import read_feed_rows
from tests.comparing import open_duckdb

NORMALIZE_SQL_TEMPLATE = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


@pytest.fixture(scope="module")
def large_dir(data_dirs, tmp_path_factory):
    """Write a synthetic dataset whose cardinality far exceeds the sketch capacity."""
    tables = {"traffic_files": read_feed_rows(data_dirs["sample"], "traffic_files")}
    output_dir = write_tables(tmp_path_factory.mktemp("large"), tables)
    projections = {
        "traffic_rows": """1 + i % 6 AS file_id, 'B' || hash(i) % 150000 AS asin,
            (hash(i) % 9999)::VARCHAR AS total_gv_pct""",
        "subscriber_rows": """DATE '2020-01-01' + (i % 3)::INT AS export_date, (hash(i) % 150000)
            || '@' || hash(i) % 150000 % [20, 150, 150000][(hash(hash(i) % 150000) % 3)::INT + 1]
            AS email""",
    }
    with open_duckdb(data_dirs["empty"]) as conn:
        for name, projection in projections.items():
            synthetic_sql = f"SELECT i AS row_id, {projection} FROM range(300000) t (i)"
            full_schema_sql = f"FROM {name} UNION ALL BY NAME {synthetic_sql}"
            conn.sql(full_schema_sql).write_parquet(f"{output_dir}/{name}.parquet")
    return output_dir


@pytest.fixture(params=["sample", "awkward", "large"])
def folder(request, data_dirs, large_dir):
    return data_dirs.get(request.param, large_dir)


def query_exact_values(data_dir, sql, n_keys):
    with open_duckdb(data_dir) as conn:
        return {row[:n_keys]: row[n_keys:] for row in conn.sql(sql).fetchall()}


def collect_estimates(df, n_keys):
    return {row[:n_keys]: row[n_keys:] for row in df.collect()}


def test_distinct_products(spark, folder):
    sql = """
        SELECT
            f.file_id,
            count(row_id) FILTER (r.file_id = f.file_id),
            count(DISTINCT nullif(asin, '')) FILTER (r.file_id = f.file_id),
            count(DISTINCT nullif(asin, ''))
        FROM traffic_files f
        JOIN traffic_files e ON (e.landed_at, e.file_id) <= (f.landed_at, f.file_id)
        LEFT JOIN traffic_rows r ON r.file_id = e.file_id
        GROUP BY f.file_id"""
    exact = query_exact_values(folder, sql, 1)
    estimates = collect_estimates(queries.approx_distinct_products(spark, folder), 1)
    assert estimates.keys() == exact.keys()
    for key, (n_rows, *counts) in exact.items():
        assert estimates[key][0] == n_rows
        assert estimates[key][1:] == pytest.approx(counts, rel=0.05)


def test_export_overlap(spark, folder):
    sql = f"""
        WITH audiences AS (
            SELECT export_date, list_distinct(list(nullif({NORMALIZE_SQL_TEMPLATE.format("email")}, ''))) AS emails
            FROM subscriber_rows GROUP BY export_date
        )
        SELECT
            a.export_date, b.export_date, list_unique(a.emails || b.emails) AS either,
            len(a.emails) + len(b.emails) - either::BIGINT
        FROM audiences a JOIN audiences b ON a.export_date < b.export_date"""
    exact = query_exact_values(folder, sql, 2)
    estimates = collect_estimates(queries.approx_export_overlap(spark, folder), 2)
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, abs=0.05 * counts[0])


def test_frequent_domains(spark, folder):
    sql = f"""
        SELECT
            export_date, {NORMALIZE_SQL_TEMPLATE.format("split_part(email, '@', -1)")} AS domain, count(*),
            sum(count(*)) OVER (PARTITION BY export_date)
        FROM subscriber_rows WHERE contains(email, '@') AND domain <> ''
        GROUP BY export_date, domain"""
    exact = query_exact_values(folder, sql, 2)
    estimates = collect_estimates(queries.frequent_email_domains(spark, folder), 2)
    assert estimates.keys() >= {
        key for key, (n, total) in exact.items() if n >= 0.01 * total
    }
    for key, (estimate, n_addresses) in estimates.items():
        count, total = exact[key]
        assert n_addresses == total
        assert abs(estimate - count) <= 0.005 * total <= count
