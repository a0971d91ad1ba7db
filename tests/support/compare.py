"""Helpers for comparing Spark, DuckDB and Parquet results as multisets of rows."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq

from rowkeep.jobs.dataset import TABLES, table_path


def _to_multiset(table):
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_row_counts(df, *columns):
    return _to_multiset((df.selectExpr(*columns) if columns else df).toArrow())


def assert_rows(df, expected, *columns):
    assert collect_row_counts(df, *columns) == Counter(expected)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.column_names
    assert collect_row_counts(df) == _to_multiset(expected)
