"""Helpers for comparing Spark results with reference SQL."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from rosterloom.statements import load_statement


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_statement(data_dir, name):
    """Run one of the library's SQL statements by name and return its rows as dictionaries."""
    return run_sql(data_dir, load_statement(name)).to_pylist()


def records(frame):
    """Collect a DataFrame as a list of dictionaries with timezone-aware timestamps."""
    return frame.toArrow().to_pylist()


def tuples(frame):
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(tuple(row.values()) for row in records(frame))


def sort_rows(rows):
    """Sort tuples with nulls first. The sort key excludes floats because they may be inexact."""

    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_matches_sql(frame, data_dir, sql):
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    expected_table = run_sql(data_dir, sql)
    expected_schema = from_arrow_schema(expected_table.schema)
    assert frame.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    actual_rows = tuples(frame)
    expected_rows = sort_rows(tuple(row.values()) for row in expected_table.to_pylist())
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in expected
        )


def count_scanned_rows(frame):
    """Collect the DataFrame and return the total number of rows output by its Parquet scans."""

    def walk(node):
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return walk(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        return sum(
            walk(node.children().apply(i)) for i in range(node.children().size())
        )

    frame.collect()
    return walk(frame._jdf.queryExecution().executedPlan())


def find_folders_shuffled_before_join(frame):
    """Return the names of the Parquet folders whose rows reach an exchange before any join."""

    def walk(node, is_shuffled):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet") and is_shuffled:
            yield node.relation().location().rootPaths().head().getName()
        for i in range(children.size()):
            is_child_shuffled = "Exchange" in name or (
                is_shuffled and "Join" not in name
            )
            yield from walk(children.apply(i), is_child_shuffled)

    return set(walk(frame._jdf.queryExecution().executedPlan(), False))
