"""Helpers for comparing a job's output against its reference SQL."""

import importlib
import importlib.util
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reeltally.jobs import JOBS

TABLES = ("movies", "movie_feed", "movie_lines", "headerless_lines")


def get_reference_sql(job_name: str) -> str | None:
    """Return the query from the job's companion ``_sql`` module, or None if there is none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), job_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_sql(sql: str, input_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``input_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, input_dir: str | Path) -> None:
    columns, rows = run_sql(sql, input_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, counting duplicates, with a relative tolerance of 1e-9 for doubles."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _normalize_row(row: Sequence) -> tuple:
    """Convert timestamps to UTC, since Spark returns naive local datetimes and DuckDB returns timezone-aware ones."""
    return tuple(
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, so that floating-point error rarely affects row order."""
    numbers = [float(f"{value:.7e}") for value in row if isinstance(value, int | float)]
    return [
        repr(None if isinstance(value, int | float) else [value]) for value in row
    ], numbers
