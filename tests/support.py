"""Helpers for building test data and comparing Spark results with DuckDB."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanflow.queries.catalog import load_reference_sql
from loanflow.schemas import SNAPSHOT_SCHEMA, SOURCE_SCHEMAS, to_ddl
from loanflow.sources import folders, tables

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SNAPSHOT_CSV_HEADER = ",".join(SNAPSHOT_SCHEMA)


def make_snapshot(mth, bal=100, **overrides):
    """Build a raw snapshot of a performing euro term loan; months past 12 roll into later years."""
    year_offset, month_index = divmod(mth - 1, 12)
    defaults = {
        "cust": 1,
        "unit": 10,
        "year": 2024 + year_offset,
        "mth": month_index + 1,
        "ccy": "eur",
    }
    defaults |= {
        "type": "term",
        "stage": 1,
        "poci": "N",
        "gca": bal,
        "bal": bal,
        "ecl": 0,
    }
    return {**defaults, "loaded_at": datetime(2024, 1, 1), **overrides}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts (missing columns are null) or tuples in schema order."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    columns = {}
    for name, dtype in schema.items():
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            precision, scale = map(
                int, dtype.removeprefix("decimal").strip("()").split(",")
            )
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(decimals, pa.decimal128(precision, scale))
        else:
            columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def make_dataframe(spark, schema, rows):
    """Build a DataFrame; `schema` is a column-to-type mapping or the name of a source table."""
    schema = SOURCE_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def snapshots(spark, rows):
    return make_dataframe(spark, SNAPSHOT_SCHEMA, rows)


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SOURCE_SCHEMAS[table], rows), path)


def write_book(folder, **rows_by_table):
    """Write all source tables, empty unless rows are provided, and return the directory path."""
    for table in SOURCE_SCHEMAS:
        write_rows(f"{folder}/{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def count_rows_by_value(df, *columns):
    """Collect the selected columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.selectExpr(*(columns or ["*"])).collect()))


def run_sql(book_dir, sql):
    """Run SQL in DuckDB against a loan book's source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            connection.read_parquet(f"{book_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that schemas and rows match, ignoring row order. Only doubles have a tolerance."""
    left, right = (
        [f"{f.name} {f.type}" for f in table.schema] for table in (actual, expected)
    )
    assert left == right, f"{left} != {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in exact_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            left, right = next(pair for pair in pairs if pair[0][name] != pair[1][name])
            raise AssertionError(f"{name} differs:\n{left}\n{right}")


def assert_matches_sql(df, query, book_dir):
    """Assert that the DataFrame matches the query's reference SQL run against the loan book."""
    assert_same_table(df.toArrow(), run_sql(book_dir, load_reference_sql(query)))


class JobHarness:
    """Manage a streaming job's input directories and restart the job for each run."""

    def __init__(self, spark, folder, job_class, **job_options):
        self.job = job_class(spark, f"{folder}/out", **job_options)
        self.folders = {feed: f"{folder}/in/{feed}" for feed in job_class.feeds}
        self.files = 0

    def land(self, *batches):
        for (feed, folder), rows in zip(self.folders.items(), batches, strict=True):
            self.files += 1
            write_rows(f"{folder}/{self.files}.parquet", feed, rows)
        return self

    def run(self):
        self.job.start(*self.folders.values()).awaitTermination()
        return self.job.result()


class SimulatedFailure(Exception):
    """A failure injected by a test."""


@contextmanager
def stopping_in_run(name):
    """Inject a failure once a run starts writing the named table or commit record."""
    original_claim = tables.claim
    original_move = folders.move

    def failing_claim(spark, path):
        if "/runs/" in path and Path(path).name == name:
            Path(path, "_temporary").mkdir(parents=True)
            raise SimulatedFailure
        return original_claim(spark, path)

    def failing_move(spark, source, target):
        if Path(target).name == name:
            raise SimulatedFailure
        original_move(spark, source, target)

    with patch.object(tables, "claim", failing_claim), patch.object(
        folders, "move", failing_move
    ):
        with pytest.raises(SimulatedFailure):
            yield


@contextmanager
def unreadable(paths):
    """Temporarily corrupt the files so that any read inside the block fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def get_file_mtimes(folder):
    """Return each file's modification time, for checking that a directory is unchanged."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
