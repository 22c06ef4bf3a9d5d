"""Test data builders and result comparison helpers. All people and companies are fictional."""

import io
import math
import zipfile
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.operators.cleaning import enrich_company, cast_cells
from rollbook.queries.definitions import get_definition
from rollbook.schema import EXPORT_COLUMNS

_TIMESTAMP_TYPE = pa.timestamp("us")
_EXPORT_FIELDS = [(column, pa.string()) for column in EXPORT_COLUMNS]
SCHEMAS = {
    "enrollments": pa.schema([("row_id", pa.int64()), *_EXPORT_FIELDS]),
    "enrollment_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("exported_at", _TIMESTAMP_TYPE),
            ("received_at", _TIMESTAMP_TYPE),
            *_EXPORT_FIELDS,
        ]
    ),
    "export_archives": pa.schema(
        [
            ("download_id", pa.int64()),
            ("report_id", pa.int64()),
            ("requested_at", _TIMESTAMP_TYPE),
            ("landed_at", _TIMESTAMP_TYPE),
            ("export_status", pa.string()),
            ("payload", pa.binary()),
        ]
    ),
    "saved_exports": pa.schema(
        [
            ("report_id", pa.int64()),
            ("saved_at", _TIMESTAMP_TYPE),
            ("csv_text", pa.string()),
        ]
    ),
    "consumer_domains": pa.schema([("email_domain", pa.string())]),
    "report_periods": pa.schema(
        [
            ("period_id", pa.int64()),
            ("starts_at", _TIMESTAMP_TYPE),
            ("ends_at", _TIMESTAMP_TYPE),
        ]
    ),
}
_SPARK_TYPES = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}

DEFAULT_ROW = {
    "username": "ada",
    "company": "Acme",
    "email": "ada@acme.example",
    "last_access": "2025-01-10 08:00:00",
    "course": "Basics",
    "enrollment_date": "2025-01-05 09:00:00",
    "status": "Enrolled",
    "progress": "0",
}
CSV_HEADER = (
    "Username,Email,User Last Access Date,Course title,Completion Date,Enrollment Date"
)


def make_input_df(spark, table_name, rows):
    """Build a DataFrame from dicts using the schema of the named input table."""
    schema = SCHEMAS[table_name]
    ddl_schema = ", ".join(
        f"{f.name} {_SPARK_TYPES.get(f.type, 'timestamp_ntz')}" for f in schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema), ddl_schema)


def make_raw_df(spark, *row_overrides):
    """Build a raw master export with one row per dict of overrides to ``DEFAULT_ROW``."""
    rows = (
        {"row_id": n, **DEFAULT_ROW, **overrides}
        for n, overrides in enumerate(row_overrides, start=1)
    )
    return make_input_df(spark, "enrollments", rows)


def make_enriched_df(spark, *row_overrides):
    """Build rows with ``make_raw_df``, then cast the columns and enrich the company."""
    return enrich_company(cast_cells(make_raw_df(spark, *row_overrides)))


def make_export_csv(*usernames):
    """Build a valid CSV export with one record per username."""
    records = [
        f"{name},{name}@acme.example,2025-01-10,Basics,,2025-01-05"
        for name in usernames
    ]
    return "\n".join([CSV_HEADER, *records]) + "\n"


def make_zip_archive(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive built from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_download(download_id, report_id, day, csv_text, **overrides):
    """Build a successful download of ``csv_text``, requested on the given day of March 2026."""
    return {
        "download_id": download_id,
        "report_id": report_id,
        "requested_at": datetime(2026, 3, day),
        "export_status": "SUCCEEDED",
        "payload": make_zip_archive({"report.csv": csv_text}),
        **overrides,
    }


def add_parquet_file(data_dir, table_name, rows):
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def read_input_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql_definition(data_dir, name):
    """Run the named SQL definition on ``data_dir`` with DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(get_definition(name)).to_arrow_table()


def to_sorted_tuples(table, *columns):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted with nulls first."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return sort_nulls_first(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def sort_nulls_first(rows):
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def column_values(table, column):
    """Return the values of a column, ordered by ``row_id``."""
    return [value for _, value in to_sorted_tuples(table, "row_id", column)]


def assert_tables_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and comparing doubles approximately."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b
