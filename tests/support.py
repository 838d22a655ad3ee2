"""Helpers to build small tables and compare results. All people and identifiers in the tests are synthetic."""

import json
import re
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from claimhouse.operators import skew
from claimhouse.sinks import batches
from claimhouse.sources.tables import TABLE_SCHEMAS, table_path


class SimulatedCrash(Exception):
    """Raised to simulate a crash in fault injection tests."""


def stop(*args):
    raise SimulatedCrash


@contextmanager
def stopped_at(target, attr_name):
    """Patch a function or method to raise :class:`SimulatedCrash`, and assert that the block raises it."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(target, attr_name, stop)
        yield


def make_record(**overrides):
    """Build a nested record with default values. Keyword arguments override top-level or nested fields by name."""
    fields = {
        "customer_code": 1,
        "age": 30,
        "age_group": "25-34",
        "city": "Avon",
        "acquisition_channel": "Web",
        "policy_id": "P1",
        "base_coverage_amt": 1000,
        "base_premium_amt": 100,
        "sale": {
            "sale_id": 1,
            "sale_date": "2023-03-05",
            "final_premium_amt": 110,
            "sales_mode": "Online",
        },
        "revenue": {"revenue_id": 1, "revenue_date": "2023-03-07", "revenue_amt": 110},
        "claims": [10],
        "date": "2023-03-05",
        "day": 5,
        "month": 3,
        "year": 2023,
        "day_type": "weekend",
        "pii_fields": {"pan_number": "TAX-ONE", "aadhaar_number": "RESIDENT-ONE"},
    }
    for name, value in overrides.items():
        parent = next(
            node
            for node in (fields, *fields.values())
            if isinstance(node, dict) and name in node
        )
        parent[name] = value
    return fields


def make_delivery(
    delivery_id, received="2024-01-10", changed="2024-01-09", **overrides
):
    """Build a feed row from :func:`make_record`. ``received`` and ``changed`` are ISO 8601 strings."""
    timestamps = {
        "received_at": datetime.fromisoformat(received),
        "changed_at": changed and datetime.fromisoformat(changed),
    }
    return {"delivery_id": delivery_id, **timestamps, **make_record(**overrides)}


def make_line_rows(bodies):
    """Build rows for the JSON lines table, with line IDs starting at 0."""
    return [
        {"line_id": line_id, "received_at": datetime(2024, 1, 1), "body": body}
        for line_id, body in enumerate(bodies)
    ]


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark, rows, table_name="policy_records"):
    """Create a DataFrame from ``rows`` with the schema of the named table."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder, **tables):
    """Write all tables to ``folder`` and return its path. Tables with no rows supplied are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def append_table_file(folder, table_name, data):
    """Append an Arrow table to the named table's directory as a new Parquet file."""
    table_dir = Path(table_path(folder, table_name))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(data, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_inbound_files(folder, files):
    """Write a mapping of file names to text or bytes into ``folder``, and return the folder's path."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def hadoop_only_uri(spark, folder):
    """Mount a local folder on ViewFS, which does not support concat, and return a URI that only Hadoop can open."""
    mount_table = uuid.uuid4().hex
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", Path(folder).as_uri()
    )
    return f"viewfs://{mount_table}/data"


def stored_text(folder):
    """Return the contents of all files under ``folder`` as one string, decoding Parquet files."""
    files = sorted(path for path in Path(folder).rglob("*") if path.is_file())
    return "".join(
        (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text(errors="replace")
        )
        for path in files
    )


def parse_json_records(text):
    """Parse a JSON object or array of objects into a list using Python's parser. Return None for any other text."""
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(element, dict) for element in objects) else None


def row_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return _arrow_row_multiset((df.select(*columns) if columns else df).toArrow())


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df, statement, data_dir):
    """Assert that column names, types and rows match the DuckDB result.

    Row order is ignored, and floats are compared to twelve significant digits.
    """
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    unexpected = _arrow_row_multiset(actual) - _arrow_row_multiset(expected)
    missing = _arrow_row_multiset(expected) - _arrow_row_multiset(actual)
    assert (unexpected.most_common(3), missing.most_common(3)) == ([], [])


def explain_plans(df):
    """Return the parsed, analysed, optimised and physical plans of a DataFrame as text."""
    return df._jdf.queryExecution().toString()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df):
    """Return the input column names of each shuffle in a DataFrame's physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def rows_scanned(df):
    """Execute a DataFrame and return the number of rows output by its file scans."""
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


@contextmanager
def configured(spark, options):
    """Temporarily set Spark session options, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def plans_for_large_data(spark):
    """Force small inputs through the large-data code paths: salted joins, snapshots and pruned lookups."""
    with pytest.MonkeyPatch.context() as patch, configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(skew, "ROWS_PER_SALT", 5)
        patch.setattr(skew, "MAX_HOT_KEYS", 3)
        patch.setattr(batches, "BATCHES_PER_SNAPSHOT", 1)
        yield


def _arrow_row_multiset(table):
    return Counter(
        zip(*[map(_normalise_value, column.to_pylist()) for column in table.columns])
    )


def _normalise_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value
