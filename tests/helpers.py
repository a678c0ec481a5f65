"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql.types import StructType

from onefold import PATIENT, Catalog, State
from onefold.functions.frames import create_literal_df
from onefold.operators.migration import migrate_master
from onefold.operators.snapshot import get_latest_snapshot
from onefold.sources.catalog import view_name
from onefold.specs import LINK_SCHEMA

ATTRIBUTES = PATIENT.attribute_names
VALUE_SCHEMA = (
    ", ".join(f"{a.name} {a.data_type}" for a in PATIENT.attributes)
    + ", last_modified_ts timestamp_ntz"
)
RECORD_SCHEMA = f"source_id bigint, uid string, {VALUE_SCHEMA}, admitted boolean"
DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def day(day_of_month):
    """Return midnight on the given day of January 2024."""
    return None if day_of_month is None else datetime(2024, 1, day_of_month)


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts; missing columns are null."""
    columns = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [[row.get(name) for name in columns] for row in rows], schema
    )


def make_records_df(spark, records):
    return make_df(
        spark,
        [{"source_id": 1, "admitted": True, **record} for record in records],
        RECORD_SCHEMA,
    )


def make_master_df(spark, masters):
    return migrate_master(
        make_df(spark, masters, f"id bigint, {VALUE_SCHEMA}"), PATIENT
    )


def make_state(spark, masters, links):
    """Build a state from master dicts and ``(source_id, uid, master_id)`` links."""
    rows = [
        (link_id, master, source, uid, day(1), None)
        for link_id, (source, uid, master) in enumerate(links, 1)
    ]
    return State(
        make_master_df(spark, masters), create_literal_df(spark, rows, LINK_SCHEMA)
    )


def make_catalog(spark, domain=PATIENT, **tables):
    """Build a catalog from the given dict rows; the domain's other tables are empty."""
    views = {}
    for table in domain.tables:
        df = make_df(spark, tables.get(table.name, []), table.schema)
        views[view_name(table)] = get_latest_snapshot(df, table) if table.key else df
    return Catalog(spark, None, domain.tables, views)


def write_tables(spark, folder, domain=PATIENT, **tables):
    """Write the given dict rows as input tables; the domain's other tables are empty."""
    for table in domain.tables:
        df = make_df(spark, tables.get(table.name, []), table.schema)
        df.coalesce(1).write.parquet(f"{folder}/{table.name}.parquet")
    return str(folder)


def random_person(rng, variety=3):
    """Generate low-cardinality attributes and a timestamp, so key collisions, chained matches and ties are common."""

    def sample_value(values, null_rate=0.25):
        return None if rng.random() < null_rate else rng.choice(values)

    person = {
        "nhs_number": sample_value([-7, 0, *range(1, 12 * variety)], null_rate=0.6),
        "first_name": sample_value(
            ["Ada", "ada", "", "𠌜", "Ｚ"][:variety], null_rate=0.1
        ),
        "last_name": sample_value(
            ["Okoro", "Okoro ", "Émile"][:variety], null_rate=0.1
        ),
        "dob": sample_value(
            [date(1980, 1, i) for i in range(1, variety + 1)], null_rate=0.1
        ),
        "post_code": sample_value([f"P{i}" for i in range(variety)], null_rate=0.1),
        "email_address": sample_value(
            [f"{i}@mail.example" for i in range(5 * variety)]
        ),
        "last_modified_ts": sample_value([day(i) for i in range(1, 7)], null_rate=0.1),
    }
    if rng.random() < 0.15:
        person.update(nhs_number=None, first_name=None, last_name=None, post_code=None)
    return person


def row_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples; floats are compared to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{v:.9f}" if isinstance(v, float) else v for v in row) for row in rows
    )


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def assert_equals_sql(df, duck, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = duck.execute(sql)
    columns = [
        (name, str(data_type).lower()) for name, data_type, *_ in expected.description
    ]
    assert df.dtypes == [
        (name, DUCKDB_TYPES.get(data_type, data_type)) for name, data_type in columns
    ]
    expected_rows = row_multiset(expected.fetchall())
    actual_rows = row_multiset(df)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def bytes_read(spark):
    """Yield a function that, after the block exits, returns the file bytes Spark read in it, including checkpoints."""

    def get_total_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    byte_counts = [get_total_bytes_read()]
    yield lambda: byte_counts[1] - byte_counts[0]
    byte_counts.append(get_total_bytes_read())
