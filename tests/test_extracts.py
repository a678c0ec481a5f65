"""Tests for extract deduplication, history, merging and loading, using synthetic rows."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from onefold import Catalog, ConfigError, Table, TableStore
from onefold.functions.frames import create_literal_df
from onefold.operators.constraints import ForeignKey, UniqueKey, check_constraints
from onefold.operators.joins import upsert
from onefold.operators.snapshot import (
    compare_delivery,
    get_latest_versions,
    build_version_history,
)
from onefold.plans.extracts import merge_delivery
from onefold.sources import intake
from onefold.sources.csv_extracts import CSV_OPTIONS, load_extract_files
from tests.helpers import row_multiset, day, executed_plan

NOTES = Table(
    "notes",
    "id bigint, text string, last_modified timestamp_ntz, extract_ts timestamp_ntz",
    key=("id",),
    widths={"text": 50_000},
)
HEADER = "id,text,last_modified,extract_ts\n"

times = st.sampled_from([None, day(1), day(2)])
extracted_rows = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, "", "a", "Ｚ", "𠌜"]),
        times,
        times,
    ),
    max_size=12,
)


def expected_latest_rows(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: [(value is not None, value) for value in reversed(row[1:])],
    )
    return list({row[0]: row for row in sorted_rows}.values())


def notes(spark, rows):
    return create_literal_df(spark, rows, NOTES.schema)


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(rows=extracted_rows)
def test_latest_version_is_selected_by_timestamp_then_value(spark, rows):
    assert row_multiset(get_latest_versions(notes(spark, rows), NOTES)) == row_multiset(
        expected_latest_rows(rows)
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(earlier=extracted_rows, delivered=extracted_rows)
def test_incremental_merge_matches_full_refresh(spark, earlier, delivered):
    before = expected_latest_rows(earlier)
    after = expected_latest_rows(earlier + delivered)
    upserts_df, superseded_df = compare_delivery(
        notes(spark, before), notes(spark, delivered), NOTES
    )
    assert (row_multiset(upserts_df), row_multiset(superseded_df)) == (
        row_multiset(after) - row_multiset(before),
        row_multiset(before) - row_multiset(after),
    )
    assert row_multiset(
        upsert(notes(spark, before), upserts_df, NOTES.key)
    ) == row_multiset(after)


def test_late_and_duplicate_deliveries_do_not_overwrite_current_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    old_rows = [(1, "old", None, day(1)), (None, "old", None, None)]
    new_rows = [(1, "new", None, day(2))]
    for delivery in (old_rows, new_rows, new_rows, old_rows):
        merged_df = merge_delivery(store, notes(spark, delivery), NOTES)
    assert row_multiset(merged_df) == row_multiset([new_rows[0], old_rows[1]])

    current_df = Catalog(spark, store.location).view("view_notes")
    assert row_multiset(current_df) == row_multiset(merged_df.drop("extract_ts"))
    assert "row_number" not in executed_plan(current_df)


def test_catalog_without_location_reads_session_tables_with_declared_types(spark):
    source_df = notes(spark, [(1, "a", None, day(1))]).selectExpr(
        "'x' AS extra", "* EXCEPT (id)", "int(id) AS id"
    )
    source_df.createOrReplaceTempView("notes")
    current_df = Catalog(spark, None, (NOTES,)).view("view_notes")
    assert current_df.dtypes[0] == ("id", "bigint") and row_multiset(
        current_df
    ) == row_multiset([(1, "a", None)])


def test_constraint_violations(spark):
    versions = [(None, None), (1, None), (1, None), (1, day(1))]
    tables = {
        "notes": notes(
            spark, [(key, None, None, extract_ts) for key, extract_ts in versions]
        ),
        "replies": create_literal_df(spark, zip([1, 8, 8, None]), "note_id bigint"),
    }
    unique_keys = [UniqueKey("notes", "id", ("extract_ts",))]
    foreign_keys = [ForeignKey("replies", "note_id", "notes")]
    assert row_multiset(
        check_constraints(tables.get, unique_keys, foreign_keys).drop(
            "table_name", "column_name"
        )
    ) == row_multiset(
        [("null_key", None, 1), ("duplicate_key", 1, 2), ("orphan", 8, 2)]
    )


def test_csv_load_round_trips_edge_case_strings_and_is_idempotent(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\t x ",
        "#x",
        "null",
        "𠌜" * 40_000,
    ]
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [(key, text, dst_gap_ts, day(1)) for key, text in enumerate(texts)]
    store = TableStore(spark, str(tmp_path / "raw"))
    landing_dir = tmp_path / "landing [new]"
    writer = notes(spark, rows).write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(str(landing_dir))

    first_snapshot = load_extract_files(store, str(landing_dir), NOTES)
    assert row_multiset(first_snapshot.read("notes")) == row_multiset(rows)
    assert (
        load_extract_files(store, str(landing_dir), NOTES).number
        == first_snapshot.number
    )

    (landing_dir / "late copy [1].csv").write_text(
        HEADER + "99,late,,2024-01-02 00:00:00\n"
    )
    load_extract_files(store, str(landing_dir), NOTES)
    assert row_multiset(Catalog(spark, store.location).table("notes")) == row_multiset(
        [*rows, (99, "late", None, day(2))]
    )


def test_quarantines_invalid_rows_with_reason(spark, tmp_path):
    # Synthetic rows; all but the last are deliberately invalid.
    lines = [
        ",a,,",
        "1,a,,",
        f"2,{'x' * 50_001},,2024-01-01",
        "three,a,,2024-01-01",
        "4,too few",
        "5,a,,2024-01-01",
    ]
    (tmp_path / "notes.csv").write_text(HEADER + "\n".join(lines))
    snapshot = load_extract_files(
        TableStore(spark, str(tmp_path / "raw")), str(tmp_path), NOTES
    )
    assert [row.id for row in snapshot.read("notes").collect()] == [5]
    assert row_multiset(
        snapshot.read("notes_quarantine").select("id", "status")
    ) == row_multiset(
        [
            (None, "null_id"),
            (1, "null_extract_ts"),
            (2, "too_long"),
            (None, "malformed"),
            (4, "malformed"),
        ]
    )


def test_rejects_file_missing_declared_column(spark, tmp_path):
    (tmp_path / "good.csv").write_text(HEADER + "1,a,,2024-01-01\n")
    (tmp_path / "bad.csv").write_text("id,last_modified,extract_ts\n2,,2024-01-01\n")
    store = TableStore(spark, str(tmp_path / "raw"))
    with pytest.raises(Exception, match="bad.csv"):
        load_extract_files(store, str(tmp_path), NOTES)
    assert store.snapshot().number == 0


@pytest.mark.parametrize("order", [("load", "merge"), ("merge", "load")])
def test_catalog_combines_plain_parquet_loaded_and_merged_rows(spark, tmp_path, order):
    raw_dir = str(tmp_path / "raw")
    notes(spark, [(key, "plain", None, day(2)) for key in (1, 2, 3)]).write.parquet(
        f"{raw_dir}/notes.parquet"
    )
    (tmp_path / "notes.csv").write_text(
        HEADER + "1,loaded,,2024-01-03\n2,loaded,,2024-01-01\n"
    )
    delivery_df = notes(
        spark, [(1, "merged", None, day(1)), (2, "merged", None, day(3))]
    )
    for step in order:
        if step == "merge":
            merge_delivery(TableStore(spark, raw_dir), delivery_df, NOTES)
        else:
            load_extract_files(TableStore(spark, raw_dir), str(tmp_path), NOTES)
    current_df = (
        Catalog(spark, raw_dir, (NOTES,)).view("view_notes").select("id", "text")
    )
    assert row_multiset(current_df) == row_multiset(
        [(1, "loaded"), (2, "merged"), (3, "plain")]
    )
    with pytest.raises(ConfigError, match="no history"):
        Catalog(spark, raw_dir, (NOTES,), before=day(3)).view("view_notes")


def test_load_filters_by_extension_and_reloads_modified_files(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(intake, "FILES_PER_COMMIT", 2)
    store = TableStore(spark, str(tmp_path / "raw"))
    (tmp_path / "UP.CSV").write_text(HEADER + "1,upper,,2024-01-01\n")
    (tmp_path / "crlf.csv").write_text(
        HEADER + '2,"two\nlines",,2024-01-01\n', newline="\r\n"
    )
    (tmp_path / "daily.csv").write_text(HEADER + "3,monday,,2024-01-01\n")
    (tmp_path / "z.csv.part").write_text(HEADER + "4,partial,,2024-01-01\n")
    load_extract_files(store, str(tmp_path), NOTES)
    (tmp_path / "daily.csv").write_text(HEADER + "3,tuesday,,2024-01-02\n")
    loaded_df = load_extract_files(store, str(tmp_path), NOTES).read("notes")
    assert row_multiset(loaded_df.select("text")) == row_multiset(
        zip(["upper", "two\r\nlines", "monday", "tuesday"])
    )
    assert "z.csv.part" in caplog.text


def test_catalog_casts_to_declared_types_and_requires_declared_columns(spark, tmp_path):
    df = notes(spark, [(1, "a", None, day(1))])
    df.selectExpr("cast(id AS decimal(38, 0)) AS ID", "* EXCEPT (id)").write.parquet(
        f"{tmp_path}/a/notes.parquet"
    )
    df.withColumnRenamed("text", "body").write.parquet(f"{tmp_path}/b/notes.parquet")
    actual_df = Catalog(spark, f"{tmp_path}/a", (NOTES,)).table("notes")
    assert (actual_df.dtypes, row_multiset(actual_df)) == (df.dtypes, row_multiset(df))
    with pytest.raises(ConfigError, match=r"notes lacks the columns \['text'\]"):
        Catalog(spark, f"{tmp_path}/b", (NOTES,)).table("notes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_parsing_is_strict_and_preserves_embedded_line_breaks(
    spark, tmp_path, line_end
):
    # Synthetic rows with deliberately invalid fields.
    malformed_lines = [
        "1.5,a,,2024-01-01",
        '"1,2",a,,2024-01-01',
        "3,a,1980,2024-01-01",
        "4,a,,2024-01-01 junk",
    ]
    well_formed_lines = [
        '5,"a\r\nb\nc\r",,"2024-01-01"',
        '6.0,"",,2024-01-01 00:00:00',
        "7,,,",
    ]
    (tmp_path / "my notes.csv").write_bytes(
        line_end.join(
            [HEADER.strip(), *malformed_lines, "", *well_formed_lines, ""]
        ).encode()
    )
    snapshot = load_extract_files(
        TableStore(spark, str(tmp_path / "raw")), str(tmp_path), NOTES
    )
    assert row_multiset(snapshot.read("notes")) == row_multiset(
        [(5, "a\r\nb\nc\r", None, day(1)), (6, "", None, day(1))]
    )
    quarantine_df = snapshot.read("notes_quarantine").selectExpr(
        "status", "faulty_column", "get(faults, 0).value"
    )
    expected_errors = [
        ("id", "1.5"),
        ("id", "1,2"),
        ("last_modified", "1980"),
        ("extract_ts", "2024-01-01 junk"),
    ]
    assert row_multiset(quarantine_df) == row_multiset(
        [
            *(("malformed", *error) for error in expected_errors),
            ("null_extract_ts", None, None),
        ]
    )
