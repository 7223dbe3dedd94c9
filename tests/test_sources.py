"""Tests for reading Parquet sources, CSV extracts and catalog tables."""

from itertools import product

import pytest

from martwright import Sources, Store
from martwright.sources.extracts import (
    ingest_extracts,
    get_quarantine_table,
    write_extract,
)
from martwright.sources.schemas import CPT
from martwright.storage.tables import SchemaError, Table
from tests.support import at, make_df, collect_rows, collect_values

NOTES_TABLE = Table(
    "notes", "first string, id bigint, written timestamp_ntz, last string"
)
CSV_HEADER = "first,id,written,last\n"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_missing_column_raises_schema_error(spark, tmp_path):
    make_df(spark, "prs_id bigint", [(1,)]).write.parquet(str(tmp_path / "cpt.parquet"))
    with pytest.raises(SchemaError, match="cpt: cpt_code is missing"):
        Sources.from_folder(spark, str(tmp_path)).table("cpt")


def test_catalog_sources_ignore_column_case_and_extra_columns(spark):
    codes_df = make_df(spark, CPT.ddl, [(1, "a", "b", None, "c")])
    uppercase_df = codes_df.toDF(*map(str.upper, codes_df.columns))
    uppercase_df.selectExpr("0 AS extra", "*").createGlobalTempView("cpt")
    result_df = Sources.from_catalog(spark, "global_temp").cpt
    assert (result_df.columns, collect_rows(result_df)) == (
        CPT.columns,
        collect_rows(codes_df),
    )
    spark.catalog.dropGlobalTempView("cpt")


def test_extract_round_trip_preserves_arbitrary_text(spark, store, tmp_path):
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "#",
        "é𝔈",
        "\t",
        "\x00",
        "\ufeff",
        "\u2028",
    ]
    texts = [
        None,
        "null",
        "\\N",
        "x" * 50_000,
        *{"".join(p) for p in product(fragments, repeat=3)},
    ]
    timestamps = [None, at("2022-03-13 02:30:00.000001"), at("1500-03-01")]
    rows = [(text, n, timestamps[n % 3], text) for n, text in enumerate(texts)]
    original_df = make_df(spark, NOTES_TABLE.ddl, [*rows, rows[1], (None,) * 4])
    write_extract(original_df, str(tmp_path / "extract"))
    assert collect_rows(
        ingest_extracts(store, str(tmp_path / "extract"), NOTES_TABLE)
    ) == collect_rows(original_df)


def test_malformed_records_are_quarantined_with_a_reason(store, inbox):
    # These malformed records are synthetic test data.
    records = [
        "a,1,2021-03-04T10:00:00,z",
        "b,1.5,n/a,z",
        "c,3,2021,z",
        "d,4",
        "e,5,,z,extra",
    ]
    (inbox / "day [1].csv").write_text(CSV_HEADER + "\n".join(records))
    ingested_df = ingest_extracts(store, str(inbox), NOTES_TABLE)
    assert collect_rows(ingested_df) == [("a", 1, at("2021-03-04 10:00"), "z")]
    quarantined_df = store.read(get_quarantine_table(NOTES_TABLE))
    assert collect_rows(quarantined_df.selectExpr("raw_values[0]", "reason")) == [
        ("b", "id is not a bigint; written is not a timestamp_ntz"),
        ("c", "written is not a timestamp_ntz"),
        ("d", "wrong number of fields"),
        ("e", "wrong number of fields"),
    ]
    assert "e,5,,z,extra" in collect_values(quarantined_df, "raw_record")


def test_each_extract_file_is_ingested_once(store, inbox):
    assert ingest_extracts(store, str(inbox), NOTES_TABLE).isEmpty()
    for expected_count, filename in enumerate(["monday.csv", "tuesday.csv"], 1):
        (inbox / filename).write_text(CSV_HEADER + "a,1,,\n")
        for _ in range(2):
            assert (
                ingest_extracts(store, str(inbox), NOTES_TABLE).count()
                == expected_count
            )


def test_same_filename_in_another_directory_is_ingested(store, inbox):
    for day in (1, 2, 3, 4):
        (inbox / f"day {day}").mkdir()
        (inbox / f"day {day}" / "notes.csv").write_text(CSV_HEADER + f"a,{day},,\n")
    for day in (1, 3, 3):
        ingested_df = ingest_extracts(store, str(inbox / f"day {day}"), NOTES_TABLE)
    assert collect_values(ingested_df, "id") == [1, 3]
    ingested_df = ingest_extracts(store, str(inbox), NOTES_TABLE, files_per_commit=1)
    assert collect_values(ingested_df, "id") == [1, 2, 3, 4]


def test_file_modified_after_ingestion_is_rejected(store, inbox):
    (inbox / "notes.csv").write_text(CSV_HEADER + "a,1,,\n")
    ingest_extracts(store, str(inbox), NOTES_TABLE)
    (inbox / "notes.csv").write_text(CSV_HEADER + "a,1,,\nb,2,,\n")
    with pytest.raises(ValueError, match="notes.csv has changed"):
        ingest_extracts(store, str(inbox), NOTES_TABLE)


@pytest.mark.parametrize(
    "header",
    ["last,id,written,first", "first,id,written", "first,id,written,last,extra"],
)
def test_file_with_mismatched_header_is_rejected(store, inbox, header):
    (inbox / "good.csv").write_text(CSV_HEADER + "a,1,,\n")
    (inbox / "other.csv").write_text(header + "\na,1,,\n")
    with pytest.raises(Exception, match="other.csv"):
        ingest_extracts(store, str(inbox), NOTES_TABLE)
    assert not store.holds(NOTES_TABLE)
