"""Tests for CSV ingestion from a file table and a landing directory. All file contents are synthetic."""

import csv
import io
import os
import random
from datetime import UTC, date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import substring_index, transform

from martwright.functions.csv_text import MAX_FIELD_LINES, csv_fields, csv_records
from martwright.plans import loading
from martwright.queries.ingest.files import load_declared_sources
from martwright.sources import deliveries
from martwright.sources.csv_files import read_csv
from martwright.sources.landing import RECORDS_PER_CHUNK, DropFolder, FileTable
from martwright.sources.schemas import Source
from martwright.streaming.file_loads import load_new_files
from tests.support import (
    assert_expected_schema,
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    run_reference_sql,
    write_tables,
)

NOTES_SOURCE = Source("notes", {"id": "bigint", "weight": "double", "text": "string"})
TAGS_SOURCE = Source("tags", {"tag": "string"}, pattern=r"all-tags\.csv")
RECENTLY = datetime(2020, 1, 1)
NO_CLOCK = datetime(1970, 1, 2)


@pytest.fixture(params=[FileTable, DropFolder])
def deliver(request, spark, tmp_path):
    """Return a factory that builds a FileTable or DropFolder from `{name: text}`.

    Files under `old/` get an incorrect modification time near the Unix epoch.
    """

    def create_landing(files, sources=(NOTES_SOURCE, TAGS_SOURCE)):
        file_rows = [
            (name, NO_CLOCK if name.startswith("old/") else RECENTLY, text)
            for name, text in files.items()
        ]
        if request.param is FileTable:
            return FileTable(
                spark,
                write_tables(tmp_path / "tables", landing_files=file_rows),
                sources,
            )
        for name, modified_at, text in file_rows:
            path = tmp_path / "drop" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(text.encode())
            os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))
        return DropFolder(spark, tmp_path / "drop", sources)

    return create_landing


def to_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


EDGE_CASE_FILES = {
    "a/notes_1.csv": '\ufeff"TEXT",Id,extra\r\n"a,""b""\nc\\",-7,x\r\n  padded ,,"y"\r\n"",8,',
    "a/notes_2.csv": (
        'id,weight,text\n1,1.5\n2,2,b,c\n3,"12,90",c\nn/a,1,d\n"4\n",1,e\n1234567890123456789,1,f\n5,-0.25,g\n'
    ),
    "b/notes_3.csv": "id,weight,text\n",
    "b/notes_4.csv.tmp": 'id,weight,text\n9,9,"cut off',
    "b/draft_notes_5.csv": "id,weight,text\n9,9,draft\n",
    "old/notes_6.csv": "id,weight,text\n9,9,old\n",
}


def test_load_maps_columns_by_header_and_quarantines_malformed_records(
    deliver, warehouse
):
    landing = deliver(EDGE_CASE_FILES)
    for _ in range(2):
        loading.load_raw_tables(landing, warehouse)
    assert_same_rows(
        warehouse.read("raw_notes").drop("file_path"),
        [
            (-7, None, 'a,"b"\nc\\'),
            (None, None, "  padded "),
            (8, None, None),
            (5, -0.25, "g"),
        ],
    )
    assert_same_rows(
        warehouse.read(loading.REJECTS_TABLE)
        .filter("file_path LIKE '%a/notes_2.csv'")
        .select("record", "reason"),
        [
            ("1,1.5", "2 fields under 3 column names"),
            ("2,2,b,c", "4 fields under 3 column names"),
            ('3,"12,90",c', "weight is not a double"),
            ("n/a,1,d", "id is not a bigint"),
            ('"4\n",1,e', "id is not a bigint"),
            ("1234567890123456789,1,f", "id is not a bigint"),
        ],
    )
    report = loading.build_load_report(warehouse, landing.sources)
    assert collect_sorted_rows(report) == [
        ("notes", 3, 4, 6, 5, 18),
        ("tags", 0, 0, 0, 0, 0),
    ]


def test_loading_one_source_preserves_other_sources(deliver, warehouse):
    files = {**EDGE_CASE_FILES, "all-tags.csv": "tag\nred\nblue,green\n"}
    loading.load_raw_tables(deliver(files, [NOTES_SOURCE]), warehouse)
    loading.load_raw_tables(deliver(files, [TAGS_SOURCE]), warehouse)
    report = loading.build_load_report(warehouse, [NOTES_SOURCE, TAGS_SOURCE])
    assert collect_sorted_rows(report) == [
        ("notes", 3, 4, 6, 5, 18),
        ("tags", 1, 1, 1, 0, 3),
    ]


def test_schema_inference_and_header_drift(deliver):
    landing = deliver(
        {
            **EDGE_CASE_FILES,
            "all-tags.csv": "tag,zip,size,unused\nred,01310,1,\nblue,7,2.5,\n",
        }
    )
    assert collect_sorted_rows(
        deliveries.infer_schemas(landing.records(landing.contents()))
    ) == [
        ("notes", "extra", 1, 2, 0, 0, "string"),
        ("notes", "id", 3, 7, 4, 0, "string"),
        ("notes", "text", 3, 7, 0, 0, "string"),
        ("notes", "weight", 2, 5, 3, 1, "string"),
        ("tags", "size", 1, 2, 1, 1, "double"),
        ("tags", "tag", 1, 2, 0, 0, "string"),
        ("tags", "unused", 1, 0, 0, 0, "string"),
        ("tags", "zip", 1, 2, 2, 0, "bigint"),
    ]
    assert collect_sorted_rows(
        deliveries.detect_header_drift(landing.headers(), landing.sources).drop(
            "file_path"
        )
    ) == [
        ("notes", 3, 3, "WEIGHT", "EXTRA", 6),
        ("tags", 4, 1, "", "SIZE,UNUSED,ZIP", 3),
    ]


def test_quote_in_unquoted_field_does_not_merge_records(deliver):
    landing = deliver(
        {"notes_1.csv": 'id,text\n1,5" disk\n2,"two\nlines"\n3,8" disk\n'}
    )
    parsed_df = deliveries.parse_records(
        landing.records(landing.contents()), landing.sources
    )
    accepted_df = deliveries.select_accepted_rows(parsed_df, NOTES_SOURCE).select(
        "id", "text"
    )
    assert collect_sorted_rows(accepted_df) == [
        (1, '5" disk'),
        (2, "two\nlines"),
        (3, '8" disk'),
    ]


def test_unquoted_field_can_end_with_quote(deliver):
    records = [(0, 'tv 42"'), *((n, "fine") for n in range(1, 1000))]
    landing = deliver(
        {"notes_1.csv": "text,id\n" + "".join(f"{text},{n}\n" for n, text in records)}
    )
    parsed_df = deliveries.parse_records(
        landing.records(landing.contents()), landing.sources
    )
    assert (
        collect_sorted_rows(
            deliveries.select_accepted_rows(parsed_df, NOTES_SOURCE).select(
                "id", "text"
            )
        )
        == records
    )


def test_quote_not_closed_within_line_limit_is_literal(deliver):
    def make_multiline_record(num_newlines):
        return '1,"open' + "\n2,b" * num_newlines + '"\n'

    at_limit = make_multiline_record(MAX_FIELD_LINES)
    over_limit = make_multiline_record(MAX_FIELD_LINES + 1)
    landing = deliver({"notes_1.csv": f'id,text\n{at_limit}{over_limit}3,"c\n4,d'})
    assert (
        landing.records(landing.contents()).dropna().count()
        == 1 + (MAX_FIELD_LINES + 2) + 2
    )


def test_drop_folder_and_file_table_split_records_identically(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "400")
    set_conf("spark.sql.files.openCostInBytes", "0")
    rng, files = random.Random(0), {}
    for index in range(8):
        tokens = [
            '"',
            '"',
            '""',
            ",",
            ",",
            "a",
            *[rng.choice(["\n", "\r\n"])] * (1 + index % 3),
        ]
        files[f"notes_{index}.csv"] = "id,text\n" + "".join(rng.choices(tokens, k=1000))
        (tmp_path / f"notes_{index}.csv").write_bytes(
            files[f"notes_{index}.csv"].encode()
        )
    table_dir = write_tables(
        tmp_path / "_table",
        landing_files=[(name, RECENTLY, text) for name, text in files.items()],
    )
    folder_records, table_records = (
        collect_sorted_rows(
            landing.records(landing.contents())
            .dropna()
            .select(substring_index("file_path", "/", -1), "record")
        )
        for landing in (
            DropFolder(spark, tmp_path, [NOTES_SOURCE]),
            FileTable(spark, table_dir, [NOTES_SOURCE]),
        )
    )
    assert (
        folder_records == table_records
        and sum("\n" in record for _, record in table_records) > 100
    )


def test_full_and_incremental_loads_write_the_same_columns(deliver, warehouse):
    files = {"notes_1.csv": "id\n1\n"}
    loading.load_raw_tables(deliver(files), warehouse)
    load_new_files(
        deliver(files | {"notes_2.csv": "id\n2\n"}), warehouse
    ).awaitTermination()
    loaded_df = warehouse.read("raw_notes").select(
        "id", substring_index("file_path", "/", -1)
    )
    assert collect_sorted_rows(loaded_df) == [(1, "notes_1.csv"), (2, "notes_2.csv")]


def test_source_without_declared_columns_loads_with_inferred_schema(deliver, warehouse):
    files = {
        "r-1.csv": "Zip,unit.price,no`te\n01310,1,n/a\nshort\n",
        "r-2.csv": "unit.price,no`te\n-0.0,7\n0,\n",
    }
    late_start_source = Source("notes", start_date=date(2021, 1, 1))
    landing = deliver(
        files | EDGE_CASE_FILES,
        [Source("returns", pattern=r"r-\d\.csv"), late_start_source, Source("absent")],
    )
    for _ in range(2):
        loaded_sources = loading.load_inferred_tables(landing, warehouse)
    assert collect_sorted_rows(warehouse.read("raw_returns")) == [
        (None, 0, None),
        ("7", 0, None),
        ("n/a", 1, 1310),
    ]
    assert collect_sorted_rows(
        warehouse.read(loading.REJECTS_TABLE).select("source", "record")
    ) == [("returns", "short")]
    assert collect_sorted_rows(
        loading.build_column_report(warehouse, loaded_sources)
    ) == [
        ("returns", "no`te", "string", 3, 1, 2, None, 4),
        ("returns", "unit.price", "double", 3, 0, 2, 1.0, 0),
        ("returns", "zip", "bigint", 3, 2, 1, 1310.0, 0),
    ]
    assert loading.build_column_report(warehouse, []).isEmpty()


def test_declared_sources_match_inferred_types_and_non_null_counts(
    spark, damaged_tables
):
    report = load_declared_sources(spark, damaged_tables)
    assert_expected_schema("load_declared_sources", report)
    actual_df = report.filter("source <> 'draft_orders'")
    reference_rows = run_reference_sql("infer_file_schemas", damaged_tables)
    assert_same_rows(
        actual_df.selectExpr(
            "source", "column_name", "row_count - null_count", "data_type"
        ),
        [
            (source, name, non_null_count, data_type)
            for source, name, _, non_null_count, *_, data_type in reference_rows
        ],
    )


def test_large_file_splits_preserve_quoted_newlines(deliver, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "20000")
    texts = ["plain", 'say "hi"', "two\nlines", '\n\n"\n', "crlf\r\ninside", "é,😀"]
    records = [
        (n, n / 4, texts[n % len(texts)]) for n in range(2 * RECORDS_PER_CHUNK + 1)
    ]
    records[1000] = (1000, 0.0, 'a "long" comment,\n' * 5000)
    landing = deliver({"notes_1.csv": to_csv([NOTES_SOURCE.columns, *records])})
    parsed_df = deliveries.parse_records(
        landing.records(landing.contents()), landing.sources
    )
    assert_same_rows(
        deliveries.select_accepted_rows(parsed_df, NOTES_SOURCE).drop("file_path"),
        records,
    )


FIELD_STRATEGY = st.text('ab ,"\n\\\té😀', max_size=6)
FILE_STRATEGY = st.tuples(
    st.lists(st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=5),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(FILE_STRATEGY, min_size=20, max_size=20))
def test_csv_records_round_trip(spark, files):
    texts = [
        (to_csv(records, lineterminator=line_ending, quoting=quoting),)
        for records, line_ending, quoting in files
    ]
    parsed_rows = (
        create_dataframe(spark, texts, "text string")
        .select(transform(csv_records("text"), csv_fields))
        .collect()
    )
    assert [records for (records,) in parsed_rows] == [
        records for records, _, _ in files
    ]


def test_read_csv_filters_files_and_infers_or_applies_schema(spark, tmp_path):
    (tmp_path / "new.csv").write_text('zip,text\n01310,"a ""b""\nc"\n')
    (tmp_path / "old.csv").write_text("zip,text\n1,old\n")
    (tmp_path / "other.txt").write_text("zip,text\n2,other\n")
    os.utime(tmp_path / "old.csv", (0, 1000))
    read_options = {"path": str(tmp_path), "start_date": date(2000, 1, 1)}
    assert collect_sorted_rows(read_csv(spark, **read_options)) == [(1310, 'a "b"\nc')]
    assert collect_sorted_rows(
        read_csv(spark, **read_options, schema="zip string, text string")
    ) == [("01310", 'a "b"\nc')]
