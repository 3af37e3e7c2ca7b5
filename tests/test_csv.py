"""The files in these tests are synthetic, including the malformed ones."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from flintwork.plans import csv_exports
from flintwork.sources.csv import (
    list_csv_folder,
    parse_csv_files,
    read_csv_folder,
    read_large_csv_files,
    split_by_schema,
)
from flintwork.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    many,
    get_physical_plan,
    read_stored_rows,
)

FILES_SCHEMA = "file_name string, content string"
RECORDS = st.lists(
    st.lists(
        st.text('a ,"\\\n\r#\N{GRINNING FACE}', max_size=5), min_size=1, max_size=4
    ),
    max_size=4,
)
QUOTING_MODES = st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])


@given(many(st.tuples(RECORDS, st.sampled_from(["\n", "\r\n"]), QUOTING_MODES), 20))
def test_csv_records_round_trip(spark, files):
    file_rows, expected = [], []
    for file_index, (records, line_ending, quoting) in enumerate(files):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            [["x", "y", "z"], *records]
        )
        file_rows.append((str(file_index), buffer.getvalue()))
        for record in records:
            expected.append(
                (
                    str(file_index),
                    *[field or None for field in [*record, "", ""][:3]],
                    len(record) == 3,
                )
            )
    assert_rows_equal(
        parse_csv_files(make_dataframe(spark, file_rows, FILES_SCHEMA)), expected
    )


def test_resolves_columns_by_name_in_each_header(spark):
    files_df = make_dataframe(
        spark,
        [
            ("1", "\N{BYTE ORDER MARK}x,y\n1,2"),
            ("2", '\n"y",w,x\n3,4,5'),
            ("3", "y\n6"),
        ],
        FILES_SCHEMA,
    )
    expected = [("1", "1", "2", True), ("2", "5", "3", True), ("3", None, "6", True)]
    assert_rows_equal(parse_csv_files(files_df, ["x", "y"]), expected)


def test_malformed_quoting_does_not_affect_other_records(spark):
    files_df = make_dataframe(
        spark, [("1", 'x,y\n5\'10",a\n"unclosed,b\nlast,c')], FILES_SCHEMA
    )
    assert_rows_equal(
        parse_csv_files(files_df).select("x", "y"),
        [("5'10\"", "a"), ('"unclosed', "b"), ("last", "c")],
    )


def test_parsing_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        parse_csv_files(read_table(spark, sample_dir, "csv_files"))
    )


def test_folder_source_matches_table_source(spark, sample_dir, tmp_path):
    files = read_stored_rows(sample_dir, "csv_files", "file_name", "content")
    for name, content in files:
        (tmp_path / name).write_bytes(content.encode())
    records_df = read_csv_folder(spark, str(tmp_path), csv_exports.EXPORT_SCHEMA.names)
    assert_rows_equal(
        records_df,
        parse_csv_files(make_dataframe(spark, files, FILES_SCHEMA)).collect(),
    )
    for job in csv_exports.csv_adults_by_city, csv_exports.csv_typed_load:
        expected = job(spark, sample_dir).collect()
        for large_files in (False, True):
            assert_rows_equal(
                job(
                    spark, sample_dir, csv_folder=str(tmp_path), large_files=large_files
                ),
                expected,
            )


def test_folder_reader_preserves_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'x,y\r\n"a\r\nb","c\r"\r\n')
    assert_rows_equal(
        read_csv_folder(spark, str(tmp_path)).select("x", "y"), [("a\r\nb", "c\r")]
    )


@pytest.mark.parametrize("read", [read_csv_folder, read_large_csv_files])
def test_folder_readers_infer_columns_from_header(spark, tmp_path, read):
    (tmp_path / "a b+c.csv").write_text("x,y\n1,2\n3\n4,5,6\n")
    records_df = read(spark, str(tmp_path))
    assert records_df.columns == ["file_name", "x", "y", "well_formed"]
    assert_rows_equal(records_df.select("file_name").distinct(), [("a b+c.csv",)])
    assert_rows_equal(list_csv_folder(spark, str(tmp_path)), [("a b+c.csv",)])
    assert_rows_equal(
        records_df.select("x", "well_formed"), [("1", True), ("3", False), ("4", False)]
    )
    assert records_df.filter("well_formed").count() == 1


def test_split_by_schema_supports_arbitrary_column_names_and_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "no.,day\n7,2025-02-28\n300,2025-02-28\n8,2025-02-30\n"
    )
    schema = StructType.fromDDL("`no.` tinyint, day date")
    valid_df, rejected_df = split_by_schema(
        read_csv_folder(spark, str(tmp_path)), schema
    )
    assert_rows_equal(valid_df, [("a.csv", 7, date(2025, 2, 28))])
    assert rejected_df.count() == 2


def test_only_large_file_reader_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("y,x\n1,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_large_csv_files(spark, str(tmp_path), ["x", "y"]).collect()
    assert_rows_equal(
        read_csv_folder(spark, str(tmp_path), ["x", "y"]), [("a.csv", "2", "1", True)]
    )


def test_scan_prints_a_preview(spark, sample_dir, capsys):
    csv_exports.csv_scan(spark, sample_dir)
    assert capsys.readouterr().out.count("\n|") == 1 + 5


def test_adults_export_overwrites_existing_output(
    spark, sample_dir, awkward_dir, tmp_path
):
    output_path = str(tmp_path / "adults")
    csv_exports.csv_adults_overwrite(spark, sample_dir, output_path)
    adults_df = csv_exports.csv_adults_overwrite(spark, awkward_dir, output_path)
    assert sorted(row.age for row in adults_df.collect()) == [
        22,
        22,
        33,
        34,
        34,
        34,
        34,
        35,
        40,
        50,
        60,
        70,
        2**63 - 1,
    ]


def test_typed_load_counts_match_written_rows_after_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        report = csv_exports.csv_typed_load(spark, awkward_dir, str(tmp_path)).collect()
    loaded_df, rejected_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("loaded", "quarantine")
    )
    assert dict(loaded_df.dtypes)["age"] == "bigint"
    assert (loaded_df.count(), rejected_df.count()) == (
        sum(r.n_loaded for r in report),
        sum(r.n_rejected for r in report),
    )
    assert_rows_equal(
        rejected_df.filter("file_name = 'widths.csv'").select("age"),
        [("33",), ("34",), ("age",), ("35",)],
    )
