"""The files and lines in these tests are synthetic, including the malformed ones."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Row

from flintwork.plans import conversion, features, relational
from flintwork.sources import libsvm
from flintwork.sources.folders import read_library_folders
from flintwork.sources.literals import from_rows, from_tuples, from_values
from tests import awkward_tables
from tests.support import assert_rows_equal, write_tables


def test_export_fails_if_output_path_exists(spark, awkward_dir, sample_dir, tmp_path):
    output_path = str(tmp_path / "people")
    relational.people_parquet_export(spark, awkward_dir, output_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        relational.people_parquet_export(spark, sample_dir, output_path)
    assert_rows_equal(spark.read.parquet(output_path), awkward_tables.PEOPLE)


def test_literal_tables_infer_schema(spark):
    df = from_rows(
        spark,
        [
            Row(name="x", age=None, score=1.5),
            {"name": None, "age": 2**62 + 1, "score": 2.0},
        ],
    )
    assert df.dtypes == [("name", "string"), ("age", "bigint"), ("score", "double")]
    assert_rows_equal(df, [("x", None, 1.5), (None, 2**62 + 1, 2.0)])
    assert from_tuples(spark, [("a", True)], ["id", "flag"]).collect() == [
        Row(id="a", flag=True)
    ]
    assert [row.value for row in from_values(spark, range(3)).collect()] == [0, 1, 2]


def test_literal_tables_reject_inconsistent_columns(spark):
    with pytest.raises(ValueError):
        from_rows(spark, [{"a": 1}, {"b": 2}])
    with pytest.raises(ValueError):
        from_tuples(spark, [(1, 2), (3,)], ["a", "b"])


def test_libsvm_reader_matches_spark_and_skips_malformed_lines(spark, tmp_path):
    clean_text = "1 1:0.5 4:-2e3\n# comment\n\n0\n-1.5 2:0 3:7\n"
    (tmp_path / "clean.txt").write_text(clean_text)
    (tmp_path / "dirty.txt").write_text(clean_text + "1 9:1 2:1\nx 1:1\n")
    dense_cols = ["label", vector_to_array("features")]
    expected = (
        spark.read.format("libsvm")
        .load(str(tmp_path / "clean.txt"))
        .select(*dense_cols)
        .collect()
    )
    assert (
        libsvm.read_libsvm(spark, str(tmp_path / "dirty.txt"))
        .select(*dense_cols)
        .collect()
        == expected
    )
    assert {
        row.features.size
        for row in libsvm.read_libsvm(spark, str(tmp_path / "dirty.txt"), 9).collect()
    } == {9}


def test_job_fails_when_feature_index_exceeds_vector_size(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, libsvm_lines=[(1, "1 3:1"), (2, "1 4:1"), (3, "1 9:1 2:1")]
    )
    assert features.libsvm_scan(spark, tables_dir, size=4).count() == 2
    with pytest.raises(Exception, match="index 4 does not fit the given size 3"):
        features.libsvm_scan(spark, tables_dir, size=3).collect()


def test_vectors_stay_sparse_at_max_feature_index(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, libsvm_lines=[(1, f"1 {libsvm.MAX_INDEX}:2"), (2, "0")]
    )
    last_index = libsvm.MAX_INDEX - 1
    assert_rows_equal(
        features.libsvm_scan(spark, tables_dir),
        [
            (1, last_index, 1.0, 2.0, last_index + 1),
            (2, None, 0.0, None, last_index + 1),
        ],
    )
    assert_rows_equal(
        features.libsvm_scale(spark, tables_dir), [(1, last_index, 2**0.5)]
    )


def test_catalog_from_library_folders_matches_catalog_from_table(
    spark, awkward_dir, tmp_path
):
    for library_id, name, content in awkward_tables.SNIPPET_FILES:
        path = tmp_path / str(library_id) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((content or "").encode())
    (tmp_path / "stray.py").write_text(awkward_tables.marker("In no library", "x"))
    (tmp_path / "1" / "folder.py").mkdir()

    expected = [
        (str(library_id), *rest)
        for library_id, *rest in conversion.snippet_catalog(
            spark, awkward_dir
        ).collect()
    ]
    assert "_a.py" in {entry[2] for entry in expected}
    assert_rows_equal(
        conversion.snippet_catalog(spark, awkward_dir, library_folders=str(tmp_path)),
        expected,
    )


def test_empty_library_root_returns_no_files(spark, tmp_path):
    assert read_library_folders(spark, tmp_path.as_uri()).collect() == []
