from pathlib import Path
from random import Random

import pytest
from pyspark.sql.types import StructType

from tabwarden import runtime
from tabwarden.plans import ingest, ingest_sql
from tabwarden.sources.csv_files import read_csv, read_lines
from tabwarden.sources.files import HadoopFileSystem
from tabwarden.sources.published import (
    UpsertTable,
    VersionedFolder,
    publish,
    read_published,
)
from tabwarden.sources.tables import read_with_inferred_schema
from tests.made_up import STAFF_COLUMNS, make_export_line
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_duckdb_query,
    column,
    settings,
    stopped_at,
    read_input_records,
    unreadable,
)


def test_read_csv_parses_types_and_null_tokens(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text('Age,Pay,Team\n41,NA,"R, ""D"""\nNone,2.5,N/A\n')
    inferred_df = read_csv(spark, str(path))
    assert inferred_df.dtypes == [
        ("Age", "bigint"),
        ("Pay", "double"),
        ("Team", "string"),
    ]
    assert inferred_df.collect() == [(41, None, 'R, "D"'), (None, 2.5, None)]
    explicit_schema_df = read_csv(
        spark, str(path), StructType.fromDDL("Pay double, Age int")
    )
    assert explicit_schema_df.collect() == [(None, 41), (2.5, None)]


def test_declared_numeric_column_parses_or_raises(spark, tmp_path):
    (tmp_path / "pay.csv").write_text("good,bad\n1e3,lots\n")
    assert read_csv(
        spark, str(tmp_path), StructType.fromDDL("good double")
    ).collect() == [(1000,)]
    with pytest.raises(Exception, match="bad has a value that is no double: lots"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("bad double")).collect()
    assert read_with_inferred_schema(spark, str(tmp_path)).collect() == [(1000, "lots")]


def test_rejections_are_counted_by_reason(spark, tmp_path):
    rng = Random(0)
    # All data lines except the second are intentionally malformed.
    overrides = [
        {"age": "old"},
        {},
        {"employee_number": "NA"},
        {"age": "1,2"},
        {"age": "young"},
    ]
    lines = [make_export_line(rng, STAFF_COLUMNS, **override) for override in overrides]
    (tmp_path / "export.csv").write_text(
        "\n".join([",".join(STAFF_COLUMNS), *lines, 'a"b'])
    )
    summary_df = ingest.export_rejection_summary(spark, "", csv_path=str(tmp_path))
    assert sorted(row[1:] for row in summary_df.collect()) == [
        ("bad_number in age", 2, 2),
        ("broken_quoting", 1, 7),
        ("missing_key employee_number", 1, 4),
        ("wrong_field_count", 1, 5),
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(1, 501)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 1000
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_exports_load_from_csv_files(spark, tmp_path):
    rng = Random(0)
    # The third line of the file is intentionally malformed.
    lines = [
        make_export_line(rng, STAFF_COLUMNS),
        make_export_line(rng, STAFF_COLUMNS, age="old"),
    ]
    (tmp_path / "export.csv").write_text("\r\n".join([",".join(STAFF_COLUMNS), *lines]))
    output_dir = f"{tmp_path}/out"
    loaded_df = ingest.load_staff_exports(
        spark, "", output_dir, csv_path=f"{tmp_path}/export.csv"
    )
    assert column(loaded_df, "line_no") == [2]
    rejected_row = (
        ingest.get_staff_export_table(spark, output_dir).rejected_lines().first()
    )
    assert rejected_row[1:] == (3, lines[1], "bad_number in age")


def test_reload_after_failure_is_idempotent(spark, awkward_dir, tmp_path):
    lines = read_input_records(awkward_dir, "export_lines")
    output_dir = f"{tmp_path}/out"
    append_parquet_file(
        tmp_path, "export_lines", [line for line in lines if line["file_name"] < "n"]
    )
    initial_count = ingest.load_staff_exports(spark, str(tmp_path), output_dir).count()
    export_table = ingest.get_staff_export_table(spark, output_dir)
    with stopped_at("/exports/"):
        ingest.load_staff_exports(spark, awkward_dir, output_dir)
    assert export_table.rows().count() == initial_count

    ingest.load_staff_exports(spark, awkward_dir, output_dir)
    loaded_df = ingest.load_staff_exports(spark, awkward_dir, output_dir)
    assert_same_rows(
        loaded_df, run_duckdb_query(awkward_dir, ingest_sql.LOAD_STAFF_EXPORTS)
    )
    rejected_files = {
        row.file_name: row.missing_columns
        for row in export_table.rejected_files().collect()
    }
    assert len(rejected_files) == 6 and rejected_files["misspelt.csv"] == ["gender"]


def test_publish_replaces_table_only_on_success(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(1), path)
    publish(spark.range(2), path)
    with stopped_at("/table/"):
        publish(spark.range(3), path)
    assert sorted(spark.read.parquet(path).collect()) == [(0,), (1,)]
    assert read_published(spark, path).count() == 2


def test_failure_between_renames_preserves_previous_table(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    original_rename = HadoopFileSystem.rename

    def fail_final_rename(fs, source, target):
        if target == path:
            raise OSError("stopped by the test")
        original_rename(fs, source, target)

    publish(spark.range(2), path)
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(HadoopFileSystem, "rename", fail_final_rename)
        publish(spark.range(3), path)
    assert read_published(spark, path).count() == 2
    assert publish(spark.range(4), path).count() == 4


def test_publish_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="something other than an earlier output"):
        publish(spark.range(1), str(tmp_path))


def test_latest_committed_version_is_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for number in range(25):
        with folder.new_version() as staging_dir:
            folder.files.write_json(f"{staging_dir}/number.json", number)
            assert len(folder.versions()) == number
        assert folder.files.read_json(f"{folder.current()}/number.json") == number


def test_upsert_table_compaction_preserves_content(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct(), 2
    )
    for start in range(4):
        upsert_table.merge(spark.range(start, start + 2))
        assert sorted(column(upsert_table.read(), "id")) == list(range(start + 2))


def test_small_upserts_do_not_read_large_base_version(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "id bigint", lambda df: df.distinct(), 3
    )
    upsert_table.merge(spark.range(50_000))
    with unreadable(tmp_path.glob("version=00000001-*/*.parquet")):
        for n_rows in range(1, 7):
            upsert_table.merge(spark.range(-n_rows, 0))
    assert upsert_table.read().count() == 50_006
    assert (
        len({Path(file_path).parent for file_path in upsert_table.read().inputFiles()})
        <= 3
    )


def test_write_overwrites_file_but_not_directory(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = f"{tmp_path}/new/note.json"
    fs.write_json(path, {"no": 1})
    fs.write_json(path, {"no": 2})
    assert fs.read_json(path) == {"no": 2}
    with pytest.raises(IsADirectoryError):
        fs.write(f"{tmp_path}/new", b"")


def test_temp_output_uses_unique_path_in_shared_checkpoint_dir(spark):
    output_dir = runtime.resolve_output_folder(spark, None, "trial")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(output_dir).parent == Path(checkpoint_dir)
    assert output_dir != runtime.resolve_output_folder(spark, None, "trial")
