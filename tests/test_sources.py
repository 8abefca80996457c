from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import (
    SimulatedCrash,
    create_df,
    in_any_order,
    collect_rows,
    crash_after_commits,
)
from tillroll import Store, StoredTable
from tillroll.operators.reductions import Reduction, totals
from tillroll.sources import stored_table
from tillroll.sources.folders import CSV_OPTIONS
from tillroll.sources.scratch import materialize, scratch_tables, get_shared_folder


def get_input_files(df) -> set[Path]:
    return {Path(uri.removeprefix("file://")) for uri in df.inputFiles()}


def make_stub_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn"))


def test_scratch_tables_cleans_up_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with scratch_tables(spark) as persist:
        files = get_input_files(persist(spark.range(3)))
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3


@pytest.mark.parametrize("file_format", ["orc", "csv"])
@pytest.mark.parametrize("table", ["store_customer", "invoice"])
def test_orc_and_csv_round_trip_preserves_values(
    spark, messy, tmp_path, file_format, table
):
    df = Store.from_folder(spark, messy)[table]
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.select([name.upper() for name in reversed(df.columns)]).write
    writer.save(
        str(tmp_path / f"{table}.{file_format}"),
        file_format,
        **CSV_OPTIONS,
        **no_trim_options,
    )

    reloaded_df = Store.from_folder(spark, tmp_path, file_format=file_format)[table]

    assert reloaded_df.dtypes == df.dtypes
    assert in_any_order(collect_rows(reloaded_df)) == in_any_order(collect_rows(df))


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(2), progress=1)
    with crash_after_commits(commits=0), pytest.raises(SimulatedCrash):
        StoredTable(spark, tmp_path).replace(spark.range(9), progress=2)
    table = StoredTable(spark, tmp_path)
    assert (table.progress, sorted(collect_rows(table.read()))) == (1, [(0,), (1,)])


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    schema = "month date, n long"
    may = date(2024, 5, 1)
    june = date(2024, 6, 1)
    df = create_df(spark, [(may, 1), (june, 2), (None, 3)], schema)
    table = StoredTable(spark, tmp_path, partition_by="month").replace(df)
    may_files = get_input_files(table.read(["month=2024-05-01"]))

    table.replace(
        create_df(spark, [(june, 4)], schema), table.partitions_of(df.filter("n > 1"))
    )

    reloaded_df = StoredTable(spark, tmp_path).read()
    assert sorted(collect_rows(reloaded_df)) == [(may, 1), (june, 4)]
    assert may_files < get_input_files(reloaded_df)


def test_appends_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 2)
    table = StoredTable(spark, tmp_path, "id long", bucket_by="id")
    for step in (0, 0, 1, 2, 1):
        table.append(spark.range(step, step + 1), step=step)
    assert sorted(collect_rows(table.read())) == [(0,), (1,), (2,)]
    assert len(get_input_files(table.read())) == 1


def test_deltas_merge_on_read_and_compaction_preserves_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_FOLDERS", 3)
    table = StoredTable(spark, tmp_path, bucket_by="id", reduction=Reduction.of(totals))
    table.append(spark.range(20_000).withColumn("n", lit(1)))
    base_files = get_input_files(table.read())

    for _ in range(3):
        table.append(create_df(spark, [(7, 1), (7, 2), (None, 1)], "id long, n int"))

    df = StoredTable(spark, tmp_path).read()
    assert in_any_order(collect_rows(df.filter("n > 1"))) == [(7, 10), (None, 3)]
    assert df.count() == 20_001
    # One compacted delta file, plus three in the null bucket, which is not yet due for compaction.
    assert (
        base_files < get_input_files(df)
        and len(get_input_files(df) - base_files) == 1 + 3
    )


def test_cleanup_deletes_only_superseded_files_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "GRACE_COMMITS", 1)
    prior_run_files = get_input_files(
        StoredTable(spark, tmp_path).replace(spark.range(1)).read()
    )
    table = StoredTable(spark, tmp_path)
    oldest_files, previous_files, _ = (
        get_input_files(table.replace(spark.range(n)).read()) for n in (2, 3, 4)
    )
    assert not any(file.exists() for file in oldest_files)
    assert all(file.exists() for file in prior_run_files | previous_files)
    assert table.read().count() == 4
    assert set(map(Path, table.superseded())) == {
        file.parent for file in prior_run_files | previous_files
    }


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = StoredTable(spark, tmp_path)
    second_writer = StoredTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert StoredTable(spark, tmp_path).read().count() == 1


def test_add_columns_does_not_rewrite_data_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path).replace(spark.range(1))
    files_before = get_input_files(table.read())
    table.add_columns(year="int")
    table.add_columns(year="int")
    assert collect_rows(table.read().filter(col("year").isNull())) == [(0, None)]
    assert get_input_files(table.read()) == files_before


def test_read_raises_when_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        StoredTable(spark, tmp_path).read()
