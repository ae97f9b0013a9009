from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.functions.columns import SchemaMismatchError
from cardledger.sinks import changelog
from cardledger.sinks.folders import Folder
from cardledger.sinks.scratch import materialize, new_scratch_path, scratch_scope
from cardledger.sinks.tables import StoredTable
from tests.support import make_dataframe, get_physical_plan, rows

SCHEMA = "month int, name string"


@pytest.fixture
def stored(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "a table"), StructType.fromDDL(SCHEMA), ["month"]
    )


def test_new_table_is_empty(stored):
    assert not stored.exists()
    assert stored.read().dtypes == [("month", "int"), ("name", "string")]
    assert rows(stored.read()) == []


def test_appends_accumulate_until_table_is_replaced(spark, stored):
    stored.append(make_dataframe(spark, SCHEMA, [(1, "a")]))
    stored.append(make_dataframe(spark, SCHEMA, []))
    assert rows(stored.append(make_dataframe(spark, SCHEMA, [(None, "b")]))) == [
        (None, "b")
    ]
    snapshot_df = stored.read()
    stored.replace(snapshot_df.withColumn("name", F.upper("name")))
    assert set(rows(stored.read())) == {(1, "A"), (None, "B")}
    assert set(rows(snapshot_df)) == {(1, "a"), (None, "b")}


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_uncommitted_write_is_not_visible_to_readers(
    spark, stored, stop_before_publishing, write
):
    stored.replace(make_dataframe(spark, SCHEMA, [(1, "a")]))
    with stop_before_publishing("a table"):
        write(stored, make_dataframe(spark, SCHEMA, [(1, "half")]))
    assert rows(stored.read()) == [(1, "a")]
    stored.append(make_dataframe(spark, SCHEMA, [(2, "b")]))
    assert sorted(rows(stored.read())) == [(1, "a"), (2, "b")]


def test_replayed_batch_returns_originally_stored_rows(spark, stored):
    stored.append(make_dataframe(spark, SCHEMA, [(1, "a")]), batch_id=0)
    assert (
        rows(stored.append(make_dataframe(spark, SCHEMA, [(1, "again")]), batch_id=0))
        == rows(stored.read())
        == [(1, "a")]
    )


def test_replaced_and_uncommitted_versions_are_reported_as_superseded(
    spark, stored, stop_before_publishing, caplog
):
    caplog.set_level("INFO", "cardledger")
    stored.replace(make_dataframe(spark, SCHEMA, [(1, "a")]))
    with stop_before_publishing("a table"):
        stored.replace(make_dataframe(spark, SCHEMA, [(1, "half")]))
    assert stored.versions.superseded() == []
    stored.replace(make_dataframe(spark, SCHEMA, [(1, "b")]))
    assert stored.versions.superseded() == [
        f"{stored.path}/version=000001",
        f"{stored.path}/version=000002",
    ]
    assert "version=000001 is superseded" in caplog.text


def test_changelog_compacts_only_latest_versions_without_listing_old_ones(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(changelog, "FOLD_VERSIONS", 2)
    log = changelog.Changelog(stored, changelog.merge_by_upsert(["month"]))
    original_find = Folder.find
    glob_patterns = []
    log.add(make_dataframe(spark, SCHEMA, [(9, "first")]), 0)
    monkeypatch.setattr(
        Folder,
        "find",
        lambda folder, pattern: glob_patterns.append(pattern)
        or original_find(folder, pattern),
    )
    oldest_live_versions = []
    for batch_id in range(1, 8):
        log.add(
            make_dataframe(spark, SCHEMA, [(batch_id % 2, str(batch_id))]), batch_id
        )
        oldest_live_versions.append(stored.versions.live()[0].number)
    assert sorted(rows(log.read())) == [(0, "6"), (1, "7"), (9, "first")]
    assert len(set(oldest_live_versions)) == 3 and len(stored.versions.live()) <= 4
    assert not any(pattern.startswith("version=*") for pattern in glob_patterns)
    assert (
        StoredTable(spark, stored.path, stored.schema).versions.live()
        == stored.versions.live()
    )


def test_schema_mismatch_is_rejected_before_writing(spark, stored):
    with pytest.raises(
        SchemaMismatchError,
        match="month should be int but is string; name should be string but is missing",
    ):
        stored.append(make_dataframe(spark, "month string", []))
    assert not Path(stored.path).exists()


def test_filter_on_partition_column_prunes_partitions(spark, stored):
    stored.append(make_dataframe(spark, SCHEMA, [(1, "a"), (2, "b")]))
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        stored.read().filter("month = 2")
    )


def test_scratch_scope_deletes_only_directories_created_within_it(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1), "earlier"))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1), "inside"))
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.parent.exists()


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(
        applicationId="another", master=master, getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    first_path, second_path = (
        new_scratch_path(make_stub_session("yarn", "hdfs:///shared/"), "work")
        for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/cardledger/work-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn", None), "work")
