"""Tests for the commit log, stored tables, named datasets and scratch space."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelbook import scratch
from reelbook.session import session_settings
from reelbook.storage import commits, datasets, tables
from reelbook.storage.commits import CommitLog, ConcurrentWriteError
from reelbook.storage.keyed import KeyedTable
from reelbook.storage.tables import Batch, StoredTable
from tests.support import to_multiset, data_files, physical_plan

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


class TestStoredTable:
    def test_failed_write_preserves_existing_rows(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path))
        table.replace(spark.range(3))
        with pytest.raises(Exception, match="midway"):
            table.replace(
                spark.range(9).filter(
                    F.assert_true(F.col("id") < 8, "midway").isNull()
                ),
                Batch("feed"),
            )
        reopened = StoredTable(spark, str(tmp_path))
        assert ids(reopened.read()) == [0, 1, 2]
        assert not reopened.has_applied(Batch("feed"))

    def test_batch_append_is_idempotent_after_reopening(self, spark, tmp_path):
        for batch_id in (0, 1, 1, 0):
            StoredTable(spark, str(tmp_path)).append(
                spark.range(batch_id, batch_id + 1), Batch("feed", batch_id)
            )
        assert ids(StoredTable(spark, str(tmp_path)).read()) == [0, 1]

    @pytest.mark.parametrize("fold_share", [0, 1_000], ids=["folding", "squashing"])
    def test_compaction_limits_directory_count_and_preserves_rows(
        self, spark, tmp_path, monkeypatch, fold_share
    ):
        monkeypatch.setattr(tables, "MAX_ADDED_FOLDERS", 2)
        monkeypatch.setattr(tables, "FOLD_SHARE", fold_share)
        table = StoredTable(spark, str(tmp_path))
        for batch_id in (0, 1, 2, 3, 3, 4):
            table.append(spark.range(2), Batch("feed", batch_id))
        assert len(table.log.latest().folders) <= 3
        assert ids(table.read()) == [0] * 5 + [1] * 5

    def test_large_partition_is_written_by_multiple_tasks(
        self, spark, tmp_path, as_if_large
    ):
        df = spark.range(800, numPartitions=8).withColumn("month", F.lit(MAY))
        StoredTable(spark, str(tmp_path), partition_by="month").replace(df)
        assert len(data_files(tmp_path)) > 2

    def test_open_reader_sees_later_commits(self, spark, tmp_path):
        reader = StoredTable(spark, str(tmp_path), schema="id bigint")
        assert ids(reader.read()) == []
        StoredTable(spark, str(tmp_path)).append(spark.range(2))
        assert ids(reader.read()) == [0, 1]

    def test_append_rejects_schema_mismatch(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path))
        table.replace(spark.range(1))
        with pytest.raises(ValueError, match="has columns"):
            table.append(spark.range(1).select(F.col("id").cast("string")))

    def test_reading_missing_table_without_schema_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            StoredTable(spark, str(tmp_path)).read()

    def test_supports_partition_overwrite_and_pruning(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), partition_by="month")
        table.replace(
            spark.createDataFrame(
                [(1, MAY), (2, JUNE), (3, None)], "id int, month date"
            )
        )
        may_files = table.read([MAY]).inputFiles()
        table.replace_partitions(
            spark.createDataFrame([(4, JUNE)], "id int, month date"), [JUNE, None]
        )
        assert to_multiset(table.read()) == to_multiset([(1, MAY), (4, JUNE)])
        assert table.read([MAY]).inputFiles() == may_files
        assert "PartitionFilters: [isnotnull(month" in physical_plan(
            table.read().filter(F.col("month") == MAY)
        )


class TestCommitLog:
    def test_rejects_concurrent_write_based_on_stale_commit(self, spark, tmp_path):
        first_writer = CommitLog(spark, str(tmp_path))
        second_writer = CommitLog(spark, str(tmp_path))
        stale_commit = second_writer.latest()
        first_writer.publish(first_writer.latest(), ["one"])
        with pytest.raises(ConcurrentWriteError):
            second_writer.publish(stale_commit, ["other"])
        assert second_writer.latest().folders == ["one"]

    def test_writer_deletes_only_its_own_superseded_versions(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(commits, "GRACE_COMMITS", 1)
        (tmp_path / "notes.txt").write_text("kept")
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))
        table = StoredTable(spark, str(tmp_path))
        for _ in range(3):
            table.replace(spark.range(2))
        assert sorted(path.name[:7] for path in tmp_path.glob("v*")) == [
            "v000001",
            "v000003",
            "v000004",
        ]
        assert [Path(path).name[:7] for path in table.log.superseded()] == [
            "v000001",
            "v000003",
        ]
        assert (tmp_path / "notes.txt").exists()


class TestKeyedTable:
    @pytest.mark.parametrize("fold_share", [0, 1_000], ids=["folding", "squashing"])
    def test_upserts_and_deletes_match_dict_across_compactions(
        self, spark, tmp_path, monkeypatch, fold_share
    ):
        monkeypatch.setattr(tables, "MAX_ADDED_FOLDERS", 2)
        monkeypatch.setattr(tables, "FOLD_SHARE", fold_share)
        rng = random.Random(5)
        keys = [(name, month) for name in ("a", "b", None) for month in (MAY, None)]
        table, expected = (
            KeyedTable(spark, str(tmp_path), ["name"], partition_by="month"),
            {},
        )
        for step in range(7):
            rows = [(*key, step, rng.random() < 0.3) for key in rng.sample(keys, 4)]
            changes_df = spark.createDataFrame(
                rows, "name string, month date, step int, gone boolean"
            )
            table.upsert(changes_df, remove_if="gone")
            expected |= {
                (name, month): None if is_deleted else step
                for name, month, _, is_deleted in rows
            }
            assert to_multiset(table.read()) == to_multiset(
                (*key, value) for key, value in expected.items() if value is not None
            )
            assert len(table.log.latest().folders) <= 6

    def test_upsert_does_not_rewrite_base_files(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["id"])
        table.replace(spark.range(1_000))
        base_files = data_files(tmp_path)
        table.upsert(spark.range(999, 1_001))
        assert (
            spark.read.parquet(*map(str, data_files(tmp_path) - base_files)).count()
            == 2
        )
        assert ids(table.read()) == list(range(1_001))

    def test_newer_than_stored_drops_stale_and_duplicate_rows(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["id"])
        table.replace(
            spark.createDataFrame(
                [(1, None), (2, 5), (3, 5), (4, 5)], "id int, seq int"
            )
        )
        incoming_df = spark.createDataFrame(
            [(1, -1), (2, 4), (3, 5), (4, 6), (4, 7), (4, 7), (5, 0)], "id int, seq int"
        )
        assert to_multiset(table.newer_than_stored(incoming_df, "seq")) == to_multiset(
            [(1, -1), (4, 7), (5, 0)]
        )


class TestDatasets:
    @pytest.fixture
    def base(self, spark, tmp_path):
        path = str(tmp_path / "base")
        spark.range(2).write.parquet(path)
        return SimpleNamespace(
            read=lambda: spark.read.parquet(path),
            grow=lambda: spark.newSession()
            .range(2, 3)
            .write.mode("append")
            .parquet(path),
        )

    def test_view_reflects_base_table_changes_and_can_be_redefined(self, spark, base):
        datasets.publish_view(base.read(), "numbers")
        assert ids(datasets.read_view(spark, "numbers")) == [0, 1]
        base.grow()
        assert ids(datasets.read_view(spark, "numbers")) == [0, 1, 2]
        datasets.publish_view(base.read().filter("id > 1"), "numbers")
        assert ids(datasets.read_view(spark, "numbers")) == [2]

    def test_catalog_view_is_visible_to_other_sessions(self, spark):
        for row_count in (1, 2):
            datasets.publish_catalog_view(
                spark, f"SELECT id FROM range({row_count})", "default.lasting_numbers"
            )
        assert ids(datasets.read_view(spark.newSession(), "lasting_numbers")) == [0, 1]

    def test_materialized_dataset_is_unchanged_until_rebuilt(
        self, spark, base, tmp_path
    ):
        store_path = str(tmp_path / "store")
        datasets.drop_materialized(spark, "numbers", store_path)
        datasets.materialize(base.read(), "numbers", store_path)
        base.grow()
        with pytest.raises(datasets.DatasetExistsError):
            datasets.materialize(base.read(), "numbers", store_path)
        assert ids(
            datasets.read_materialized(spark.newSession(), "numbers", store_path)
        ) == [0, 1]
        assert ids(
            datasets.rebuild_materialized(base.read(), "numbers", store_path)
        ) == [0, 1, 2]
        assert ids(spark.sql("SELECT * FROM numbers")) == [0, 1, 2]
        datasets.drop_materialized(spark, "numbers", store_path)
        assert not spark.catalog.tableExists("numbers")
        with pytest.raises(FileNotFoundError):
            datasets.read_materialized(spark, "numbers", store_path)

    def test_snapshot_is_immutable_and_session_scoped(self, spark, base):
        datasets.take_snapshot(base.read(), "frozen_numbers")
        base.grow()
        with pytest.raises(datasets.DatasetExistsError):
            datasets.take_snapshot(base.read(), "frozen_numbers")
        assert ids(datasets.read_view(spark, "frozen_numbers")) == [0, 1]
        assert not spark.newSession().catalog.tableExists("frozen_numbers")

    def test_rejects_path_traversal_in_dataset_name(self, spark, tmp_path):
        with pytest.raises(ValueError, match="plain table name"):
            datasets.materialize(spark.range(1), "../elsewhere", str(tmp_path))


class TestScratch:
    def test_stages_intermediate_results_in_configured_directory(self, spark, tmp_path):
        with session_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ):
            with session_settings(
                spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}
            ):
                with scratch.scratch_scope():
                    assert ids(scratch.stage(spark.range(3))) == [
                        0,
                        1,
                        2,
                    ] and data_files(tmp_path)
        assert tmp_path.exists() and not data_files(tmp_path)

    def test_scope_cleans_up_only_its_own_staged_data(self, spark):
        with scratch.scratch_scope():
            outer_df = scratch.stage(spark.range(1))
            with scratch.scratch_scope():
                inner_dir = scratch.create_scratch_folder(spark, "inner")
            assert ids(outer_df) == [0] and not inner_dir.exists()

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_configured_shared_directory(self, master):
        session = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(session)
