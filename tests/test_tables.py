"""Tests for table publishing, shared storage and SQL expression helpers."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import list_checkpoint_dirs, rows
from twofold.functions.sql import literal, quote, row_hash
from twofold.runtime.storage import (
    ScratchSpace,
    checkpoint,
    find,
    releasing_checkpoints,
    get_shared_folder,
)
from twofold.runtime.tasks import run_concurrently, consume_concurrently
from twofold.sources.tables import list_complete_versions, publish, read_published


def test_failed_write_keeps_previous_version_current(spark, folder):
    publish(spark.range(3), folder)
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(3).selectExpr("IF(id = 2, raise_error('disk full'), id) AS id"),
            folder,
        )
    assert rows(read_published(spark, folder)) == [(0,), (1,), (2,)]

    publish(read_published(spark, folder).filter("id > 1"), folder)
    assert rows(read_published(spark, folder)) == [(2,)]
    assert len(list_complete_versions(spark, folder)) == 2


def test_reading_unpublished_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_published(spark, folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_space_cleans_up_tables_and_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("shuffle_*")
        }

    before = list_shuffle_files()
    with ScratchSpace(spark) as scratch:
        scratch_file, *_ = scratch.store(spark.range(100).repartition(2)).inputFiles()
        deadline = time.monotonic() + 10
        while list_shuffle_files() - before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert find(spark, scratch_file) and not list_shuffle_files() - before
    assert not find(spark, scratch_file)


def test_job_releases_only_its_own_checkpoints_across_threads(spark):
    existing_df = checkpoint(spark.range(3))
    before = list_checkpoint_dirs(spark)
    with pytest.raises(RuntimeError), releasing_checkpoints():
        run_concurrently(spark, lambda: checkpoint(spark.range(5)))
        raise RuntimeError
    assert list_checkpoint_dirs(spark) <= before and existing_df.count() == 3


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "é\n",
        "",
        -(2**63),
        -1e-300,
        0.1,
        [1.5, None],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quote_handles_special_characters(spark):
    name = "a.b `c`"
    assert spark.range(1).toDF(name).selectExpr(quote(name)).columns == [name]


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.createDataFrame([(1, None), (None, 1)], "a INT, b INT")
    assert df.selectExpr(row_hash(1, ["a", "b"])).distinct().count() == 2


def test_items_produced_before_failure_are_consumed(spark):
    def produce_items():
        yield from (1, 2)
        raise RuntimeError("stopped")

    consumed = []
    with pytest.raises(RuntimeError, match="stopped"):
        consume_concurrently(spark, produce_items(), consumed.extend)
    assert consumed == [1, 2]
