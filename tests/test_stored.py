from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stillwatch import folders
from stillwatch.runtime import defaults, materialize
from stillwatch.sources.stored import AppendTable, KeyedTable

SCHEMA = "key int, value string"


@pytest.fixture
def rows(spark):
    return lambda values_by_key: spark.createDataFrame(
        list(values_by_key.items()), SCHEMA
    ).coalesce(1)


def test_micro_batch_append_is_idempotent(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_id in 0, 1, 1:
        table.append(rows({batch_id: "a"}), batch_id)
    table.append(rows({2: "b"}))
    assert sorted(table.read().collect()) == [(0, "a"), (1, "a"), (2, "b")]
    assert table.read(2).collect() == [(2, "b")]


@pytest.mark.parametrize("compact_after", [2, 64])
def test_upsert_updates_and_deletes_rows(spark, tmp_path, rows, compact_after):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"], compact_after)
    assert table.read().isEmpty()
    table.upsert(rows({1: "a", 2: "a", 3: "a", None: "a"}), 0)
    first_snapshot = table.read()
    table.upsert(rows({1: None, 2: "b"}), 1, replaced=rows({2: "", 3: ""}))
    table.upsert(rows({None: "c"}), 2)
    table.upsert(rows({1: "replayed"}), 2)
    table.upsert(rows({4: "d"}))

    assert dict(table.read().collect()) == {1: None, 2: "b", None: "c", 4: "d"}
    assert set(dict(first_snapshot.collect()).values()) == {"a"}
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == min(
        compact_after, 4
    )


def test_compaction_rewrites_base_only_when_deltas_reach_its_size(
    spark, tmp_path, rows
):
    def make_range_df(start, end):
        exprs = "int(id) AS key", "sha2(string(id), 256) AS value"
        return spark.range(start, end, 1, 1).selectExpr(*exprs)

    def get_active_commits():
        return {path.split("/")[-2] for path in table.read().inputFiles()}

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=3)
    table.upsert(make_range_df(0, 2000))
    base_commits = get_active_commits()
    table.upsert(rows({1: "a"}), replaced=rows({0: ""}))
    for value in "bcde":
        table.upsert(rows({2: value}))
        assert base_commits < get_active_commits() and len(get_active_commits()) <= 3
    assert dict(table.read().filter("key < 3").collect()) == {1: "a", 2: "e"}

    for start in 2000, 5000, 8000:
        table.upsert(make_range_df(start, start + 3000))
    assert not base_commits & get_active_commits()
    assert dict(table.read().filter("key < 3").collect()) == {1: "a", 2: "e"}
    assert table.read().count() == 10_999


def test_failed_write_is_rolled_back(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows({1: "a"}))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            rows({1: "b"}).withColumn("value", F.raise_error("lost").cast("string"))
        )
    assert table.read().collect() == [(1, "a")]
    assert len(list(tmp_path.iterdir())) == 1


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    (path,) = materialize(rows({1: "a"})).inputFiles()
    assert folders.qualify_path(spark, path).startswith(
        folders.get_checkpoint_dir(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_respect_user_config_and_are_reverted_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with defaults(spark, {user_set_key: 3, unset_key: 5}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
