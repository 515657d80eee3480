import re
from types import SimpleNamespace

import pytest

from reeltally.sources import inventory
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.outputs import Output
from reeltally.sources.scratch import get_app_checkpoint_folder, staged


def test_readers_see_only_committed_versions(spark, tmp_path):
    output = Output(spark, tmp_path)
    assert output.read_table("ids", "id bigint").isEmpty()
    output.publish_table("ids", spark.range(2))
    with pytest.raises(KeyboardInterrupt), output.publish() as version:
        version.write_table("ids", spark.range(5))
        assert output.read_table("ids").count() == 2
        raise KeyboardInterrupt
    assert output.read_table("ids").count() == 2
    output.publish_table("ids", spark.range(3))
    assert output.read_table("ids").count() == 3


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    Output(spark, tmp_path).publish_table("ids", spark.range(1), "earlier-run")
    output = Output(spark, tmp_path)
    for label in "abc":
        output.publish_table("ids", spark.range(1), label)
    output.retire_own_versions(keep=1)
    assert [version.label for version in output.published()] == ["c", "earlier-run"]
    assert (tmp_path / "notes.txt").exists()


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Output(spark, tmp_path).publish_table("ids", spark.range(1), "../elsewhere")


def test_keyed_table_replaces_rows_by_key(spark, tmp_path):
    table = KeyedTable(Output(spark, tmp_path), "key", "key string, value int")
    expected = {}
    for update in [
        {"a": [1, 1], "b": [2]},
        {"a": [3], "c": [4]},
        {"b": []},
        {"c": [5, 6]},
        {"b": [7], "a": []},
    ]:
        rows = [(key, value) for key, values in update.items() for value in values]
        keys = spark.createDataFrame([(key,) for key in update], "key string")
        table.replace(spark.createDataFrame(rows, table.schema), keys)
        expected |= update
        assert sorted(table.read().collect()) == [
            (key, value) for key in sorted(expected) for value in expected[key]
        ]


def test_update_rewrites_one_bucket_and_deletes_obsolete_versions(
    spark, tmp_path, capsys
):
    table = KeyedTable(Output(spark, tmp_path), "id", "id bigint, value int")
    table.replace_all(spark.range(100).selectExpr("id", "0 AS value"), buckets=8)
    for value in range(1, 5):
        table.replace(spark.range(1).selectExpr("id", f"{value} AS value"))
    assert [version.number for version in table.output.published()] == [5, 4, 1]
    assert sum("/v000005-" in file for file in table.read().inputFiles()) == 1
    assert len(table.read_around(spark.range(1)).inputFiles()) == 1
    assert sorted(table.read().collect()) == [
        (0, 4),
        *((key, 0) for key in range(1, 100)),
    ]
    table.read().explain()
    assert not re.search("Join|Exchange|Union", capsys.readouterr().out)


def test_inventory_distinguishes_current_tables_from_superseded_versions(
    spark, tmp_path
):
    for size in (1, 2):
        Output(spark, tmp_path).publish_table("ids", spark.range(size))
    for size in (50, 1, 1):
        KeyedTable(Output(spark, tmp_path) / "keyed", "id", "id bigint").replace(
            spark.range(size)
        )
    (current_path,) = inventory.get_current_paths(Output(spark, tmp_path), "ids")
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(current_path).count()
        == 2
    )
    assert (
        spark.read.parquet(
            *inventory.get_current_paths(Output(spark, tmp_path), "keyed")
        ).count()
        == 50
    )
    stale = [
        path.removeprefix(f"{tmp_path}/").split("-")[0]
        for path in inventory.superseded(Output(spark, tmp_path))
    ]
    assert stale == ["v000001", "keyed/v000002"]


def test_replaced_view_reads_latest_version(spark, tmp_path):
    for size in (3, 2):
        Output(spark, tmp_path).publish_table("ids", spark.range(size))
        inventory.create_or_replace_view(Output(spark, tmp_path), "ids", "current_ids")
        assert spark.table("current_ids").count() == size


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = get_app_checkpoint_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_dir.path
    before = set(checkpoint_dir.names())
    with staged(spark.range(3)) as df:
        assert df.count() == 3
        assert len(set(checkpoint_dir.names()) - before) == 1
    assert set(checkpoint_dir.names()) <= before


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
