"""Atomic replacement with versions, and copies that move only what changed."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import replicate, sync
from ledgerloom.sources import versions
from ledgerloom.sources.sinks import TableName, overwrite_table
from tests.test_replication import _binding, _rows, _source_with_tables


def _target(spark, name):
    binding = _binding(name)
    binding.create_schema(spark, "s")
    return TableName("spark_catalog", binding.namespace("s"), "t")


def test_a_bad_copy_is_rolled_back(spark):
    target = _target(spark, "versions")
    good = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id int, name string")
    assert versions.replace_version(spark.range(2), target) == 2
    assert versions.replace_version(good, target) == 3
    versions.replace_version(spark.createDataFrame([], "name string"), target)
    assert spark.read.table(target.ident).columns == ["name"]
    assert versions.rollback(spark, target, 2).number == 4
    assert spark.read.table(target.ident).schema == good.schema
    assert sorted(_rows(spark, target.ident), key=str) == sorted(map(tuple, good.collect()), key=str)
    history = versions.versions(spark, target)
    assert [(v.number, v.operation, v.read(spark).count()) for v in history] == [
        (1, "copy", 2), (2, "copy", 3), (3, "copy", 0), (4, "rollback", 3)]
    with pytest.raises(ValueError):
        versions.rollback(spark, target, 9)


@pytest.mark.parametrize("step", ["write", "publish"])
def test_a_stopped_copy_changes_nothing(spark, monkeypatch, step):
    target = _target(spark, f"stopped{step}")
    versions.replace_version(spark.range(3), target)
    tables = spark.catalog.listTables(f"spark_catalog.{target.namespace}")
    rows = spark.range(5)
    if step == "write":
        rows = rows.select(F.when(F.col("id") > 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    else:
        def stop(*_):
            raise RuntimeError("stop")
        monkeypatch.setattr(versions, "_publish", stop)
    with pytest.raises(Exception, match="stop"):
        versions.replace_version(rows, target)
    assert len(versions.versions(spark, target)) == 1 and spark.read.table(target.ident).count() == 3
    assert spark.catalog.listTables(f"spark_catalog.{target.namespace}") == tables


def test_a_plain_table_is_not_replaced_by_a_version(spark):
    target = _target(spark, "plain")
    overwrite_table(spark.range(3), target)
    with pytest.raises(ValueError):
        versions.replace_version(spark.range(1), target)
    assert spark.read.table(target.ident).count() == 3


def test_catalog_copies_can_keep_versions(spark):
    source, target = _source_with_tables(spark, "vsource", {"s": {"t": spark.range(4)}}), _binding("vtarget")
    for _ in range(2):
        report = replicate.copy_catalog(spark, source, target, keep_versions=True)
        assert [r.row_count for r in report.collect()] == [4]
    copied = TableName("spark_catalog", target.namespace("s"), "t")
    assert [v.number for v in versions.versions(spark, copied)] == [1, 2]


def _usage(spark, rows):
    return spark.createDataFrame(rows, "id int, tags map<string,int>, day string")


def _files(spark, ident):
    return {f for f in spark.read.table(ident).inputFiles()}


def test_only_changed_partitions_are_written(spark):
    rows = [(1, {"a": 1, "b": 2}, "x"), (1, {"b": 2, "a": 1}, "x"), (2, None, "y"), (3, {}, None), (4, {}, "z")]
    source = _source_with_tables(spark, "syncs", {"s": {"same": spark.range(3), "other": spark.range(3), "new": spark.range(2),
                                                        "columns": spark.range(2).withColumn("more", F.lit(1))}})
    target = _source_with_tables(spark, "synct", {"s": {"same": spark.range(3), "other": spark.range(4), "columns": spark.range(5),
                                                        "own": spark.range(1)}})
    old = [rows[0], (2, None, "y"), (2, None, "y"), (3, {}, None), (4, {}, "z"), (9, {}, "gone")]
    names = [TableName("spark_catalog", b.namespace("s"), "usage") for b in (source, target)]
    for name, content in zip(names, (rows, old)):
        overwrite_table(_usage(spark, content), name, partition_by=["day"])
    before = _files(spark, names[1].ident)
    report = {r.table_name: tuple(r)[1:] for r in sync.sync_schema(spark, source, target, "s").collect()}
    assert report == {"same": ("unchanged", 0, 0, None), "other": ("updated", 0, 1, None), "new": ("created", 2, 0, None),
                      "columns": ("updated", 2, 5, None), "own": ("target_only", 0, 0, None), "usage": ("updated", 1, 2, 3)}
    kept = {f for f in before if "day=z" in f or "__HIVE_DEFAULT_PARTITION__" in f}
    assert len(kept) == 2 and before & _files(spark, names[1].ident) == kept
    assert all(r.matches for r in replicate.verify_replica(spark, source, target, "s").collect())
    second = sync.sync_schema(spark, source, target, "s").collect()
    assert {r.change for r in second} == {"unchanged", "target_only"}


def test_a_partition_without_a_value_can_be_emptied(spark):
    source, target = _source_with_tables(spark, "nulls", {"s": {}}), _source_with_tables(spark, "nullt", {"s": {}})
    for binding, rows in ((source, [(1, {}, "x")]), (target, [(1, {}, "x"), (2, {}, None)])):
        binding.create_schema(spark, "s")
        overwrite_table(_usage(spark, rows), TableName("spark_catalog", binding.namespace("s"), "usage"), partition_by=["day"])
    assert [tuple(r) for r in sync.sync_schema(spark, source, target, "s").collect()] == [("usage", "updated", 0, 1, 1)]
    assert spark.read.table(target.table_ident("s", "usage")).count() == 1
