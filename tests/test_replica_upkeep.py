"""Keeping copies in shape: merged files, schemas published whole, and histories."""

import datetime as dt
import os
import random
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import compaction, history, publish, replicate
from ledgerloom.session import new_state_dir
from ledgerloom.sources.sinks import TableName
from tests.test_replication import _binding, _rows, _source_with_tables


def _loaded(spark, name, rows, files):
    binding = _binding(name)
    binding.create_schema(spark, "s")
    target = TableName("spark_catalog", binding.namespace("s"), "t")
    rows.repartition(files).write.partitionBy("day").saveAsTable(target.ident)
    return target


def test_small_files_are_merged_once(spark):
    # Text that hardly compresses, in partitions of different sizes, one of them without a value.
    rows = spark.range(30000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") % 10 > 0, F.when(
        F.col("id") % 10 > 8, "it's small").otherwise("large")).alias("day")).unionAll(spark.createDataFrame([("x", "large")] * 50, "text string, day string"))
    target = _loaded(spark, "compact", rows, 30)
    before, files = _rows(spark, target.ident), set(spark.read.table(target.ident).inputFiles())
    found = {r.day: r for r in compaction.compact_table(spark, target, smallest=100_000, largest=400_000).collect()}
    assert {day: (r.row_count, r.files_before) for day, r in found.items()} == {None: (3000, 30), "it's small": (3000, 30), "large": (24050, 30)}
    assert found[None].files_after == found["it's small"].files_after == 1 and 3 < found["large"].files_after < 17
    sizes = [os.path.getsize(unquote(urlsplit(f).path)) for f in spark.read.table(target.ident).where("day = 'large'").inputFiles()]
    assert max(sizes) <= 400_000 and sum(s < 100_000 for s in sizes) <= 1
    assert _rows(spark, target.ident) == before and spark.read.table(target.ident).columns == ["text", "day"]
    # Readers that started before can go on.
    assert all(os.path.exists(unquote(urlsplit(f).path)) for f in files)
    merged = set(spark.read.table(target.ident).inputFiles())
    again = compaction.compact_table(spark, target, smallest=100_000, largest=400_000).collect()
    assert all(r.replaced is None and r.files_before == r.files_after for r in again)
    assert set(spark.read.table(target.ident).inputFiles()) == merged and not merged & files


def test_a_stopped_merge_loses_nothing(spark, monkeypatch):
    target = _loaded(spark, "stopped", spark.range(100).select("id", (F.col("id") % 3).cast("string").alias("day")), 5)
    before, named = _rows(spark, target.ident), compaction._partition

    def stop(keys, row):
        if row["day"] == "1":
            raise RuntimeError("stop")
        return named(keys, row)

    monkeypatch.setattr(compaction, "_partition", stop)
    with pytest.raises(RuntimeError):
        compaction.compact_table(spark, target)
    spark.catalog.refreshTable(target.ident)
    assert _rows(spark, target.ident) == before
    monkeypatch.undo()
    assert {r.files_after for r in compaction.compact_table(spark, target).collect()} == {1}
    assert _rows(spark, target.ident) == before


def test_a_failed_run_is_never_seen(spark, monkeypatch):
    source, target = _source_with_tables(spark, "psource", {"s": {"a": spark.range(1), "b": spark.range(2)}}), _binding("ptarget")
    first = publish.publish_schema(spark, source, target, "s")
    assert publish.published_schema(spark, target, "s") == first and target.list_tables(spark, first) == ["a", "b"]
    copy = publish.copy_table

    def stop(spark, ident, goal):
        if goal.table == "b":
            raise RuntimeError("unreadable")
        return copy(spark, ident, goal)

    monkeypatch.setattr(publish, "copy_table", stop)
    with pytest.raises(replicate.ReplicationError, match="unreadable"):
        publish.publish_schema(spark, source, target, "s")
    assert publish.published_schema(spark, target, "s") == first
    monkeypatch.undo()
    second = publish.publish_schema(spark, source, target, "s")
    assert publish.published_schema(spark, target, "s") == second != first
    assert spark.read.table(target.table_ident(first, "b")).count() == 2


def test_nothing_is_published_at_first(spark):
    target = _binding("unpublished")
    target.create_schema(spark, "s")
    assert publish.published_schema(spark, target, "s") is None


def test_history_gives_back_every_run(spark):
    rng, folder, keys = random.Random(2), new_state_dir(spark, "history"), ["id", "day"]
    runs = [dt.datetime(2024, 1, 5, 6) + dt.timedelta(weeks=i) for i in range(5)]
    states, rows = [], {}
    for i, run in enumerate(runs):
        if i != 3:  # the fourth run finds no change
            for key in [(rng.choice(["a", "b", None]), rng.randrange(4)) for _ in range(6)]:
                if rng.random() < 0.3:
                    rows.pop(key, None)
                else:
                    rows[key] = rng.choice([1, 2, None])
        states.append({(*k, v) for k, v in rows.items()})
        source = spark.createDataFrame(sorted(states[-1], key=str), "id string, day int, n long")
        for _ in range(2 if i in (1, 3) else 1):
            history.record_run(spark, source, keys, folder, run)
    found = history.read_history(spark, keys, folder)
    for run, state in zip(runs, states):
        assert {tuple(r) for r in history.state_at(found, run).collect()} == state
    assert found.groupBy(*keys, "valid_from").count().where("count > 1").isEmpty()
    ends = {(r.id, r.day, r.valid_to): r.n for r in found.collect()}
    assert all(ends.get((r.id, r.day, r.valid_from), "none") != r.n for r in found.collect())


def test_a_repeated_run_replaces_what_it_found(spark):
    folder, run = new_state_dir(spark, "history"), dt.datetime(2024, 1, 5, 6)
    one = spark.createDataFrame([(1, "a")], "id int, name string")
    history.record_run(spark, one, ["id"], folder, run)
    history.record_run(spark, one.where("false"), ["id"], folder, run)
    assert history.read_history(spark, ["id"], folder).isEmpty()


def test_history_shuffles_source_and_changes_once(spark):
    source = spark.createDataFrame([(1, 5), (2, 6)], "id int, quantity int")
    earlier = spark.createDataFrame([(1, (4,), False, dt.datetime(2024, 1, 5)), (1, (5,), False, dt.datetime(2024, 1, 12)), (3, (7,), False, dt.datetime(2024, 1, 5))],
                                    "id int, row struct<quantity: int>, gone boolean, run_at timestamp")
    changes = history.changed_rows(source, earlier, ["id"])
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {(r.id, r.row.quantity, r.gone) for r in changes.collect()} == {(2, 6, False), (3, 7, True)}
