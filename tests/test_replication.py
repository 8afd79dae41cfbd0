"""Replication jobs on small tables built by the tests."""

import os
import tempfile
import threading
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import replicate
from ledgerloom.sources.catalog import CatalogBinding, encode_name, decode_name
from ledgerloom.sources.sinks import TableName, clone_table, overwrite_table, table_metadata


def _binding(label):
    return CatalogBinding("spark_catalog", prefix=f"{label}_{uuid.uuid4().hex[:8]}", encode=True,
                          label=label)


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def _rows(spark, ident):
    return sorted((tuple(r) for r in spark.read.table(ident).collect()), key=_key)


@pytest.mark.parametrize("name", ["sales", "dom\\ops", "Sales", "café", "a__b", "x_1", "trail "])
def test_name_encoding_round_trips(name):
    assert decode_name(encode_name(name)) == name


def test_names_differing_by_case_stay_apart(spark):
    b = _binding("case")
    b.create_schema(spark, "s")
    spark.sql(f"CREATE TABLE {b.table_ident('s', 'Orders')} (id INT) USING parquet")
    spark.sql(f"CREATE TABLE {b.table_ident('s', 'orders')} (id INT) USING parquet")
    assert b.list_tables(spark, "s") == ["Orders", "orders"]
    assert b.table_exists(spark, "s", "Orders") and not b.table_exists(spark, "s", "ORDERS")


def test_overwrite_replaces_rows_and_schema(spark):
    ns = f"ow_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {ns}")
    target = TableName("spark_catalog", ns, "t")
    overwrite_table(spark.createDataFrame([(1, "a")], "a int, b string"), target)
    n = overwrite_table(spark.createDataFrame([(1.5,), (None,), (1.5,)], "x double"), target)
    assert n == 3
    assert spark.read.table(target.ident).columns == ["x"]
    assert _rows(spark, target.ident) == [(None,), (1.5,), (1.5,)]
    # A second run gives the same table.
    overwrite_table(spark.createDataFrame([(1.5,), (None,), (1.5,)], "x double"), target)
    assert _rows(spark, target.ident) == [(None,), (1.5,), (1.5,)]


def test_failed_write_keeps_old_target_and_leaves_no_staging(spark):
    ns = f"owf_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {ns}")
    target = TableName("spark_catalog", ns, "t")
    overwrite_table(spark.createDataFrame([(1,), (2,)], "id int"), target)
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        overwrite_table(failing, target)
    assert _rows(spark, target.ident) == [(1,), (2,)]
    names = [r.tableName for r in spark.sql(f"SHOW TABLES IN {ns}").collect()]
    assert names == ["t"]


def test_clone_keeps_partitioning_comment_properties(spark):
    ns = f"cl_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {ns}")
    src = TableName("spark_catalog", ns, "src")
    data = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (3, "b")], "id int, p string")
    overwrite_table(data, src, partition_by=["p"], comment="source table",
                    properties={"team": "billing"})
    dst = TableName("spark_catalog", ns, "dst")
    assert clone_table(spark, src.ident, dst) == 4
    meta = table_metadata(spark, dst.ident)
    assert meta["partition_by"] == ["p"]
    assert meta["comment"] == "source table"
    assert meta["properties"] == {"team": "billing"}
    # The clone is independent: dropping the source keeps its rows.
    spark.sql(f"DROP TABLE {src.ident}")
    assert _rows(spark, dst.ident) == [(1, "a"), (2, None), (3, "b"), (3, "b")]
    # Cloning again after the source gained a partition gives all new rows.
    overwrite_table(data.union(spark.createDataFrame([(9, "z")], "id int, p string")), src,
                    partition_by=["p"])
    clone_table(spark, src.ident, dst)
    assert len(_rows(spark, dst.ident)) == 5


def _source_with_tables(spark, label, schemas):
    b = _binding(label)
    for schema, tables in schemas.items():
        b.create_schema(spark, schema)
        for table, df in tables.items():
            overwrite_table(df, TableName("spark_catalog", b.namespace(schema), b.stored_name(table)))
    return b


def test_copy_catalog_renames_skips_and_reports(spark):
    one = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    src = _source_with_tables(spark, "src", {
        "sales": {"orders": one, "customer": spark.createDataFrame([("a",)], "name string")},
        "dom\\ops": {"nation": one},
        "vacant": {},
        "information_schema": {"tables": spark.createDataFrame([("x",)], "table_name string")},
    })
    dst = _binding("dst")
    spark.sql(f"CREATE TEMPORARY VIEW tmp_{uuid.uuid4().hex[:6]} AS SELECT 1 AS x")
    report = {(r.source_schema, r.table_name): r for r in
              replicate.copy_catalog(spark, src, dst).collect()}
    assert set(report) == {("sales", "orders"), ("sales", "customer"), ("dom\\ops", "nation")}
    assert report[("dom\\ops", "nation")].target_schema == "dom_ops"
    assert all(r.status == "copied" for r in report.values())
    assert report[("sales", "orders")].row_count == 3
    assert set(dst.list_schemas(spark)) == {"sales", "dom_ops", "vacant"}
    assert _rows(spark, dst.table_ident("dom_ops", "nation")) == [(None,), (1,), (1,)]


def test_copy_catalog_gives_each_table_its_own_read_options(spark, monkeypatch):
    one = spark.range(2)
    src = _source_with_tables(spark, "src", {"sales": {"orders": one, "customer": one}})
    used, copy = {}, replicate.copy_table

    def recorded(spark, ident, target, fmt, read_options, keep_versions):
        used[ident] = read_options
        return copy(spark, ident, target, fmt, read_options, keep_versions)

    monkeypatch.setattr(replicate, "copy_table", recorded)
    report = replicate.copy_catalog(spark, src, _binding("dst"), read_options=lambda schema, table: (
        {"partitionColumn": "id"} if table == "orders" else None))
    assert {r.status for r in report.collect()} == {"copied"}
    assert used == {src.table_ident("sales", "orders"): {"partitionColumn": "id"},
                    src.table_ident("sales", "customer"): None}


def test_copy_catalog_rejects_colliding_targets_before_writing(spark):
    one = spark.createDataFrame([(1,)], "id int")
    src = _source_with_tables(spark, "col", {"a\\b": {"t": one}, "a_b": {"t": one}})
    dst = _binding("cold")
    with pytest.raises(replicate.ReplicationError):
        replicate.copy_catalog(spark, src, dst)
    assert dst.list_schemas(spark) == []


def test_clone_catalog_stops_at_first_failure(spark):
    good = spark.createDataFrame([(1,)], "id int")
    src = _source_with_tables(spark, "csrc", {"a": {"t1": good, "t2": good}})
    # Made-up failure for the test: an external table whose file is not a Parquet file.
    bad, path = src.table_ident("a", "t2"), tempfile.mkdtemp(prefix="ledgerloom-bad-", dir="/tmp")
    with open(os.path.join(path, "part.parquet"), "w") as file:
        file.write("not a Parquet file")
    spark.sql(f"DROP TABLE {bad}")
    spark.sql(f"CREATE TABLE {bad} (id INT) USING parquet LOCATION '{path}'")
    spark.sql(f"CREATE TABLE {src.table_ident('a', 't3')} (id INT) USING parquet")
    dst = _binding("cdst")
    with pytest.raises(replicate.ReplicationError) as stopped:
        replicate.clone_catalog(spark, src, dst)
    assert [(r.table_name, r.status) for r in stopped.value.report.collect()] == [("t1", "copied"), ("t2", "failed")]
    assert _rows(spark, dst.table_ident("a", "t1")) == [(1,)] and dst.list_tables(spark, "a") == ["t1"]


def test_copy_tables_follows_manifest_policy(spark):
    one = spark.createDataFrame([(1,), (2,)], "id int")
    src = _source_with_tables(spark, "msrc", {"sales": {"orders": one, "customer": one},
                                              "geo": {"nation": one}})
    dst = _binding("mdst")
    resolve = {"src": src, "dst": dst}.get
    entries = [replicate.ManifestEntry(1, 1, "src", "sales", "orders", "dst"),
               replicate.ManifestEntry(2, 2, "src", "sales", "missing", "dst"),
               replicate.ManifestEntry(3, 3, "src", "sales", "customer", "dst"),
               replicate.ManifestEntry(4, 4, "src", "geo", "nation", "dst")]
    report = {r.entry_id: r for r in replicate.copy_tables(spark, entries, resolve).collect()}
    assert [report[i].status for i in (1, 2, 3, 4)] == ["copied", "failed", "skipped", "copied"]
    assert report[1].row_count == 2 and report[2].error
    assert _rows(spark, dst.table_ident("geo", "nation")) == [(1,), (2,)]
    with pytest.raises(replicate.ReplicationError):
        replicate.copy_tables(spark, [replicate.ManifestEntry(5, 1, "src", "geo", "nation", None)],
                              resolve)


def test_tables_of_one_schema_are_written_at_once(spark, monkeypatch):
    one = spark.range(2)
    src, dst = _source_with_tables(spark, "psrc", {"sales": {"a": one, "b": one, "c": one}}), _binding("pdst")
    together, stage = threading.Barrier(3, timeout=60), replicate.stage_table

    def staged(*args):
        together.wait()
        return stage(*args)

    monkeypatch.setattr(replicate, "stage_table", staged)
    entries = [replicate.ManifestEntry(i, i, "src", "sales", name, "dst") for i, name in enumerate("abc")]
    report = replicate.copy_tables(spark, entries, {"src": src, "dst": dst}.get).collect()
    assert [(r.table_name, r.status, r.row_count) for r in report] == [("a", "copied", 2), ("b", "copied", 2), ("c", "copied", 2)]


def test_a_failed_write_leaves_later_targets_of_its_schema_alone(spark, monkeypatch):
    src = _source_with_tables(spark, "wsrc", {"sales": {name: spark.range(2) for name in "abc"}})
    dst = _source_with_tables(spark, "wdst", {"sales": {"c": spark.range(5)}})
    stage = replicate.stage_table

    def staged(rows, target, fmt):
        if target.table == "b":
            raise OSError("disk full")  # made up for the test
        return stage(rows, target, fmt)

    monkeypatch.setattr(replicate, "stage_table", staged)
    entries = [replicate.ManifestEntry(i, i, "src", "sales", name, "dst") for i, name in enumerate("abc")]
    report = replicate.copy_tables(spark, entries, {"src": src, "dst": dst}.get).collect()
    assert [r.status for r in report] == ["copied", "failed", "skipped"]
    assert dst.list_tables(spark, "sales") == ["a", "c"] and len(_rows(spark, dst.table_ident("sales", "c"))) == 5


def test_groups_with_a_common_target_keep_their_order(spark):
    sources = {name: _source_with_tables(spark, name, {"s": {"t": spark.range(n)}}) for name, n in (("one", 1), ("two", 2))}
    dst = _binding("cdst")
    entries = [replicate.ManifestEntry(i, i, name, "s", "t", "dst") for i, name in enumerate(["one", "two", "dst"])]
    report = replicate.copy_tables(spark, entries, {**sources, "dst": dst}.get).collect()
    assert [(r.status, r.row_count) for r in report] == [("copied", 1), ("copied", 2), ("copied", 2)]
    assert len(_rows(spark, dst.table_ident("s", "t"))) == 2


def test_verify_counts_multiset_differences(spark):
    a = spark.createDataFrame([(1, ["x"]), (1, ["x"]), (None, None)], "id int, tags array<string>")
    b = spark.createDataFrame([(1, ["x"]), (None, None), (2, ["y"])], "id int, tags array<string>")
    result = replicate.compare_tables(a, b)
    assert result == {"source_rows": 3, "target_rows": 3, "missing_rows": 1, "extra_rows": 1,
                      "matches": False}
    assert replicate.compare_tables(a, a)["matches"]


def test_copy_foreign_table_renames_backslash_schema(spark):
    # Any catalog can stand in for the foreign one; the copy path is the same.
    data = spark.createDataFrame([(1, "Zürich  "), (2, None), (2, None)], "id int, name string")
    src = _source_with_tables(spark, "fsrc", {"dom\\ops": {"nation": data}})
    dst = _binding("fdst")
    report = replicate.copy_foreign_table(spark, src, "dom\\ops", "nation", dst,
                                          split_column="id", num_partitions=2).collect()
    assert [(r.target_schema, r.status, r.row_count) for r in report] == [("dom_ops", "copied", 3)]
    assert _rows(spark, dst.table_ident("dom_ops", "nation")) == [(1, "Zürich  "), (2, None), (2, None)]


def test_split_read_options_cover_the_column_range(spark):
    from ledgerloom.sources.foreign import jdbc_catalog_conf, split_read_options
    ns = f"sp_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {ns}")
    overwrite_table(spark.range(5, 105), TableName("spark_catalog", ns, "t"))
    opts = split_read_options(spark, f"{ns}.t", "id", 4)
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("5", "104", "4")
    conf = jdbc_catalog_conf("ext-db", "jdbc:postgresql://db/x", driver="org.postgresql.Driver")
    assert conf["spark.sql.catalog.ext-db"].endswith("JDBCTableCatalog")


def test_copy_catalog_rerun_and_schema_change(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    src = _source_with_tables(spark, "rsrc", {"sales": {"orders": first}})
    dst = _binding("rdst")
    # A table that exists only in the target stays untouched.
    dst.create_schema(spark, "sales")
    overwrite_table(spark.createDataFrame([(9,)], "kept int"),
                    TableName("spark_catalog", dst.namespace("sales"), "target_only"))
    one = sorted(tuple(r) for r in replicate.copy_catalog(spark, src, dst).collect())
    two = sorted(tuple(r) for r in replicate.copy_catalog(spark, src, dst).collect())
    assert one == two
    assert _rows(spark, dst.table_ident("sales", "orders")) == [(1, "a"), (2, "b")]
    # The source drops a column, retypes one and adds one: the next copy follows.
    changed = spark.createDataFrame([(1.5, True)], "id double, active boolean")
    overwrite_table(changed, TableName("spark_catalog", src.namespace("sales"), "orders"))
    replicate.copy_catalog(spark, src, dst)
    target = spark.read.table(dst.table_ident("sales", "orders"))
    assert target.schema.simpleString() == "struct<id:double,active:boolean>"
    assert _rows(spark, dst.table_ident("sales", "target_only")) == [(9,)]


def test_unknown_source_catalog_reports_a_failure(spark):
    report = replicate.copy_catalog(spark, CatalogBinding("no_such_catalog"), _binding("x")).collect()
    assert [(r.table_name, r.status) for r in report] == [(None, "failed")]
    assert report[0].error
