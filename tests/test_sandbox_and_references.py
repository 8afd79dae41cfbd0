"""Parts of production for a sandbox, merged edits, and references found from values."""

import random

from pyspark.sql import functions as F

from ledgerloom.operators import references
from ledgerloom.plans import merge, sandbox
from ledgerloom.sources.sinks import TableName, overwrite_table
from ledgerloom.sources.tables import read_parquet_table
from tests.test_replication import _binding, _rows

SALES = {"customer": "c_custkey", "orders": "o_orderkey", "lineitem": "l_orderkey", "part": "p_partkey", "supplier": "s_suppkey",
         "nation": "n_nationkey", "region": "r_regionkey"}


def _names(spark, label):
    binding = _binding(label)
    binding.create_schema(spark, "s")
    return lambda name: TableName("spark_catalog", binding.namespace("s"), name)


def test_a_subset_is_complete_in_itself(spark, sf001):
    source = {name: read_parquet_table(spark, sf001, name) for name in SALES}
    target = _names(spark, "subset")
    sandbox.copy_subset(source.__getitem__, target, one_in=20, seed=3)
    rows = {name: df.collect() for name, df in source.items()}
    copied = {name: spark.read.table(target(name).ident).collect() for name in SALES}
    assert len(copied["customer"]) == -(-len(rows["customer"]) // 20)
    chosen = {r.c_custkey for r in copied["customer"]}
    want = {"customer": [r for r in rows["customer"] if r.c_custkey in chosen]}
    for name, column, referred in (("orders", "o_custkey", [("customer", "c_custkey")]), ("lineitem", "l_orderkey", [("orders", "o_orderkey")]),
                                   ("part", "p_partkey", [("lineitem", "l_partkey")]), ("supplier", "s_suppkey", [("lineitem", "l_suppkey")]),
                                   ("nation", "n_nationkey", [("customer", "c_nationkey"), ("supplier", "s_nationkey")]),
                                   ("region", "r_regionkey", [("nation", "n_regionkey")])):
        values = {r[other] for table, other in referred for r in want[table]}
        want[name] = [r for r in rows[name] if r[column] in values]
    assert all(sorted(map(str, copied[name])) == sorted(map(str, want[name])) for name in SALES)


def test_draws_do_not_depend_on_the_order_of_rows(spark):
    rows = spark.range(1000).unionAll(spark.range(500)).withColumn("tags", F.create_map(F.lit("a"), "id"))
    draws = [sorted(r.id for r in sandbox.draw_rows(df, 7, seed).collect()) for df, seed in (
        (rows, 1), (rows.orderBy(F.desc("id")).repartition(5), 1), (rows, 2))]
    assert draws[0] == draws[1] != draws[2] and len(draws[0]) == 215


def test_edits_are_merged_column_by_column(spark):
    base = {i: ("a", i) for i in range(12)} | {20: (None, None)}
    source = base | {1: ("b", 1), 2: ("b", 2), 3: ("b", 3), 13: ("new", 13), 14: ("new", 14), 7: ("b", 7)}
    edited = base | {2: ("a", 99), 3: ("c", 3), 4: ("c", 4), 14: ("own", 14), 15: ("own", 15), 9: ("c", 9)}
    for side, gone in ((source, (5, 8, 9)), (edited, (5, 6, 7))):
        for i in gone:
            del side[i]
    want = {0: ("a", 0, False), 1: ("b", 1, False), 2: ("b", 99, False), 3: ("c", 3, True), 4: ("c", 4, False), 7: ("b", 7, True), 9: ("c", 9, True),
            10: ("a", 10, False), 11: ("a", 11, False), 13: ("new", 13, False), 14: ("own", 14, True), 15: ("own", 15, False), 20: (None, None, False)}
    frames = [spark.createDataFrame([(i, *v) for i, v in side.items()], "id int, name string, n int") for side in (base, source, edited)]
    target = _names(spark, "merge")
    overwrite_table(frames[0], target("base"))
    overwrite_table(frames[2], target("copy"))
    names = target("copy"), target("base"), target("conflicts")
    found = merge.merge_replica(spark, frames[1], *names, "id")
    assert {r.id: (r.name, r.n, r.conflict) for r in found.collect()} == want
    merged = _rows(spark, names[0].ident)
    assert merged == sorted((i, a, b) for i, (a, b, _) in want.items() if i < 20) + [(20, None, None)]
    assert sorted(r.id for r in spark.read.table(names[2].ident).collect()) == [3, 7, 9, 14]
    assert _rows(spark, names[1].ident) == _rows_of(frames[1])
    merge.merge_replica(spark, frames[1], *names, "id")
    assert _rows(spark, names[0].ident) == merged


def _rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is not None, v if v is not None else 0) for v in row))


def test_references_equal_comparing_all_columns(spark):
    rng = random.Random(1)
    a = [(i, f"k{i}", rng.choice([None, "x", "y"])) for i in range(40)]
    b = [(rng.randrange(41), rng.choice(["k1", "k2", "K1", None]), (rng.randrange(5), None)) for _ in range(200)]
    c = [(i, "k1" if i else None) for i in range(5)]
    tables = {"a": spark.createDataFrame(a, "id long, code string, note string"), "c": spark.createDataFrame(c, "small smallint, text string"),
              "b": spark.createDataFrame(b, "ref int, code string, inner struct<five:tinyint,none:string>")}
    columns = {("a", "id"): [r[0] for r in a], ("a", "code"): [r[1] for r in a], ("a", "note"): [r[2] for r in a], ("b", "ref"): [r[0] for r in b],
               ("b", "code"): [r[1] for r in b], ("b", "inner.five"): [r[2][0] for r in b], ("b", "inner.none"): [None] * 200,
               ("c", "small"): [r[0] for r in c], ("c", "text"): [r[1] for r in c]}
    keys = {k: set(v) for k, v in columns.items() if None not in v and len(set(v)) == len(v)}
    want = set()
    for column, values in columns.items():
        values = [v for v in values if v is not None]
        fits = {k: own for k, own in keys.items() if k[0] != column[0] and values and sum(v in own for v in values) >= 0.95 * len(values)}
        for k, own in fits.items():
            if len(own) == min(map(len, fits.values())):
                want.add((*column, *k, len(own), len(own & set(values)), sum(v not in own for v in values)))
    assert {tuple(r) for r in references.find_table_references(tables).collect()} == want and len(want) > 3
