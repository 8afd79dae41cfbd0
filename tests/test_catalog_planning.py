"""Profiles, parallel reads, manifest repair, copy batches and pseudonyms, on small
tables made up for the tests."""

import datetime as dt
import hashlib
import hmac
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.pseudonyms import pseudonym
from ledgerloom.operators import inventory, manifest_repair, profiles
from ledgerloom.plans import jobs, replicate, sandbox
from ledgerloom.session import new_state_dir
from ledgerloom.sources.sinks import TableName
from ledgerloom.sources.tables import TableFolder
from tests.test_replication import _binding, _rows, _source_with_tables


def test_profiles_are_exact_and_typed(spark):
    rows = [(9, Decimal("10.50"), 1e30, "b", ("x", None), [1], {"k": 1}, True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 1, 1)),
            (10, Decimal("9.50"), -2.5, "B", None, [], {"k": 1}, False, dt.date(2023, 1, 2), dt.datetime(2024, 1, 1, 1, 0, 0, 5)),
            (9, None, None, " b", ("x", 3), None, None, None, None, None),
            (-1, Decimal("9.50"), 7.0, "é", ("y", 3), [1], {}, True, dt.date(2024, 1, 2), dt.datetime(2023, 1, 1))]
    df = spark.createDataFrame(rows, "i int, d decimal(9,2), f double, s string, t struct<a:string,`b.c`:long>, l array<int>, "
                                     "m map<string,int>, o boolean, day date, at timestamp")
    found = {r[0]: tuple(r)[1:] for r in profiles.profile_columns(df).collect()}
    assert found == {
        "i": (4, 0, 3, "-1", "10"), "d": (4, 1, 2, "9.50", "10.50"), "f": (4, 1, 3, "-2.5", "1.0E30"), "s": (4, 0, 4, " b", "é"),
        "t.a": (4, 1, 2, "x", "y"), "t.b.c": (4, 2, 1, "3", "3"), "l": (4, 1, 2, None, None), "m": (4, 1, 2, None, None),
        "o": (4, 1, 2, None, None), "day": (4, 1, 2, "2023-01-02", "2024-01-02"),
        "at": (4, 1, 3, "2023-01-01 00:00:00", "2024-01-01 01:00:00.000005")}
    empty = profiles.profile_columns(df.where("false")).collect()
    assert len(empty) == 11 and all(tuple(r)[1:] == (0, 0, 0, None, None) for r in empty)
    plan = profiles.profile_columns(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2  # the table once, and the list of its columns


@pytest.mark.parametrize("name,values", [
    ("even", range(1000)), ("heavy", [7] * 600 + list(range(400))), ("nulls", [None] * 500 + list(range(500))),
    ("one", [3] * 50), ("none", [None] * 5), ("empty", [])])
def test_read_ranges_share_out_all_rows(spark, name, values):
    df = spark.createDataFrame([(v, "x") for v in values], "n long, s string")
    plan = profiles.parallel_read_plan(df).withColumn("table_name", F.lit("t"))
    rows = sorted(plan.collect(), key=lambda r: r.part)
    assert [r.part for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 4
    heaviest = max([values.count(v) for v in set(values)] if isinstance(values, list) else [1], default=0)
    assert all(r.row_count <= len(values) / 4 + heaviest + len(values) / 100 for r in rows) or len(rows) == 1
    predicates = profiles.range_predicates(plan)["t"]
    assert [df.where(p).count() for p in predicates] == [r.row_count for r in rows]
    assert sum(r.row_count for r in rows) == len(values)


def test_a_catalog_is_copied_by_ranges(spark):
    source, target = _source_with_tables(spark, "ranges", {"s": {"t": spark.range(100).unionAll(spark.range(3))}}), _binding("ranged")
    plan = profiles.parallel_read_plan(spark.read.table(source.table_ident("s", "t"))).withColumn("table_name", F.lit("t"))
    ranges = profiles.range_predicates(plan)
    assert len(ranges["t"]) == 4
    replicate.copy_catalog(spark, source, target, read_options=lambda schema, table: {"predicates": ranges[table]})
    assert _rows(spark, target.table_ident("s", "t")) == _rows(spark, source.table_ident("s", "t"))


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_manifest_repair_equals_comparing_all_names(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("abé_", k=rng.randint(1, 7))) for _ in range(60)]
    tables = [(i, f"c{i % 2}", rng.choice(["s", "Sales", "a\\b"]), name) for i, name in enumerate(names)]
    entries = []
    for i in range(120):
        _, catalog, schema, name = rng.choice(tables)
        name = list(name)
        for _ in range(rng.randint(0, 5)):
            name.insert(rng.randrange(len(name) + 1), rng.choice("abz"))
            del name[rng.randrange(len(name)):][:rng.randint(0, 1)]
        entries.append((i, "m", i, catalog if i % 40 else "unknown", rng.choice([schema, f" {schema.upper()}"]), "".join(name), "goal"))
    columns = "entry_id long, manifest_name string, position int, source_catalog string, source_schema string, table_name string, target_catalog string"
    manifest = spark.createDataFrame(entries + entries[:3], columns)
    listing = spark.createDataFrame(tables, "table_id long, table_catalog string, table_schema string, table_name string")
    listed = {t[1:] for t in tables}
    want = {}
    for entry_id, _, _, catalog, schema, name, _ in entries:
        if (catalog, schema, name) not in listed:
            meant = f"{schema.strip().lower()}.{name.strip().lower()}"
            best = min(((_distance(meant, f"{s.lower()}.{n}"), i, s, n) for i, c, s, n in tables if c == catalog), default=(9,))
            want[entry_id] = (best[1], best[2], best[3], best[0]) if best[0] <= 3 else (None,) * 4
    folder = new_state_dir(spark, "manifest")
    found = jobs.write_repaired_manifest(spark, manifest, listing, folder)
    assert {r.entry_id: tuple(r)[4:] for r in found.collect()} == want and found.count() == len(want)
    lost = {i for i, suggestion in want.items() if suggestion[0] is None}
    assert 0 < len(lost) < len(want)
    assert {r.entry_id for r in spark.read.parquet(f"{folder}/quarantine").collect()} == lost
    repaired = spark.read.parquet(f"{folder}/manifest").select(manifest.columns).collect()
    assert {tuple(r) for r in repaired} == {
        (*e[:4], *(want[e[0]][1:3] if e[0] in want else e[4:6]), e[6]) for e in entries if e[0] not in lost}
    assert manifest_repair.repair_manifest(spark.createDataFrame(repaired, columns), listing).count() == 0


def test_flagged_entries_go_to_quarantine(spark):
    columns = "entry_id long, manifest_name string, position int, source_catalog string, source_schema string, table_name string, target_catalog string"
    manifest = spark.createDataFrame([
        (1, "m", 1, "c", "s", "good", "d"), (1, "m", 1, "c", "s", "good", "d"), (2, "m", 2, "c", "s", "view", None),
        (3, "m", 3, "c", "s", " good", "d"), (4, "m", 4, "c", "s", "twice", "d"), (5, "m", 5, "c", "s", "twice", "d")], columns)
    listing = spark.createDataFrame([("c", "s", "good", "MANAGED"), ("c", "s", "view", "VIEW"), ("c", "s", "twice", "MANAGED")],
                                    "table_catalog string, table_schema string, table_name string, table_type string")
    folder = new_state_dir(spark, "manifest")
    want = {2: ["unmapped", "view"], 3: ["missing", "untrimmed"], 4: ["duplicate"], 5: ["duplicate"]}
    assert {r.entry_id: r.issues for r in jobs.write_accepted_manifest(spark, manifest, listing, folder).collect()} == want
    assert {r.entry_id: r.issues for r in spark.read.parquet(f"{folder}/quarantine").collect()} == want
    assert [r.entry_id for r in spark.read.parquet(f"{folder}/manifest").collect()] == [1]


def test_a_stopped_copy_is_resumed_from_its_plan(spark):
    source, target = _source_with_tables(spark, "resume", {"a\\b": {"left": spark.range(3), "done": spark.range(2)}}), _binding("resumed")
    plan = spark.createDataFrame([(1, 7, "copy_catalog", "src", "a\\b", "left", "dst", "a_b"), (2, 7, "copy_catalog", "src", "a\\b", "left", "dst", "a_b"),
                                  (2, 8, "copy_catalog", None, None, None, "dst", "a_b")],
                                 "run_id long, table_id long, job_name string, table_catalog string, table_schema string, table_name string, "
                                 "target_catalog string, target_schema string")
    report = replicate.resume_copy(spark, plan, {"src": source, "dst": target}.get).collect()
    assert [(r.entry_id, r.target_schema, r.status, r.row_count) for r in report] == [(7, "a_b", "copied", 3)]
    assert target.list_tables(spark, "a_b") == ["left"]


def test_copy_batches_are_balanced_in_any_order(spark):
    rng = random.Random(3)
    rows = [(i, "c", "s", f"t{i}", "MANAGED", rng.choice([None, -5, 0, rng.randint(1, 10 ** rng.randint(1, 9))])) for i in range(80)]
    schema = "table_id long, table_catalog string, table_schema string, table_name string, table_type string, estimated_rows long"
    found = [{tuple(r) for r in inventory.balanced_copy_batches(spark.createDataFrame(order, schema), "c", 5).collect()} for order in (rows, rows[::-1])]
    assert found[0] == found[1] and len(found[0]) == 80
    known = [r[5] for r in rows if r[5] is not None and r[5] >= 0]
    assert {r[3] for r in found[0]} == {*known, sum(known) // len(known)}
    batches = [[r[3] for r in found[0] if r[4] == b] for b in range(1, 6)]
    assert all(sum(b) - min(b) <= min(map(sum, batches)) for b in batches)
    assert inventory.balanced_copy_batches(spark.createDataFrame(rows, schema), "other").count() == 0


def test_pseudonyms_are_keyed_and_stable(spark):
    people = spark.createDataFrame([(" Ann@x ",), ("ann@X",), ("bob",), (None,), ("",)], "who string")
    one, two = ([r[0] for r in people.select(pseudonym(F.col("who"), secret)).collect()] for secret in ("made-up key", "another made-up key"))
    # The key is the digest of the secret.
    want = hmac.new(hashlib.sha256(b"made-up key").digest(), b"ann@x", "sha256").hexdigest()
    assert one[0] == one[1] == f"p-{want}" and one[3] is None and len(set(one)) == 4
    assert not (set(one) & set(two)) - {None}
    with pytest.raises(ValueError):
        pseudonym(F.col("who"), "")


def test_sandbox_copies_change_only_identities(spark, sf001):
    usage = TableFolder(spark, sf001).usage
    binding = _binding("sandbox")
    binding.create_schema(spark, "s")
    target = TableName("spark_catalog", binding.namespace("s"), "usage")
    assert sandbox.copy_pseudonymised({target: (usage, "identity_metadata.run_as")}, "made-up key") == {"usage": usage.count()}
    copy = spark.read.table(target.ident)
    assert copy.schema == usage.schema
    assert not copy.drop("identity_metadata").exceptAll(usage.drop("identity_metadata")).count()
    people = [{r[0] for r in df.select("identity_metadata.run_as").distinct().collect()} for df in (usage, copy)]
    assert people[0] & people[1] == {None} and all(p is None or p.startswith("p-") for p in people[1])


def test_repeated_names_with_several_types_drift(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "source", "A ", "STRING", at), (1, "source", "a", "int", at), (1, "source", "b", "int", at), (1, "target", "a", "string", at),
            (1, "target", "b", "INT", at), (1, "target", "c", "date", at), (2, "source", "a", "int", at)]
    columns = spark.createDataFrame(rows, "table_id long, side string, column_name string, data_type string, captured_at timestamp")
    assert {tuple(r) for r in inventory.schema_drift(columns).collect()} == {
        (1, "a", "retyped", "int | string", "string"), (1, "c", "dropped", None, "date")}


def test_columns_that_a_copy_refuses(spark):
    at, old = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 1)
    rows = [(1, "source", n, at) for n in ("ok", "ok", "a b", "X", "x", "É=", "é=")] + [(1, "source", "old,", old), (1, "target", "t(", at)]
    columns = spark.createDataFrame(rows, "table_id long, side string, column_name string, captured_at timestamp")
    assert {r.column_name: r.problems for r in inventory.uncopyable_columns(columns).collect()} == {
        "a b": ["character"], "X": ["duplicate"], "x": ["duplicate"], "É=": ["character", "duplicate"], "é=": ["character", "duplicate"]}
