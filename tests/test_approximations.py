"""Approximate and model jobs checked against brute-force answers."""

import math

import pytest

from ledgerloom import runners
from ledgerloom.operators import modeling

from .oracle import duck


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_distinct_users_within_bounds(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in runners.approx_distinct_users_per_workspace(spark, path).collect()}
    exact = dict(duck(path).execute(r"""
        SELECT workspace_id,
               count(DISTINCT lower(regexp_replace(identity_metadata.run_as, '^\s+|\s+$', '', 'g')))
        FROM usage_records WHERE workspace_id IS NOT NULL GROUP BY workspace_id""").fetchall())
    assert set(got) == set(exact)
    for ws, n in exact.items():
        if n < 100:
            assert got[ws] == n, ws
        else:
            assert abs(got[ws] - n) <= 0.05 * n, ws


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_percentiles_rank_within_one_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = {r["sku_name"]: r for r in runners.approx_quantity_percentiles(spark, path).collect()}
    rows = duck(path).execute("""
        SELECT sku_name, list(q ORDER BY q) FROM (
          SELECT record_id, any_value(sku_name) AS sku_name, any_value(usage_quantity) AS q
          FROM usage_records GROUP BY record_id) WHERE q IS NOT NULL GROUP BY sku_name""").fetchall()
    assert set(got) == {r[0] for r in rows}
    for sku, values in rows:
        n = len(values)
        assert got[sku]["n"] == n
        tol = max(1, 0.01 * n)
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            value = got[sku][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (sku, col)
            assert min(abs(r - target) for r in ranks) <= tol, (sku, col)


def test_clusters_are_a_kmeans_fixed_point(spark, sf01):
    from ledgerloom.sources.tables import TableFolder
    usage = TableFolder(spark, sf01).usage
    feats = {r["workspace_id"]: [r[c] for c in modeling.PRODUCT_COLUMNS]
             for r in modeling.usage_mix_features(usage).collect()}
    result = {r["workspace_id"]: (r["cluster"], r["distance"])
              for r in runners.workspace_usage_clusters(spark, sf01).collect()}
    assert set(result) == set(feats)
    clusters = sorted({c for c, _ in result.values()})
    assert clusters == [0, 1, 2, 3, 4]
    dims = len(modeling.PRODUCT_COLUMNS)
    centers = {}
    for c in clusters:
        members = [feats[w] for w, (k, _) in result.items() if k == c]
        centers[c] = [sum(m[i] for m in members) / len(members) for i in range(dims)]
    for w, (c, dist) in result.items():
        d = {k: sum((feats[w][i] - centers[k][i]) ** 2 for i in range(dims)) for k in clusters}
        assert d[c] <= min(d.values()) + 1e-9, w
        assert abs(d[c] - dist) <= 1e-9, w


def test_no_cluster_is_empty_when_mixes_repeat(spark, monkeypatch):
    columns = list(modeling.PRODUCT_COLUMNS)
    rows = [(f"w{i:02d}", *[float(c == i % 3) for c in range(len(columns))]) for i in range(12)]
    mixes = spark.createDataFrame(rows, ["workspace_id", *columns])
    monkeypatch.setattr(modeling, "usage_mix_features", lambda usage: usage)
    found = modeling.workspace_usage_clusters(mixes).collect()
    assert len(found) == 12 and {r.cluster for r in found} == {0, 1, 2, 3, 4}
    assert all(r.distance < 1e-12 for r in found)
    of = {r.workspace_id: r.cluster for r in found}
    assert all(of[a] != of[b] for a in of for b in of if int(a[1:]) % 3 != int(b[1:]) % 3)
