"""Operators without a SQL statement, checked against brute force or bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.helpers import rows_of
from wavelake.operators.graph import connected_components, device_sharing_groups, device_sightings
from wavelake.operators.reports import approx_distinct_subscribers_by_wilaya, approx_volume_quantiles
from wavelake.operators.segments import usage_segments
from wavelake.plans import table_jobs
from wavelake.plans.kpi_job import Staging


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_device_groups_match_union_find(spark, table_set):
    st = Staging.from_parquet(spark, tables(table_set))
    sightings = device_sightings(st.egsn, st.egsn_5g).collect()
    pairs = [(r["servedimsi"], "dev:" + r["device"]) for r in sightings if r["device"]]
    roots = _union_find(pairs)
    imsis = {r["servedimsi"] for r in sightings}
    members = {}
    for imsi in imsis:
        members.setdefault(roots.get(imsi, imsi), []).append(imsi)
    expected = sorted((i, min(m), len(m)) for m in members.values() for i in m)
    assert sorted(tuple(r) for r in device_sharing_groups(st.egsn, st.egsn_5g).collect()) == expected


def test_components_on_a_chain(spark):
    # A path a-1-b-2-c-3-d, so labels need several rounds to settle.
    edges = spark.createDataFrame([("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("c", "3"), ("d", "3")],
                                  "vertex string, hub string")
    vertices = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "vertex string")
    labels = {r["vertex"]: r["label"] for r in connected_components(vertices, edges).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e"}


def test_approx_distinct_within_tolerance(spark):
    e5 = table_jobs.usage_5g_enriched(spark, tables("sf0.01"))
    exact = dict(e5.filter(F.col("wilaya").isNotNull()).groupBy("wilaya")
                 .agg(F.countDistinct("servedimsi")).collect())
    approx = dict(approx_distinct_subscribers_by_wilaya(e5).collect())
    assert set(approx) == set(exact)
    for w, n in exact.items():
        assert abs(approx[w] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark):
    kpi = table_jobs.kpi_job_rows(spark, tables("sf0.01"))
    values = {}
    for r in kpi.select(F.coalesce("region", F.lit("UNKNOWN")).alias("r"), (F.col("vol_4g") + F.col("vol_5g"))).collect():
        values.setdefault(r[0], []).append(r[1])
    for row in approx_volume_quantiles(kpi).collect():
        v = sorted(values[row["region"]])
        n = len(v)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            below = sum(1 for x in v if x < got)
            upto = sum(1 for x in v if x <= got)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n + 1


def test_segments_cover_every_subscriber(spark):
    kpi = table_jobs.kpi_job_rows(spark, tables("sf0.001"))
    seg = usage_segments(kpi, k=3)
    assert seg.count() == kpi.filter(F.col("servedimsi").isNotNull()).count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_imputed_regions_are_nearest(spark):
    got = {r["id"]: r for r in table_jobs.cell_region_imputation(spark, tables("sf0.01")).collect()}
    catalog = table_jobs.cell_catalog_as_of(spark, tables("sf0.01")).collect()
    known = [c for c in catalog if c["region"] and c["longitude"] is not None and c["latitude"] is not None]
    todo = [c for c in catalog if not c["region"] and c["longitude"] is not None and c["latitude"] is not None]
    assert set(got) == {c["id"] for c in todo}
    for c in todo:
        best = min(known, key=lambda k: (math.hypot(c["longitude"] - k["longitude"], c["latitude"] - k["latitude"]), k["id"]))
        assert got[c["id"]]["neighbour_id"] == best["id"]
        assert got[c["id"]]["region"] == best["region"]


def test_late_event_profile_by_brute_force(spark):
    events = spark.read.parquet(f"{tables('odd')}/subscription_events.parquet")
    expected = {}
    for p, grp in events.toPandas().sort_values(["partition", "offset"]).groupby("partition"):
        seen, late, worst = None, 0, 0
        for ts in grp["timestamp"]:
            if seen is not None and ts < seen:
                late += 1
                worst = max(worst, int((seen - ts).total_seconds() * 1000))
            seen = ts if seen is None else max(seen, ts)
        expected[p] = (len(grp), late, worst)
    got = {r["partition"]: (r["messages"], r["late"], r["max_lateness_ms"])
           for r in table_jobs.late_event_profile(spark, tables("odd")).collect()}
    assert got == expected


def test_heavy_hitters_by_brute_force(spark):
    egsn = spark.read.parquet(f"{tables('sf0.01')}/stg_egsn.parquet").toPandas()
    rows = egsn[(egsn["timeoffirstusage"] != "timeOfFirstUsage") & (egsn["servedimsi"] != "?")
                & egsn["servedimsi"].notna()]
    counts = rows["servedimsi"].value_counts()
    heavy = {k: v for k, v in counts.items() if v >= 0.01 * len(rows)}
    got = {r["servedimsi"]: r["records"] for r in table_jobs.approx_heavy_hitter_imsis(spark, tables("sf0.01")).collect()}
    assert set(got) == set(heavy)
    assert all(abs(got[k] - v) <= 0.02 * v for k, v in heavy.items())


def test_gateway_sim_is_a_heavy_hitter(spark):
    got = rows_of(table_jobs.approx_heavy_hitter_imsis(spark, tables("sf0.01")))
    assert "001019990000001" in [r[0] for r in got]


def test_change_history_with_one_dominant_customer(spark):
    # Made-up messages: customer "1" sends most of them, with repeats, so its
    # rows span several range partitions.
    import datetime

    from wavelake.operators.party import PARTY_FIELDS, party_change_history

    rows = []
    for o in range(400):
        cid = "1" if o % 5 else str(2 + o % 3)
        city = f"c{(o // 7) % 4}" if cid == "1" else "x"
        rows.append((o % 2, o, datetime.datetime(2026, 6, 1) + datetime.timedelta(minutes=o), cid,
                     "f", None, city, "16", "07", "GOLD"))
    schema = ("partition int, offset bigint, timestamp timestamp, Id string, first_name string, last_name string, "
              "city string, wilaya string, msisdn string, segmentation_category string")
    parsed = spark.createDataFrame(rows, schema)
    got = sorted(tuple(r) for r in party_change_history(parsed, parts=7).collect())
    expected = []
    by_id = {}
    for r in sorted(rows, key=lambda r: (r[3], r[1], r[0])):
        by_id.setdefault(r[3], []).append(r)
    for cid, msgs in by_id.items():
        kept = [m for i, m in enumerate(msgs) if i == 0 or m[4:] != msgs[i - 1][4:]]
        for i, m in enumerate(kept):
            nxt = kept[i + 1][2] if i + 1 < len(kept) else None
            expected.append((cid, m[0], m[1], *m[4:], m[2], nxt, nxt is None))
    assert len(PARTY_FIELDS) == 6
    assert got == sorted(expected)


def test_components_on_a_long_chain(spark):
    # A made-up chain of 64 SIMs, each sharing one device with the next.
    n = 64
    names = [f"s{i:03d}" for i in range(n)]
    edges = spark.createDataFrame(
        [(names[i], f"d{i}") for i in range(n - 1)] + [(names[i + 1], f"d{i}") for i in range(n - 1)],
        "vertex string, hub string")
    vertices = spark.createDataFrame([(v,) for v in names], "vertex string")
    labels = {r["vertex"]: r["label"] for r in connected_components(vertices, edges).collect()}
    assert set(labels.values()) == {"s000"}


def test_ranked_locations_agree_with_dominant(spark):
    from wavelake.operators import daily

    e5, el = table_jobs.usage_5g_enriched(spark, tables("odd")), table_jobs.usage_legacy_enriched(spark, tables("odd"))
    counts = daily.location_counts(e5, el)
    first = daily.rank_locations(counts).filter("rank = 1").drop("rank")
    assert rows_of(first) == rows_of(daily.dominant_location(counts))
    usage = daily.daily_usage_5g(e5)
    with_place = daily.attach_location(usage, daily.dominant_location(counts).filter("side = '5g'"))
    assert with_place.count() == usage.count()
    plans = daily.representative_offer(e5)
    assert rows_of(plans) == rows_of(usage.select("date", "servedimsi", "main_tp", "tariff_profile", "line_type"))


def test_segments_are_nearest_centroids(spark):
    import numpy as np

    from wavelake.operators.segments import FEATURES, fit_usage_segments, segment_features

    features = segment_features(table_jobs.kpi_job_rows(spark, tables("sf0.01")))
    model = fit_usage_segments(features, k=4)
    scaler, kmeans = model.stages[1], model.stages[2]
    mean, std = np.array(scaler.mean.toArray()), np.array(scaler.std.toArray())
    centers = np.array([c for c in kmeans.clusterCenters()])
    rows = model.transform(features).select(*FEATURES, "_cluster").collect()
    x = (np.array([[r[c] for c in FEATURES] for r in rows]) - mean) / np.where(std == 0, 1, std)
    nearest = np.argmin(((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert list(nearest) == [r["_cluster"] for r in rows]


def test_lookup_ranks_spread_over_tasks_equal_those_of_one(spark):
    from wavelake.operators.daily import GEO_COLUMNS, rank_cells

    rows = [(str(i), f"r{i % 7}" if i % 11 else None, f"w{i % 53}", None if i % 5 == 0 else f"c{i % 19}", "1", str(i % 3))
            for i in range(3000)]
    cells = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["cell_id", *GEO_COLUMNS]))
    assert rows_of(rank_cells(cells, small=False).select("cell_id", "_loc_rank")) == rows_of(
        rank_cells(cells, small=True).select("cell_id", "_loc_rank"))


def test_table_location_is_compared_whole(spark):
    from wavelake.operators.keyed import _same_place

    assert _same_place(spark, "file:/data/kpi", "/data/kpi/")
    assert not _same_place(spark, "file:/lake/data/kpi", "/data/kpi")


def test_region_of_a_far_cell_is_found_in_few_steps(spark):
    from wavelake.operators.geo import nearest_known_region

    rows = [("a", "EST", 5.0, 36.0), ("b", "SUD", 3.0, 30.0), ("c", None, 541.0, 36.0), ("d", None, 3.1, 30.0),
            ("e", None, 3.1, 30.0), ("f", None, None, 1.0)]
    found = nearest_known_region(spark.createDataFrame(rows, "id string, region string, longitude double, latitude double"))
    assert rows_of(found.select("id", "region", "neighbour_id")) == [("c", "EST", "a"), ("d", "SUD", "b"), ("e", "SUD", "b")]
