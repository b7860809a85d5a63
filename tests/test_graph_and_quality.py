"""Connected components against union-find; sketches, sampling and the pair model against exact answers."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordprep.operators.graph import connected_components
from recordprep.operators.sampling import bernoulli_sample
from recordprep.operators.cleansing import cleanse
from recordprep.plans.common import complete
from recordprep.plans import files, quality, registrations
from recordprep.sinks.storage import new_work_dir


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    nodes = list(range(60))
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    edges += [(i, i + 1) for i in range(40, 55)]
    want = union_find(nodes, edges)
    node_df = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    edge_df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = connected_components(node_df, edge_df, new_work_dir(spark, "t-cc")).collect()
    assert {r.node: r.component for r in got} == want


def test_components_of_a_long_path(spark):
    nodes = list(range(200))
    order = nodes[:]
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges, "a bigint, b bigint"),
                               new_work_dir(spark, "t-path")).collect()
    assert {r.component for r in got} == {0}


def test_identity_clusters_match_union_find(spark, sf0001):
    from recordprep.operators.cleansing import customer_name, require_fields
    from recordprep.functions.dates import normalize_date
    from recordprep.plans.common import raw_records
    from recordprep.sources.tables import read_table
    recs = require_fields(raw_records(spark, sf0001)).select(
        "file_id", "line_no", F.lower(customer_name()).alias("k"), normalize_date("birthdate").alias("d")).collect()
    nodes = [(r.file_id, r.line_no) for r in recs]
    node_set = set(nodes)
    groups = {}
    for r in recs:
        if r.d is not None:
            groups.setdefault((r.k, r.d), []).append((r.file_id, r.line_no))
    edges = [(g[0], x) for g in groups.values() for x in g[1:]]
    for r in read_table(spark, sf0001, "pair_reviews").where("same_person").collect():
        a, b = (r.file_id_a, r.line_no_a), (r.file_id_b, r.line_no_b)
        if a in node_set and b in node_set:
            edges.append((a, b))
    want = union_find(nodes, edges)
    got = {(r.file_id, r.line_no): (r.cluster_file_id, r.cluster_line_no)
           for r in quality.identity_clusters(spark, sf0001).collect()}
    assert got == want


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = quality.sample_for_review(spark, sf001, 0.05, seed=7)
    n_records = registrations.require_fields(spark, sf001).count()
    rows = a.collect()
    assert Counter(rows) == Counter(quality.sample_for_review(spark, sf001, 0.05, seed=7).collect())
    p = 0.05
    assert abs(len(rows) - p * n_records) <= 4 * (n_records * p * (1 - p)) ** 0.5
    shuffled = registrations.require_fields(spark, sf001).repartition(5)
    assert Counter(bernoulli_sample(shuffled, 0.05, 7, ["file_id", "line_no"]).collect()) == Counter(rows)


def test_sketches_within_bounds(spark, sf001):
    rows = registrations.cleansed_registrations(spark, sf001)
    exact = {r.route: r.n for r in rows.groupBy("route").agg(
        F.count_distinct(F.struct("customer", "birthday")).alias("n")).collect()}
    for r in quality.approx_distinct_customers(spark, sf001).collect():
        assert abs(r.approx_customers - exact[r.route]) <= 0.05 * exact[r.route]
    years = rows.where(F.col("birthday").isNotNull()).select("route", F.year("birthday").alias("y")).collect()
    by_route = {}
    for r in years:
        by_route.setdefault(r.route, []).append(r.y)
    for r in quality.approx_birthdate_quantiles(spark, sf001).collect():
        v = sorted(by_route[r.route])
        n = len(v)
        lo = sum(1 for x in v if x < r.birth_year)
        hi = sum(1 for x in v if x <= r.birth_year)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n


def test_heavy_hitters_complete(spark, sf001):
    names = (registrations.require_fields(spark, sf001)
             .select(F.translate("lastname", "#$%&.?", "").alias("k")).collect())
    counts = Counter(r.k for r in names)
    n = sum(counts.values())
    got = {r.lastname: r.approx_count for r in quality.approx_top_lastnames(spark, sf001).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.008 * n and abs(c - counts[k]) <= 0.001 * n for k, c in got.items())


def test_pair_model_held_out_accuracy(spark, sf001):
    rows = quality.duplicate_pair_model(spark, sf001).collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)
    assert sum(r.predicted == r.same_person for r in rows) >= 0.9 * len(rows)


def _check_delays(spark, data_dir, got_rows):
    files = spark.read.parquet(f"{data_dir}/signup_files.parquet").select("platform_hint", "exported_at",
                                                                          "arrived_at").collect()
    by_hint = {}
    for r in files:
        by_hint.setdefault(r.platform_hint, []).append((r.arrived_at - r.exported_at).total_seconds() / 60)
    assert {r.platform_hint for r in got_rows} == set(by_hint)
    for r in got_rows:
        v = sorted(by_hint[r.platform_hint])
        n = len(v)
        assert r.n_files == n
        assert r.n_late == sum(1 for x in v if x > 24 * 60)
        assert r.max_delay_minutes == pytest.approx(v[-1])
        for q, got in [(0.5, r.median_delay_minutes), (0.95, r.p95_delay_minutes)]:
            assert any(got == pytest.approx(x) for x in v)
            lo = sum(1 for x in v if x < got - 1e-9)
            hi = sum(1 for x in v if x <= got + 1e-9)
            assert lo - 0.001 * n - 1 <= q * n <= hi + 0.001 * n + 1


def test_export_delay_by_channel_against_exact_ranks(spark, sf001, odd):
    for d in (sf001, odd):
        _check_delays(spark, d, files.export_delay_by_channel(spark, d).collect())


def test_export_delay_by_channel_on_hand_made_files(spark, tmp_dir):
    from datetime import datetime, timedelta
    t0 = datetime(2026, 3, 1, 8, 0)
    rows = [(i, "fb_export", t0, t0 + timedelta(minutes=i)) for i in range(1, 301)]
    rows += [(1000, None, t0, t0), (1001, None, t0, t0 + timedelta(days=3)),
             (1002, "kiosk_batch", t0, t0 + timedelta(hours=24)), (1003, "kiosk_batch", t0, t0 + timedelta(hours=25))]
    schema = "file_id bigint, platform_hint string, exported_at timestamp_ntz, arrived_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_dir}/signup_files.parquet")
    got = files.export_delay_by_channel(spark, tmp_dir).collect()
    _check_delays(spark, tmp_dir, got)
    late = {r.platform_hint: r.n_late for r in got}
    assert late == {"fb_export": 0, None: 1, "kiosk_batch": 1}


def _suspect_by_brute_force(spark, data_dir):
    """Each review's verdict from both lines parsed inline, one review at a time."""
    from recordprep.operators.pair_model import parsed_line
    lines = spark.read.parquet(f"{data_dir}/reg_lines.parquet").select("file_id", "line_no", "line")
    reviews = spark.read.parquet(f"{data_dir}/pair_reviews.parquet")
    a = lines.select(F.col("file_id").alias("file_id_a"), F.col("line_no").alias("line_no_a"),
                     F.col("line").alias("line_a"))
    b = lines.select(F.col("file_id").alias("file_id_b"), F.col("line_no").alias("line_no_b"),
                     F.col("line").alias("line_b"))
    rows = (reviews.join(a, ["file_id_a", "line_no_a"]).join(b, ["file_id_b", "line_no_b"])
            .select("review_id", "same_person", *parsed_line(F.col("line_a"), "a_"),
                    *parsed_line(F.col("line_b"), "b_")).collect())
    want = {}
    for r in rows:
        dated = r.a_birthday is not None and r.b_birthday is not None
        if not dated or r.same_person is None:
            continue
        same_day = r.a_birthday == r.b_birthday
        if not r.same_person and same_day and r.a_customer is not None and r.a_customer == r.b_customer:
            want[r.review_id] = "judged different, same name and birthday"
        elif r.same_person and not same_day and r.a_first is not None and r.b_first is not None \
                and r.a_first != r.b_first:
            want[r.review_id] = "judged same, first name and birthday differ"
    return want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_suspect_review_labels_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.review_id: r.reason for r in quality.suspect_review_labels(spark, data_dir).collect()}
    assert got == _suspect_by_brute_force(spark, data_dir)


def test_customer_master_takes_latest_dated_record(spark, sf0001):
    clusters = {(r.file_id, r.line_no): (r.cluster_file_id, r.cluster_line_no)
                for r in quality.identity_clusters(spark, sf0001).collect()}
    recs = cleanse(complete(spark, sf0001, keep=["file_id", "line_no", "arrived_at"]), ["facebook", "pinterest"],
                   keep=["file_id", "line_no", "arrived_at"]).collect()
    people = {}
    for r in recs:
        people.setdefault(clusters[r.file_id, r.line_no], []).append(r)
    expected = set()
    for cluster, own in people.items():
        m = max(own, key=lambda r: (r.birthday is not None, r.arrived_at, r.file_id, r.line_no))
        routes = {r.route for r in own}
        expected.add((*cluster, m.customer, m.birthday, m.nationality, m.sex, len(own), len({r.customer for r in own}),
                      min(r.arrived_at for r in own), "facebook" in routes, "pinterest" in routes))
    got = [tuple(r) for r in quality.customer_master(spark, sf0001).collect()]
    assert len(got) == len(expected) and set(got) == expected
