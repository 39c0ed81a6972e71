"""Hand-built rows for the edge cases of loading, assembly and matching, and brute-force checks of the kernels."""

import datetime as dt
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosswalk import schemas as S
from crosswalk.functions.text import clean_post_text, clean_profile_text
from crosswalk.operators import components, similarity as sim
from crosswalk.plans import ingest, matching, profiles


def _vectors(spark, rows):
    return spark.createDataFrame(rows, S.PROFILE_VECTORS)


def _profiles(spark, rows):
    return spark.createDataFrame(rows, S.PLATFORM_PROFILES)


def _posts(spark, rows):
    return spark.createDataFrame(rows, S.PLATFORM_POSTS)


# Loading ------------------------------------------------------------------


def test_cleaning_rules(spark):
    # Made-up payload texts with fences, padding and a raw newline.
    rows = [("```json\n{\"a\": \"x\ny\"}\n```  ",), ("  {\"post\": \"a  b\"}\t",), ("```JSON {}```",), (None,)]
    df = spark.createDataFrame(rows, "raw string")
    got = df.select(clean_profile_text(F.col("raw")).alias("p"), clean_post_text(F.col("raw")).alias("q")).collect()
    assert got[0].p == '{"a": "x y"}'
    assert got[0].q == '{"a": "x\ny"}'
    assert got[1].p == '{"post": "a b"}' and got[1].q == '{"post": "a  b"}'
    assert got[2].q == "JSON {}"
    assert got[3].p is None and got[3].q is None


def test_post_parsing_is_strict(spark):
    # Made-up, deliberately malformed post responses.
    raws = {
        1: '{"post": " hello "}',
        2: "{'post': 'single quotes'}",
        3: '{"post": "x"} trailing prose',
        4: '[{"post": "array"}]',
        5: '{"post": 5}',
        6: '{"post": "   "}',
        7: '{"other": "x"}',
        8: '{"post": "cut',
        9: '{"post": "a", "post": "last wins"}',
        10: '{"post": "\\u00e9t\\u00e9", "extra": 1}',
    }
    rows = [(k, 1, "F", "Twitter", v, 1, 1, 1, "2026-01-01T00:00:00", dt.datetime(2026, 1, 2)) for k, v in raws.items()]
    out = {r.payload_id: r for r in ingest.parse_posts(spark.createDataFrame(rows, S.POST_PAYLOADS)).collect()}
    assert out[1].accepted and out[1].post == "hello"
    assert [k for k in raws if not out[k].accepted] == [2, 3, 4, 5, 6, 7, 8]
    assert out[9].post == "last wins" and out[10].post == "été"


def _profile_json(drop=None, bio_null=False):
    obj = {}
    for p in S.PLATFORMS:
        obj[p] = {k: f"{k}-{p}" for k in S.ATTRS}
        if bio_null:
            obj[p]["bio"] = None
    if drop:
        del obj[drop[0]][drop[1]]
    import json

    return json.dumps(obj)


def test_profile_validation_and_choice(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        (1, 10, "Ann Lee", "math", 1, t0, _profile_json(drop=("GitHub", "city"))),  # one key missing: invalid
        (2, 10, "Ann Lee", "math", 2, t0, _profile_json(bio_null=True)),  # null bio still valid
        (3, 10, "Ann Lee", "math", 3, t0, _profile_json()),
        (4, 20, "Ann Lee", "math", 4, t0, _profile_json()),  # beyond the attempt limit
        (5, 30, "Bo  Ray", None, 1, t0, ""),
    ]
    payloads = spark.createDataFrame(rows, S.PROFILE_PAYLOADS)
    people = spark.createDataFrame([(10, "Ann Lee", "math"), (20, "Ann Lee", "math"), (30, "Bo  Ray", None)], S.PEOPLE)
    valid = {r.payload_id: r.valid for r in ingest.validate_profiles(payloads).collect()}
    assert valid == {1: False, 2: True, 3: True, 4: True, 5: False}
    chosen = {r.person_id: r.attempt for r in ingest.first_valid_attempt(payloads).collect()}
    assert chosen == {10: 2}
    rows = {(r.person_id, r.platform): r for r in ingest.profile_rows(people, payloads).collect()}
    assert len(rows) == 15
    assert rows[(10, "Twitter")].bio is None and rows[(10, "Twitter")].alias == "alias-Twitter"
    # Namesakes stay apart: person 20 only has an attempt beyond the limit, so gets the template.
    assert rows[(20, "GitHub")].alias == "Ann Lee on GitHub"
    assert rows[(30, "Twitter")].email == "bo..ray@twitter.com" and rows[(30, "Twitter")].bio is None


def test_activity_time_parsing(spark):
    texts = ["2026-03-01T10:00:00.123456", "2026-03-01 10:00:00", "2026-13-40T00:00:00", "31/12/2026 10:00",
             "yesterday", "", None, "2026-03-01T10:00:00\n", "2026-02-30T00:00:00"]
    rows = [(i, 1, "F", "Twitter", None, 1, 1, 1, t, dt.datetime(2026, 1, 1)) for i, t in enumerate(texts)]
    got = [r.date for r in ingest.parse_activity_time(spark.createDataFrame(rows, S.POST_PAYLOADS)).orderBy("payload_id").collect()]
    assert got[0] == dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert got[1] == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert got[2:] == [None] * 7


# Assembly -----------------------------------------------------------------


def test_profile_without_posts_gets_one_null_struct_and_null_content(spark):
    prof = _profiles(spark, [("Twitter", "a", "bio", "A", "e", "r", "c"), ("Twitter", "b", None, "B", "e", "r", "c")])
    posts = _posts(spark, [("Twitter", "b", "hi", 1, 2, 3, None), ("Twitter", "zz", "orphan", 1, 1, 1, None)])
    out = {r.alias: r for r in profiles.unified_profiles(prof, posts).collect()}
    assert [tuple(a) for a in out["a"].activities] == [(None, None, None, None, None)]
    assert out["a"].content is None  # no post text
    assert out["b"].content is None  # NULL bio
    skip = {r.alias: r.content for r in profiles.unified_profiles(prof, posts, skip_nulls=True).collect()}
    assert skip == {"a": "Twitter a bio e r c", "b": "Twitter b e r c hi"}


def test_repeated_profile_rows_double_their_posts(spark):
    row = ("GitHub", "x", "b", "X", "e", "r", "c")
    prof = _profiles(spark, [row, row])
    posts = _posts(spark, [("GitHub", "x", "p2", 1, 1, 1, None), ("GitHub", "x", "p1", 1, 1, 1, None)])
    (r,) = profiles.join_post_text(profiles.nest_activities(prof, posts)).collect()
    assert r.post_text == "p1 p1 p2 p2"


# Matching -----------------------------------------------------------------


def test_fingerprint_collision_and_null_as_empty(spark):
    rows = [(1, "Twitter", "ab", "c", None, None, None, [1.0, 0.0]), (2, "GitHub", "a", "bc", "", None, None, [0.0, 1.0])]
    ids = {r.record_id: r.master_id for r in matching.record_fingerprint(_vectors(spark, rows)).collect()}
    assert ids[1] == ids[2] == hashlib.md5(b"abc").hexdigest()
    (c,) = matching.fingerprint_collisions(_vectors(spark, rows)).collect()
    assert (c.records, c.platforms, c.tuples, c.vectors) == (2, 2, 2, 2)


def test_invalid_vectors_are_left_out(spark):
    rows = [
        (1, "Twitter", "a", None, None, None, None, [1.0, 0.0]),
        (2, "GitHub", "b", None, None, None, None, None),
        (3, "GitHub", "c", None, None, None, None, []),
        (4, "GitHub", "d", None, None, None, None, [0.0, -0.0]),
        (5, "GitHub", "e", None, None, None, None, [float("nan"), 1.0]),
        (6, "GitHub", "f", None, None, None, None, [0.0, 2.0]),
    ]
    v = _vectors(spark, rows)
    reasons = {r.record_id: r.reason for r in matching.invalid_vectors(v).collect()}
    assert reasons == {2: "null", 3: "empty", 4: "zero", 5: "non_finite"}
    winners = matching.best_per_anchor_platform(v).collect()
    assert {r.record_id for r in winners} == {1, 6}


def test_unequal_vector_lengths_raise(spark):
    rows = [(1, "Twitter", "a", None, None, None, None, [1.0, 0.0]), (2, "GitHub", "b", None, None, None, None, [1.0, 0.0, 1.0])]
    with pytest.raises(Exception, match="differ in length"):
        matching.master_records(_vectors(spark, rows)).collect()


def test_master_record_without_probe(spark):
    rows = [(1, "Twitter", "nomatch", None, None, None, None, [1.0, 0.0])]
    (r,) = matching.master_record(_vectors(spark, rows), "%tidewatch%").collect()
    assert r.master_alias is None and r.platform_records is None
    assert (r.platform_count, r.best_match_distance, r.avg_match_distance, r.confidence_score) == (0, None, None, "Low")


def test_top_k_cut_comes_before_picking_platforms(spark):
    # The probe and four near Twitter records fill the 5 places, so GitHub is crowded out.
    rows = [(1, "Twitter", "probe_x", None, None, None, None, [1.0, 0.0])]
    rows += [(10 + i, "Twitter", f"t{i}", None, None, None, None, [1.0, 0.01 * (i + 1)]) for i in range(4)]
    rows += [(99, "GitHub", "g", None, None, None, None, [1.0, 0.5])]
    (r,) = matching.master_record(_vectors(spark, rows), "%probe%").collect()
    assert r.platform_count == 1 and [p.platform for p in r.platform_records] == ["Twitter"]
    per_platform = {x.platform for x in matching.best_per_platform(_vectors(spark, rows), "%probe%").collect()}
    assert per_platform == {"Twitter", "GitHub"}


def _random_records(n, dim, seed):
    rng = np.random.default_rng(seed)
    plats = list(S.PLATFORMS)
    return [
        (i, plats[i % 5], f"al{rng.integers(0, 3)}", f"b{i % 7}", None, None, None, [float(x) for x in rng.normal(size=dim)])
        for i in range(n)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_tiled_kernel_matches_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(sim, "SIDE_BYTES", 7 * (8 * 6 + sim.ROW_BYTES))  # seven rows to a side
    if seed == 2:
        monkeypatch.setattr(sim, "PARTITION_BYTES", 1_000)  # several waves
    rows = _random_records(60, 6, seed)
    got = {(r.master_id, r.platform): (r.record_id, r.distance) for r in matching.best_per_anchor_platform(_vectors(spark, rows)).collect()}
    mids = {r.record_id: r.master_id for r in matching.record_fingerprint(_vectors(spark, rows)).collect()}
    x = np.array([r[7] for r in rows])
    xn = x / np.linalg.norm(x, axis=1, keepdims=True)
    d = np.maximum(1.0 - xn @ xn.T, 0.0)
    want = {}
    for i, r in enumerate(rows):
        for j, s in enumerate(rows):
            key = (mids[r[0]], s[1])
            cand = (round(d[i, j], 9), s[2], s[0])
            if key not in want or cand < want[key][0]:
                want[key] = (cand, d[i, j])
    assert set(got) == set(want)
    for k, (cand, dist) in want.items():
        assert got[k][0] == cand[2] and abs(got[k][1] - dist) < 1e-12


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 80))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(60)] + [(i, i + 1) for i in range(40, 70)]
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = components.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    ).collect()
    assert {r.id: r.component for r in got} == want


@pytest.mark.parametrize("records", [10**7, 10**8])
def test_partitions_follow_the_cluster_and_not_the_tiles(records):
    plan = sim.plan_tiles(records, records, parallelism=4000, dim=32)
    assert plan.partitions <= 4 * 4000
    assert records / plan.a_blocks * (8 * 32 + sim.ROW_BYTES) <= sim.SIDE_BYTES
    pairs = sim.plan_tiles(records, records, parallelism=4000, dim=32, every_pair=True)
    assert (records / pairs.a_blocks) * (records / pairs.b_blocks) <= sim.MOST_PAIRS


@pytest.mark.parametrize("size", [1e200, 1e-200])
def test_vector_length_never_changes_a_distance(spark, size):
    rows = _random_records(30, 4, 9)
    longer = [(*r[:7], [x * size for x in r[7]]) for r in rows]
    for query in (matching.all_pairs_distance, lambda v: matching.vector_search(v, "%al%").select("record_id", "platform", "distance")):
        one, other = (sorted(map(tuple, query(_vectors(spark, x)).collect())) for x in (rows, longer))
        assert len(one) == len(other) > 0
        assert all(a[:-1] == b[:-1] and abs(a[-1] - b[-1]) < 1e-12 for a, b in zip(one, other))
