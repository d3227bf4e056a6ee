"""Random price series (made up here) against plain-Python versions of the same rules."""

import math
import re
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelens.operators import series, summaries
from pricelens.operators import titles as title_ops
from pricelens.schemas import SNAPSHOT
from pricelens.sources.tables import read_table

T0 = datetime(2026, 6, 1)

# A product's observations: (hour offset, price); several products per example.
observations = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 30), st.sampled_from([0, 90, 95, 100, 105, 120, 80])),
    min_size=1, max_size=120,
)

# Denser series, so products reach twelve points inside the 24-hour window.
dense_observations = st.lists(
    st.tuples(st.integers(1, 2), st.integers(0, 40), st.sampled_from([0, 90, 95, 100, 105, 120, 80])),
    min_size=30, max_size=120,
)


def frame(spark, obs):
    rows = []
    for seq, (product, hour, price) in enumerate(obs, start=1):
        dt = T0 + timedelta(hours=hour)
        rows.append((f"{product}_{dt:%Y-%m-%d_%H}_{seq}", dt, "s", "k", None, None, None, None, None, 0, None,
                     "l", price, None, None, product, "1", f"<b>t{product}</b> {price}", seq))
    return spark.createDataFrame(rows, SNAPSHOT)


def by_product(obs):
    out = {}
    for seq, (product, hour, price) in enumerate(obs, start=1):
        out.setdefault(product, []).append((T0 + timedelta(hours=hour), seq, price))
    return {p: sorted(v) for p, v in out.items()}


def expected_summary(obs):
    want = {}
    for p, rows in by_product(obs).items():
        prices = [r[2] for r in rows]
        lo, hi = min(prices), max(prices)
        first, last = rows[0], rows[-1]
        pct = 0.0 if first[2] == 0 else (last[2] - first[2]) / first[2] * 100
        want[p] = (first[2], last[2], lo, hi, sum(prices) // len(prices),
                   max(r[0] for r in rows if r[2] == lo), max(r[0] for r in rows if r[2] == hi), pct)
    return want


def expected_stats(obs, hours=24, points=12):
    defined = []
    for p, rows in by_product(obs).items():
        for prev, cur in zip(rows, rows[1:]):
            if not (prev[2] == 0 and cur[2] == 0):
                defined.append((p, cur))
    if not defined:
        return {}
    latest = max(cur[0] for _, cur in defined)
    window = {}
    for p, cur in defined:
        if cur[0] > latest - timedelta(hours=hours):
            window.setdefault(p, []).append(cur)
    want = {}
    for p, rows in window.items():
        rows.sort()
        if len(rows) < points:
            continue
        prices = [r[2] for r in rows]
        first, last = prices[0], prices[-1]
        want[p] = (len(rows), first, last, min(prices), max(prices), sum(prices) / len(prices),
                   sum(prices[-points:]) / points, None if first == 0 else (last - first) / first * 100)
    return want


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(obs=observations)
def test_product_summary_matches_python(spark, obs):
    got = {
        r.product_id: (r.first_price, r.last_price, r.min_price, r.max_price, r.avg_price,
                       r.min_price_dt - timedelta(hours=9), r.max_price_dt - timedelta(hours=9), r.price_diff_pct)
        for r in summaries.product_price_summary(frame(spark, obs)).collect()
    }
    want = expected_summary(obs)
    assert got.keys() == want.keys()
    for p in want:
        assert got[p][:7] == want[p][:7]
        assert got[p][7] == pytest.approx(round(want[p][7], 2), abs=0.0051)


@SETTINGS
@given(obs=dense_observations)
def test_recent_stats_match_python(spark, obs):
    got = {
        r.product_id: (r.points, r.first_price, r.last_price, r.min_price, r.max_price, r.avg_price, r.ma12,
                       r.price_diff_pct)
        for r in series.recent_price_stats(frame(spark, obs)).collect()
    }
    want = expected_stats(obs)
    assert got.keys() == want.keys()
    for p, w in want.items():
        g = got[p]
        assert g[:5] == w[:5]
        assert g[5] == pytest.approx(w[5]) and g[6] == pytest.approx(w[6])
        assert (g[7] is None and w[7] is None) or g[7] == pytest.approx(w[7])


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    history = read_table(spark, sf0001, "price_history")
    one = summaries.product_price_summary(history.coalesce(1))
    many = summaries.product_price_summary(history.repartition(7, "seq").sortWithinPartitions("title"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


# Made-up titles from a small vocabulary, so many pairs land near the threshold.
WORDS = ["냉풍기", "선풍기", "mini", "fan", "usb", "2026", "블랙", "화이트", "대용량", "x"]
titles = st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=6).map(" ".join), min_size=2, max_size=25)


def brute_force_pairs(docs, threshold=0.8):
    terms = {k: re.findall(r"\w{2,}", t.lower()) for k, t in docs}
    n = len(docs)
    df = {}
    for words in terms.values():
        for w in set(words):
            df[w] = df.get(w, 0) + 1
    vec = {}
    for k, words in terms.items():
        raw = {w: words.count(w) * (math.log((1 + n) / (1 + df[w])) + 1) for w in set(words)}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        vec[k] = {w: v / norm for w, v in raw.items()} if norm else {}
    out = {}
    keys = sorted(vec)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            cos = sum(vec[a][w] * vec[b].get(w, 0.0) for w in vec[a])
            if vec[a] and vec[b] and round(cos, 9) >= threshold:
                out[(a, b)] = cos
    return out


@SETTINGS
@given(docs=titles)
def test_similar_pairs_match_all_pairs(spark, docs):
    rows = list(enumerate(docs, start=1))
    frame_ = spark.createDataFrame(rows, "product_id bigint, title string")
    got = {(r.product_a, r.product_b): r.cosine for r in title_ops.similar_pairs(frame_).collect()}
    want = brute_force_pairs(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-8)


@SETTINGS
@given(docs=titles)
def test_clusters_match_union_find(spark, docs):
    rows = list(enumerate(docs, start=1))
    parent = {k: k for k, _ in rows}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in brute_force_pairs(rows):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for k, _ in rows:
        members.setdefault(find(k), []).append(k)
    want = {k: (min(m), len(m)) for m in members.values() for k in m}
    frame_ = spark.createDataFrame(rows, "product_id bigint, title string")
    got = {r.product_id: (r.cluster_id, r.size) for r in title_ops.title_clusters(frame_).collect()}
    assert got == want
