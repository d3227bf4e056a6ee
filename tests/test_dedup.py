import random

import pytest
from pyspark.sql import functions as F

from pricelens.operators import titles
from pricelens.plans import dedup
from tests.oracle import assert_same

CASES = [
    (dedup.title_tfidf_weights, dedup.TITLE_TFIDF_WEIGHTS_SQL),
    (dedup.similar_title_pairs, dedup.SIMILAR_TITLE_PAIRS_SQL),
    (dedup.title_clusters, dedup.TITLE_CLUSTERS_SQL),
    (dedup.cheapest_per_title_cluster, dedup.CHEAPEST_PER_TITLE_CLUSTER_SQL),
    (dedup.price_mart_title_dedup, dedup.PRICE_MART_TITLE_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(8)
    chain = [(i, i + 1) for i in range(1000, 1400)]
    shuffled = rng.sample(range(2000, 2300), 300)
    edges = chain + list(zip(shuffled, shuffled[1:])) + [(5000, i) for i in range(5001, 5300)] + [(7, 7)]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    label = {n: n for n in [*range(300), *(n for e in edges for n in e)]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    nodes = spark.createDataFrame([(n,) for n in label], "node bigint")
    found = titles.connected_components(nodes, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(label.items())
    assert titles.connected_components(nodes.limit(0), spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_transitive_clusters(spark):
    # Five made-up titles: 1~2 and 2~3 are similar, 1 and 3 are not, so the
    # cluster {1, 2, 3} exists only through 2; 4 stands alone; 5 has no terms.
    docs = spark.createDataFrame(
        [(1, "alpha beta gamma delta"), (2, "alpha beta gamma delta epsilon"), (3, "beta gamma delta epsilon"),
         (4, "zeta heater"), (5, "x")],
        "product_id bigint, title string")
    pairs = {(r.product_a, r.product_b): r.cosine for r in titles.similar_pairs(docs).collect()}
    assert set(pairs) == {(1, 2), (2, 3)}
    assert pairs[(1, 2)] == pytest.approx(0.8684, abs=1e-4)
    assert pairs[(2, 3)] == pytest.approx(0.8684, abs=1e-4)
    got = {r.product_id: (r.cluster_id, r.size) for r in titles.title_clusters(docs).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_titles_that_share_common_words_are_no_candidates(spark):
    # Made-up titles: thirty common words and one of their own, which keeps their cosine at 0.73.
    common = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(i, f"{common} own{i}") for i in range(20)] + [(20, f"{common} own1 own1")],
                                 "product_id bigint, title string")
    weights = titles.title_tfidf(docs).withColumnRenamed("product_id", "sig")
    pairs = {(r.sig_a, r.sig_b) for r in titles.candidate_pairs(weights, 0.8).collect()}
    assert pairs == {(1, 20)}
    assert {(r.product_a, r.product_b) for r in titles.similar_pairs(docs).collect()} == {(1, 20)}


def test_identical_titles_pair_with_cosine_one(spark):
    # Made-up listings: three copies of one title and one unrelated title.
    docs = spark.createDataFrame(
        [(10, "<b>Fan</b> mini desk"), (11, "fan MINI desk"), (12, "Fan mini desk"), (13, "heater oil")],
        "product_id bigint, title string")
    pairs = titles.similar_pairs(docs).orderBy("product_a", "product_b").collect()
    assert [(r.product_a, r.product_b, r.cosine) for r in pairs] == [(10, 11, 1.0), (10, 12, 1.0), (11, 12, 1.0)]
    cheapest = titles.cheapest_per_cluster(
        docs.withColumn("last_price", F.lit(5)), titles.title_clusters(docs)).collect()
    assert sorted(r.product_id for r in cheapest) == [10, 13]
