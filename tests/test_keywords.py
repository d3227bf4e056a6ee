"""What keywords are worth.  The small polls are made up for the tests."""

import random
from collections import defaultdict

import pytest

from pricelens.plans import keywords
from pricelens.schemas import HISTORY
from pricelens.sources.tables import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("common", [1, 3, keywords.COMMON])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, common):
    d = f"{data_root}/{folder}"
    assert_same(keywords.keyword_value(read_table(spark, d, "price_history"), common), keywords.KEYWORD_POLL_VALUE_SQL, d)


@pytest.mark.parametrize("common", [1, 2, 5, 100])
def test_nearest_keywords_whatever_counts_as_common(spark, common):
    rng = random.Random(common)
    finds = {f"k{i:02}": {p for p in range(30) if rng.random() < (0.9 if p < 2 else 0.5 if p < 5 else 0.07)} for i in range(20)}
    finds |= {"alone": {100}, "K00": {0}}
    rows = [{"keyword": k, "product_id": p, "lprice": 10, "seq": p} for k, products in finds.items() for p in products] * 2
    found = {r.keyword: (r.products, r.only_here, r.nearest_keyword, r.shared)
             for r in keywords.keyword_value(spark.createDataFrame(rows, HISTORY), common).collect()}
    finders = defaultdict(set)
    for k, products in finds.items():
        for p in products:
            finders[p].add(k)
    for k, products in finds.items():
        if products:
            shared, nearest = min((-len(products & theirs), other) for other, theirs in finds.items() if other != k)
            alone = sum(len(finders[p]) == 1 for p in products)
            assert found.pop(k) == (len(products), alone, nearest if shared else None, -shared)
    assert not found
