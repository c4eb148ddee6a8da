import itertools
import random
from collections import Counter

from storeledger.operators.joins import left_join_attributes
from storeledger.operators.pairs import basket_pairs


def test_basket_pairs_salts_large_baskets_exactly(spark):
    rng = random.Random(3)
    items = {("big", f"p{i:03d}") for i in range(60)}
    for t in range(40):
        items |= {(f"t{t}", f"p{rng.randrange(80):03d}") for _ in range(rng.randrange(1, 6))}
    df = spark.createDataFrame(sorted(items), "basket string, item string")
    got = Counter(tuple(r) for r in basket_pairs(df, "basket", "item", chunk=7).collect())
    by_basket = {}
    for b, i in items:
        by_basket.setdefault(b, set()).add(i)
    expected = Counter(
        (b, x, y) for b, its in by_basket.items() for x, y in itertools.combinations(sorted(its), 2)
    )
    assert got == expected


def test_large_dimension_keeps_copies_and_costs_nothing_where_unused(spark):
    lines = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("c", 3), (None, 4)], "id string, n int")
    dim = spark.createDataFrame([("a", "x", None), ("b", "y", 1), ("b", None, 2), ("b", "y", 1), (None, "z", 5)],
                                "id string, name string, size int")
    for limit in (0, 1):
        joined = left_join_attributes(lines, dim, "id", ["name", "size"], limit)
        b = [("b", 2, "y", 1), ("b", 2, "y", 1), ("b", 2, None, 2)]
        assert Counter(map(tuple, joined.collect())) == Counter(
            [("a", 1, "x", None), *b, *b, ("c", 3, None, None), (None, 4, None, None)])
        totals = joined.groupBy("n").count()
        assert dict(map(tuple, totals.collect())) == {1: 1, 2: 6, 3: 1, 4: 1}
        plan = totals._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join LeftOuter") == 1 and "collect_list" not in plan
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan.split("ShuffledHashJoin")[0]
