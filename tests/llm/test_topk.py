import math

import numpy as np

from storeledger.llm import topk


def test_best_scores_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 0.3, (6, 20))
    vectors = {i: (centers[i % 6] + rng.normal(0, 0.05, 20)).tolist() for i in range(300)}
    vectors |= {i: vectors[i - 300] for i in range(300, 330)}  # ties
    vectors |= {400: [0.1, None], 401: [math.nan], 402: [math.inf], 403: None, 404: [], 405: [2.0], 406: [0.5] * 33}
    rows = [*vectors.items(), (None, [1.0]), (5, vectors[5])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(5)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 30)
    got = topk.top_k(table, table.where("vec_id % 7 = 0"), k=4).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 7 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)}
    assert {tuple(r) for r in got} == expected


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_k(table, table).count() == 0
