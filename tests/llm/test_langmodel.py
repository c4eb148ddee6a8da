import math
import random
from collections import Counter, defaultdict

import pytest

from storeledger.llm.langmodel import discounts
from storeledger.llm import langmodel


class PlainKatz:
    """The model by its definition, with dictionaries."""

    def __init__(self, texts, order, least):
        self.order, self.n = order, [Counter() for _ in range(order + 1)]
        for t in texts:
            s = ("</s>", *t.lower().split(), "</s>")
            self.n[1].update((w,) for w in s[1:])
            for k in range(2, order + 1):
                self.n[k].update(s[i:i + k] for i in range(len(s) - k + 1))
        self.d = [None] + [discounts(Counter(c.values())) for c in self.n[1:]]
        self.context = [Counter(self.n[k]) for k in range(order + 1)]
        for k in range(2, order + 1):
            self.n[k] = Counter({g: c for g, c in self.n[k].items() if c >= least})
        self.after = defaultdict(list)
        for k in range(2, order + 1):
            for g in self.n[k]:
                self.after[g[:-1]].append(g)

    def mass(self, g):
        c = self.n[len(g)][g]
        return c * self.d[len(g)][c - 1] if c <= 5 else c

    def whole(self, total, mass):
        return total + (total - mass < 1e-9 * total)

    def p(self, context, word):
        if not context:
            total, seen = sum(self.n[1].values()), sum(map(self.mass, self.n[1]))
            whole = self.whole(total, seen)
            return self.mass((word,)) / whole if (word,) in self.n[1] else 1 - seen / whole
        grams = self.after.get(context)
        if not grams:
            return self.p(context[1:], word)
        seen = sum(map(self.mass, grams))
        whole = self.whole(self.context[len(context)][context], seen)
        if (*context, word) in grams:
            return self.mass((*context, word)) / whole
        return (1 - seen / whole) / (1 - sum(self.p(context[1:], g[-1]) for g in grams)) * self.p(context[1:], word)

    def score(self, text):
        s = ("</s>", *text.lower().split(), "</s>")
        return sum(math.log10(self.p(s[max(0, i - self.order + 1):i], s[i])) for i in range(1, len(s)))


@pytest.mark.parametrize("order,frequent", [(2, 1 / 50), (3, 1 / 200_000)])
def test_scores_match_the_definition(spark, monkeypatch, order, frequent):
    rng = random.Random(order)
    vocabulary = [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(40)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 40))) for _ in range(150)] + ["THE Über\tw1", "new words w1 w2", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    monkeypatch.setattr(langmodel, "FREQUENT", frequent)
    monkeypatch.setattr(langmodel, "BUCKET_BYTES", 3000)
    got = {r.doc_id: r for r in langmodel.corpus_scores(docs, docs.doc_id < 140, order=order).collect()}
    plain = PlainKatz([t or "" for t in texts[:140]], order, 1)
    counts, total = plain.n[1], sum(plain.n[1].values())
    for i, t in enumerate(texts):
        tokens = [*(t or "").lower().split(), "</s>"]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum((w,) in counts for w in tokens), total)
        base = sum(math.log10((counts[(w,)] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert math.isclose(got[i].base_score, base, abs_tol=1e-6)
        assert math.isclose(got[i].score, plain.score(t or ""), abs_tol=1e-3)
    for context in [("w0",), ("w1",), ("</s>",), ("w0", "w1"), ("never",)][: 3 if order == 2 else 5]:
        assert math.isclose(sum(plain.p(context, w) for (w,) in counts) + plain.p(context, "never"), 1)


def test_a_pair_seen_once_is_known(spark):
    texts = ["a b", "c d", "a d", "c d"]
    docs = spark.createDataFrame(list(enumerate([*texts, "a b", "c b"])), "doc_id long, text string")
    got = {r.doc_id: r.score for r in langmodel.corpus_scores(docs, docs.doc_id < 4).collect()}
    plain = PlainKatz(texts, 2, 1)
    assert math.isclose(got[4], plain.score("a b"), abs_tol=1e-5) and got[4] > got[5]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a a"), (1, "b"), (None, "c"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in langmodel.corpus_scores(docs, docs.doc_id < 5).collect()} == {1: 2, 2: 1}
    assert {r.doc_id: r.n_known for r in langmodel.corpus_scores(docs, docs.doc_id > 5).collect()} == {1: 0, 2: 0}
    assert langmodel.corpus_scores(docs.limit(0), docs.doc_id < 5).count() == 0
