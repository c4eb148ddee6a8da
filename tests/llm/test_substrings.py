import random

from storeledger.llm import substrings


def plain(texts, length):
    """Removed positions by looking at every string of every text in order."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        gone = set()
        for at in range(len(text) - length + 1):
            string = text[at:at + length]
            if string in seen:
                gone.update(range(at, at + length))
            seen.add(string)
        spans = sum(p - 1 not in gone for p in gone)
        out[i] = len(text), len(gone), spans, bytes(c for p, c in enumerate(text) if p not in gone)
    return out


def test_removed_bytes_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdeé \n", k=n))
    shared = [text(n) for n in (40, 99, 100, 101, 150, 400)]
    texts = {}
    for i in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.5 else text(rng.randint(0, 200)) for _ in range(rng.randint(0, 6))]
        whole = "".join(parts)
        if whole and rng.random() < 0.3:
            at = rng.randrange(len(whole))
            whole = whole[:at] + "#" + whole[at + 1:]
        texts[i - 20] = whole
    texts |= {200: "the " * 400, 201: "a" * 3000, 202: "xy" * 99, 203: texts[5], 204: None, 205: "", 206: "the " * 100}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int").repartition(7)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 5000)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeats(docs).collect()}
    assert got == plain({i: (t or "").encode() for i, t in texts.items()}, 100)


def test_a_phrase_in_every_text_spreads_over_the_buckets(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    phrases = text(90), text(170)
    texts = {i: text(120) + phrases[i % 2] + text(120) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(9)
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 5000)
    largest, settle = spark.sparkContext.accumulator(0), substrings._settle_positions

    def watched(length):
        inner = settle(length)

        def run(rows):
            if sum(len(n) for n in rows["name"].to_pylist()) // 8 > 2500:
                largest.add(1)
            return inner(rows)

        return run

    monkeypatch.setattr(substrings, "_settle_positions", watched)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.remove_repeats(docs).collect()}
    assert got == plain({i: t.encode() for i, t in texts.items()}, 100)
    assert largest.value == 0


def test_runs_do_not_depend_on_how_long_texts_are_split(monkeypatch):
    rng = random.Random(1)
    text = bytes(rng.choices(range(97, 120), k=5000))
    spread = lambda: {(int(k), int(s) + i) for run in substrings._runs([text], 100) for k, s, n in zip(run["key"], run["start"], run["size"]) for i in range(n)}
    whole = spread()
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 600)
    assert spread() == whole and len(whole) == 4901


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a" * 200), (1, "b"), (None, "c" * 300)], "doc_id long, text string")
    assert [(r.doc_id, r.n_bytes) for r in substrings.remove_repeats(docs).collect()] == [(1, 1)]
    assert substrings.remove_repeats(docs.limit(0)).count() == 0
