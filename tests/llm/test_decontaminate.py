import random
import re

from storeledger.llm.decontaminate import benchmark_matches, is_contaminated, n_hit, without_benchmark


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, benchmark, size):
    doc, hit, items = words(text), set(), set()
    for item, passage in benchmark:
        w = words(passage)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i:i + size]
            for j in range(len(doc) - len(window) + 1):
                if doc[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    items.add(item)
    return len(doc), len(hit), sorted(map(str, items))


def test_matches_equal_a_plain_search(spark):
    rng = random.Random(1)
    vocabulary = ["the", "of", "a", "Über", "x1", "it's", "THE", "cat", "sat"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    benchmark = [(i, text(rng.choice((2, 3, 5, 9)))) for i in range(12)] + [(12, None), (13, "..."), (3, text(4)), (10, text(5))]
    texts = [text(rng.randint(0, 60)) for _ in range(60)] + [None, "", "?", benchmark[0][1], "long " * 30_000 + benchmark[2][1]]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, match string, items int")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    expected = {i: plain(t, benchmark, 4) for i, t in enumerate(texts)}
    for block in (1 << 20, 60):  # all items at once, and in several blocks
        found = benchmark_matches(docs, items, window=4, block_bytes=block)
        assert found.columns == ["doc_id", "text", "items", "match"]
        got = found.select("doc_id", "match.n_words", n_hit().alias("hit"), "match.items").collect()
        assert {r.doc_id: (r.n_words, r.hit, r["items"]) for r in got} == expected


def test_documents_with_a_share_of_benchmark_text_go(spark):
    passage = " ".join(f"b{i}" for i in range(13))
    fill = lambda n: " ".join(f"w{i}" for i in range(n))
    docs = spark.createDataFrame([(1, f"{passage} {fill(247)}"), (2, f"{passage} {fill(248)}"), (3, fill(9)), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert {r.doc_id for r in without_benchmark(docs, items).collect()} == {2, 3, 4}
    none = spark.createDataFrame([], "item_id long, text string")
    assert without_benchmark(docs, none).count() == 4
    assert benchmark_matches(docs.limit(0), items).where(is_contaminated()).count() == 0
