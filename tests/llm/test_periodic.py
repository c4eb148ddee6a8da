import random

from storeledger.llm.periodic import collapse, find_runs, periodic_runs


def plain_runs(words):
    """Runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def with_runs(rng, size, letters):
    words = [rng.choice(letters) for _ in range(size)]
    for _ in range(rng.randint(0, 4)):
        start, period = rng.randrange(size), rng.randint(1, max(1, size // 4))
        unit = [rng.choice(letters) for _ in range(period)]
        if rng.random() < 0.4:  # a unit that nearly repeats itself
            unit = (unit[:max(1, period // 2)] * 3)[:period]
        for i in range(rng.randint(2 * period, 6 * period)):
            if start + i < size:
                words[start + i] = unit[i % period]
    return words


def test_runs_match_a_trial_of_all_periods():
    rng = random.Random(11)
    lists = [with_runs(rng, rng.choice([1, 23, 24, 60, 200, 700]), letters) for letters in ([b"a", b"b"], [b"%d" % i for i in range(50)]) for _ in range(500)]
    lists += [[], [b"a"] * 24, [b"a"] * 23, [b"a"] * 3000]
    rng.shuffle(lists)
    for at in range(0, len(lists), 97):
        part = lists[at:at + 97]
        assert find_runs(part) == [plain_runs(words) for words in part]


def test_a_word_of_any_run_after_its_first_period_goes():
    words = [b"x"] + [b"a", b"b", b"c"] * 9 + [b"y"]
    assert find_runs([words]) == [[(1, 27, 3)]]
    assert collapse(words, [(1, 27, 3)]) == b"x a b c y"
    assert collapse([b"%d" % i for i in range(9)], [(0, 5, 2), (1, 6, 4)]) == b"0 1 7 8"


def test_odd_rows(spark):
    long = " ".join(f"w{i % 5000}" for i in range(200_000))
    texts = [None, "", " \t\n", "so it goes " * 10, "so it goes " * 10, "x" * 300_000, long]
    rows = [(i if i != 4 else None, t, "clash") for i, t in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    runs = {r.doc_id: [tuple(x) for x in r.runs] for r in got}
    assert runs == {0: [], 1: [], 2: [], 3: [(0, 30, 3)], None: [(0, 30, 3)], 5: [], 6: [(0, 200_000, 5000)]}
    assert {r.doc_id: r.collapsed for r in got}[3] == "so it goes" and {r.doc_id: r.collapsed for r in got}[0] == ""
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
