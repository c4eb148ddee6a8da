import random

from pyspark.sql import functions as F

from storeledger.llm import lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, n):
    for _ in range(n):
        at = rng.randrange(len(line) + 1)
        line = line[:at] + rng.choice(["", "x", "é"]) + line[at + rng.randint(0, 1):]
    return line


def test_distance_and_keys():
    rng = random.Random(1)
    for _ in range(4000):
        a = "".join(rng.choices("ab", k=rng.randint(3, 14)))
        b = edited(rng, a, rng.randint(0, 4))
        for k in (1, 2, 3):
            near = distance(a, b) <= k
            assert lines.within(a, b, k) == near, (a, b, k)
            if near and min(len(a), len(b)) > k:
                long, short = (a, b) if len(a) >= len(b) else (b, a)
                assert {x for x, probes in lines.keys(long, k) if probes} & {x for x, probes in lines.keys(short, k) if not probes}


def test_lines_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lines, "GROUP_LINES", 5)
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randint(28, 60))) for _ in range(25)]
    texts = {i: "\n".join(edited(rng, rng.choice(base), rng.choice((0, 0, 1, 2, 3, 5))) for _ in range(rng.randint(0, 5))) for i in range(70)}
    texts |= {80: None, 81: "short\nshort\n\n \n ", 82: base[0] + "\n" + base[0]}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()] + [(None, base[0], 5)], "doc_id long, text string, n_removed int").repartition(5)
    got = {r.doc_id: (r.text, r.n_removed) for r in lines.without_repeated_lines(docs).collect()}
    seen, expected = [], {None: (base[0], 0)}
    for i, t in sorted(texts.items()):
        out = []
        for line in (t or "").split("\n"):
            near = len(line) >= 30 and any(distance(line, s) <= 2 for s in seen if len(s) >= 30 and abs(len(s) - len(line)) <= 2)
            if not line.strip() or not near and line not in seen:
                out.append(line)
            seen.append(line)
        expected[i] = (None if t is None else "\n".join(out), len((t or "").split("\n")) - len(out))
    assert got == expected


def test_short_lines_go_if_they_repeat_exactly(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nPage 1"), (2, "All rights reserved.\n\nPage 2")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()} == {1: "All rights reserved.\n\nPage 1", 2: "\nPage 2"}


def test_odd_tables(spark):
    line = "one line that is long enough to be looked at"
    docs = spark.createDataFrame([(1, line), (1, line), (2, line)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in lines.without_repeated_lines(docs).collect()) == [(1, line), (1, line), (2, "")]
    assert lines.without_repeated_lines(docs.limit(0)).where(F.col("n_removed") > 0).count() == 0
