"""All names, numbers and accounts here are made up for the tests."""
import random
import re

from storeledger.llm.pii import BASE_KINDS, luhn, mod97, personal_data, spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")), "phone": lambda: 8 <= len(digits) <= 15,
                    "card": lambda: 16 <= len(digits) <= 19 and luhn(digits)}[kind]():
                found.append((kind, *m.span()))
    return found


def test_base_spans_match_the_plain_patterns():
    rng = random.Random(2)
    for pieces in (list("ab1.@-+_ é"), ["1", "25", "300", ".", ".", " ", "-", "+", "(", ")", "4587121519400672", "é"]):
        for _ in range(4000):
            text = "".join(rng.choices(pieces, k=rng.randint(0, 30)))
            assert [s[:3] for s in spans(text) if s[0] in BASE_KINDS] == plain(text), text


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert spans("pay GB82 WEST 1234 5698 7654 32 now")[0][:3] == ("iban", 4, 31)


def test_an_account_ends_before_the_next_word():
    spanish, belgian = "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"
    for account in (spanish, belgian):
        for after in ("", " BIC", " EUR", " BANK 12", " now"):
            assert [s[:3] for s in spans(account + after) if s[0] == "iban"] == [("iban", 0, len(account))], after
    both = [s[1:3] for s in spans(f"{belgian} {spanish}") if s[0] == "iban"]
    assert both == [(0, len(belgian)), (len(belgian) + 1, len(belgian) + 1 + len(spanish))]


def test_context_moves_the_score():
    near, far = spans("server ip 10.0.0.1")[0], spans("version 10.0.0.1")[0]
    assert near[3] > 0.6 > far[3]


def test_odd_rows_and_long_texts(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (1, "", "x"), (None, "é a@b.cd", "x"), (2, "a" * 500_000 + "1" * 500_000, None)], "doc_id long, text string, pii string")
    got = {(r.doc_id, r.text and r.text[:1]): [tuple(s)[:3] for s in r.pii] for r in personal_data(docs).collect()}
    assert got == {(1, None): [], (1, ""): [], (None, "é"): [("email", 2, 8)], (2, "a"): []}
    assert personal_data(docs.limit(0)).count() == 0
