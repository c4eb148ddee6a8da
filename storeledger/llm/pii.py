"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Regular expressions propose spans of each kind. Validators drop those that
can't be what they look like: cards must pass the Luhn check, bank accounts
the mod-97 check, addresses and phone numbers their ranges. Words near a span
then move its score up or down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.tables import read

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,4})?)\b")
#: Characters of an account number by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}.items() for country in countries.split()}

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")
#: Score of a confirmed span without context.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
#: Words that make a kind likelier or less likely nearby.
SUPPORTING = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "cvv"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
OPPOSING = {"ip": ("version", "release", "build"), "card": ("order", "tracking", "serial", "isbn"), "phone": ("score", "ratio")}
REACH = 40


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``, which keeps long runs of letters linear."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if name else None
        free = domain.end() if domain else at + 1
        if domain:
            yield at - name, free
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts. In groups, the words after an account look like more of
    it, so it ends where its country's length is reached between two groups."""
    at = 0
    while m := IBAN.search(text, at):
        at, size = m.end(), 0
        for group in re.finditer("[^ ]+", m[0]):
            size += len(group[0])
            if size == IBAN_LENGTHS.get(m[0][:2]):
                at = m.start() + group.end()
                break
        if mod97(text[m.start():at].replace(" ", "")):
            yield m.start(), at


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


CONFIRMED = {
    "ip": (IP, _is_ip),
    "card": (CARD, _is_card),
    "phone": (PHONE, lambda t: 8 <= len(_digits(t)) <= 15),
}


def score(text: str, kind: str, start: int, end: int) -> float:
    near = (text[max(0, start - REACH):start] + " " + text[end:end + REACH]).lower()
    words = set(re.findall(r"[a-z]+", near))
    change = 0.2 * any(w in words for w in SUPPORTING[kind]) - 0.3 * any(w in words for w in OPPOSING.get(kind, ()))
    return round(min(1.0, PRIOR[kind] + change), 2)


def spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, in characters) and score, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    for kind, (pattern, confirm) in CONFIRMED.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if confirm(m[0])]
    found += [("iban", *span) for span in _accounts(text)]
    return [(*span, score(text, *span)) for span in found]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("searched")
        found = pa.array([[dict(zip(("kind", "start", "end", "score"), s)) for s in spans(t.as_py() or "")] for t in text], SPANS)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "pii"])


def personal_data(documents: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``pii``, the personal data found in each text.

    Spans are in order of kind, then of start. Those of one kind never
    overlap; those of two kinds may. A null or empty text has none. ``keep``
    names the columns to return, all by default; a column named ``pii`` in the
    input is replaced."""
    keep = [c for c in (keep or documents.columns) if c != "pii"]
    names = [f"c{i}" for i in range(len(keep))]
    rows = documents.select(*keep, F.col(text_col).alias("searched")).toDF(*names, "searched")
    types = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    found = rows.mapInArrow(_find, f"{types}, pii array<struct<kind:string,start:int,end:int,score:double>>")
    return found.toDF(*keep, "pii")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of ``source_dir``."""
    found = personal_data(read(spark, source_dir, "documents"), keep=["doc_id"])
    of = lambda kind: F.filter("pii", lambda s: s["kind"] == kind)
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("pii")).alias("spans"), F.size(of("iban")).cast("long").alias("n_iban"),
        F.transform("pii", lambda s: s["score"]).alias("scores"))
