"""Katz back-off language model over a corpus, and its scores of every text.

An n-gram is named by a 64-bit hash of its first and its last words, so every
order is built from the one below. Counts are discounted by Good-Turing, and
what this frees is spread over the words not seen after a context, in
proportion to the next lower order. Back-off weights are exact: the
probabilities after any context add up to one.

The probability of a token is its n-gram's if that was seen, else the
context's back-off weight times the probability one order lower. In logarithms
each step of this recursion adds one term per n-gram, so the model is a table
of terms, and a text's score is the sum over all its n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.joins import join_frequent
from storeledger.llm.labelled import held_out
from storeledger.llm.packed import chunks, deal, gathered
from storeledger.llm.tables import Workspace, one_row_per_id, read, text_bytes
from storeledger.llm.words import pair, words

END = np.uint64(0x454E44)
#: Counts up to this are discounted.
CUTOFF = 5
BUCKET_BYTES = 5_000_000
#: Learning and scoring take the n-grams in this many turns, so that only a part of what is shuffled is on disk at a time.
TURNS = 3
#: An n-gram is frequent if it makes up more than this share of all; so there are at most 200,000 of each order.
FREQUENT = 1 / 200_000


def grams(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First and last part of all n-grams of each order, and their text's
    number. Single tokens have no first part. A text is its words and one end;
    the end also stands before the first word."""
    found, counts = words(texts)
    owner = np.repeat(np.arange(len(texts)), counts + 2)
    names = np.full(len(owner), END)
    names[np.arange(len(found)) + 2 * np.repeat(np.arange(len(texts)), counts) + 1] = found
    token = np.append(False, owner[1:] == owner[:-1])
    yield np.zeros(token.sum(), np.uint64), names[token], owner[token]
    for _ in range(2, order + 1):
        inside = owner[1:] == owner[:-1]
        first, last, owner = names[:-1][inside], names[1:][inside], owner[1:][inside]
        yield first, last, owner
        names = pair(first, last)


def _name(first: np.ndarray, last: np.ndarray, level: int) -> np.ndarray:
    return last if level == 1 else pair(first, last)


def _count_part(batches: Iterator[pa.RecordBatch], order: int, buckets: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams whose context has its turn; single tokens are in the first."""
    for (texts,) in chunks(batches, "text"):
        for level, (first, last, _) in enumerate(grams(texts, order), 1):
            now = first % np.uint64(TURNS) == turn
            if not now.any():
                continue
            first, last = first[now], last[now]
            name, at, n = np.unique(_name(first, last, level), return_index=True, return_counts=True)
            bucket = (name % np.uint64(buckets)).astype(np.int64) + level * buckets
            yield deal(bucket, first=first[at], last=last[at], n=n.astype(np.uint32))


COUNTS = pa.schema([("level", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("n", pa.int64()), ("grams", pa.int64())])


def _count_whole(rows: pa.Table, buckets: int, least: int) -> pa.Table:
    """Counts of a bucket's n-grams. Of those rarer than ``least`` only their
    number is kept, in a row without its parts."""
    level = rows["bucket"][0].as_py() // buckets
    first, last, n = gathered(rows, "first", np.uint64), gathered(rows, "last", np.uint64), gathered(rows, "n", np.uint32)
    name = _name(first, last, level)
    order = np.argsort(name)
    starts = np.flatnonzero(np.append(True, np.diff(name[order]) != 0))
    total, at = np.add.reduceat(n[order].astype(np.int64), starts), order[starts]
    kept = total >= (least if level > 1 else 1)
    rare, number = np.unique(total[~kept], return_counts=True)
    none = pa.nulls(len(rare), pa.int64())
    columns = [pa.concat_arrays([pa.array(x[at][kept].view(np.int64)), none]) for x in (first, last)]
    return pa.table([
        pa.array(np.full(kept.sum() + len(rare), level, np.int32)), *columns,
        pa.array(np.append(total[kept], rare)), pa.array(np.append(np.ones(kept.sum(), np.int64), number))], schema=COUNTS)


def _with_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of two words or more by name instead of by their parts."""
    for batch in batches:
        first, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "last"))
        rest = [c for c in batch.schema.names if c not in ("first", "last")]
        yield pa.RecordBatch.from_arrays([pa.array(pair(first, last).view(np.int64)), *map(batch.column, rest)], names=["name", *rest])


def _counting(buckets: int, least: int) -> Callable[[pa.Table], pa.Table]:
    return lambda rows: _count_whole(rows, buckets, least)


def discounts(numbers: dict[int, int]) -> list[float]:
    """Good-Turing discounts of counts 1 to ``CUTOFF``, from the number of
    n-grams with each count. Where these are too few to give a discount
    between 0 and 1, half a count is taken off instead."""
    seen = lambda r: numbers.get(r, 0)
    beyond = (CUTOFF + 1) * seen(CUTOFF + 1) / seen(1) if seen(1) else 1.0
    found = []
    for r in range(1, CUTOFF + 1):
        d = ((r + 1) * seen(r + 1) / (r * seen(r)) - beyond) / (1 - beyond) if seen(r) and beyond < 1 else 0
        found.append(d if 0 < d < 1 else (r - 0.5) / r)
    return found


def _discounted(numbers: dict[int, int]) -> Column:
    table = F.array(*map(F.lit, discounts(numbers)))
    return F.when(F.col("n") <= CUTOFF, F.col("n") * F.get(table, F.col("n").cast("int") - 1)).otherwise(F.col("n").cast("double"))


class KatzModel:
    """Tables of an n-gram model, kept in the session's work folder.

    ``terms(level, name, n, term)`` has what each n-gram adds to the natural
    logarithm of a text's probability, and its count."""

    def __init__(self, texts: DataFrame, order: int = 2, least: int = 1):
        """Learns from the column ``text`` of ``texts``. N-grams of two words
        or more count as unseen below ``least``; by default all are kept."""
        self.space, self.order = Workspace(texts.sparkSession, "katz"), order
        self.buckets = text_bytes(texts) // BUCKET_BYTES + 1
        counts = []
        for turn in range(TURNS):
            parts = texts.select("text").mapInArrow(
                partial(_count_part, order=order, buckets=self.buckets, turn=turn), "bucket long, first binary, last binary, n binary")
            whole = parts.groupBy("bucket").applyInArrow(
                _counting(self.buckets, least), "level int, first long, last long, n long, grams long")
            counts.append(self.space.store(whole, f"counts-{turn}", partition_by="level"))
        numbers: dict[int, dict[int, int]] = {k: {} for k in range(1, order + 1)}
        for r in _union(counts).where(F.col("n") <= CUTOFF + 1).groupBy("level", "n").agg(F.sum("grams").alias("grams")).collect():
            numbers[r.level][r.n] = r.grams
        total = counts[0].where("level = 1").agg(F.sum("n"), F.count("*")).head()
        self.tokens, self.vocabulary = total[0] or 0, total[1]
        self.frequent = max(1, math.floor(self.tokens * FREQUENT))
        self.terms = self._terms(counts, numbers)

    def _terms(self, counts: list[DataFrame], numbers: dict[int, dict[int, int]]) -> DataFrame:
        single = counts[0].where("level = 1").withColumn("mass", _discounted(numbers[1]))
        seen = single.agg(F.sum("mass")).head()[0] or 0.0
        whole = self.tokens + (1 if self.tokens - seen < 1e-9 * self.tokens or not self.tokens else 0)
        self.unknown = math.log(1 - seen / whole)
        p = F.col("mass") / whole
        lower = self.space.store(single.select(F.col("last").alias("name"), "n", p.alias("p"), F.log(p).cast("float").alias("term")), "grams-1-0")
        tables = []
        for level in range(2, self.order + 1):
            found = [self._level(table, lower, level, turn, _discounted(numbers[level])) for turn, table in enumerate(counts)]
            backoff = _union([context for _, context in found])
            tables.append(self.space.store(self._with_backoff(lower, backoff, level - 1), f"terms-{level - 1}"))
            for turn in range(TURNS):
                self.space.drop(f"contexts-{level}-{turn}")
                self.space.drop(f"grams-{level - 1}-{turn}")
            lower = _union([grams for grams, _ in found])
        if self.order == 1:
            self.space.drop("counts-0")
        return _union([*tables, lower.select(F.lit(self.order).alias("level"), "name", "n", "term")])

    def _level(self, counts: DataFrame, lower: DataFrame, level: int, turn: int, mass: Column) -> tuple[DataFrame, DataFrame]:
        """N-grams of one order and turn with their terms, and the back-off
        weights of their contexts. All n-grams of a context have the same turn."""
        known = counts.where((F.col("level") == level) & F.col("last").isNotNull()).select("first", "last", "n")
        below = lower.select(F.col("name").alias("last"), F.col("p").alias("below"), F.col("n").alias("total"))
        rows = self.space.store(join_frequent(known, below, ["last"], F.col("total") > self.frequent).select("first", "last", "n", "below"), f"known-{level}-{turn}")
        if level == self.order:
            self.space.drop(f"counts-{turn}")
        rows = rows.withColumn("mass", mass)
        context = rows.groupBy("first").agg(F.sum("mass").alias("mass"), F.sum("below").alias("below")).join(
            lower.select(F.col("name").alias("first"), F.col("n").alias("total")), "first")
        # A context whose words all keep their full counts gets one more, for the unseen.
        whole = F.col("total") + F.when(F.col("total") - F.col("mass") < 1e-9 * F.col("total"), 1).otherwise(0)
        context = self.space.store(context.select("first", "total", whole.alias("whole"), F.log(
            (1 - F.col("mass") / whole) / (1 - F.col("below"))).alias("backoff")), f"contexts-{level}-{turn}")
        p = F.col("mass") / F.col("whole")
        grams = join_frequent(rows, context, ["first"], F.col("total") > self.frequent).select(
            "first", "last", "n", (F.log(p) - F.col("backoff") - F.log("below")).cast("float").alias("term"), *[p.alias("p")] * (level < self.order))
        grams = grams.mapInArrow(_with_names, "name long, n long, term float" + ", p double" * (level < self.order))
        grams = self.space.store(grams, f"grams-{level}-{turn}")
        self.space.drop(f"known-{level}-{turn}")
        return grams, context

    @staticmethod
    def _with_backoff(lower: DataFrame, context: DataFrame, level: int) -> DataFrame:
        """Terms of one order with the weight of the context each n-gram is."""
        weights = context.select(F.col("first").alias("name"), "backoff")
        return lower.join(weights, "name", "left").select(
            F.lit(level).alias("level"), "name", "n", (F.col("term") + F.coalesce("backoff", F.lit(0.0))).cast("float").alias("term"))

    def score(self, documents: DataFrame) -> DataFrame:
        """``(doc_id, n_tokens, n_known, base, term)`` of ``documents(doc_id, text)``.

        ``base`` is the sum of log10(count + 0.1) over known tokens, ``term``
        the natural logarithm of the text's probability."""
        spark = documents.sparkSession
        few = self.terms.where(F.col("n") > self.frequent).select("name", "n", "term", "level").orderBy(F.col("name")).toArrow()
        frequent = spark.sparkContext.broadcast((
            few["name"].to_numpy(), _base(few["n"].to_numpy(), few["level"].to_numpy()), few["term"].to_numpy().astype(float), few["level"].to_numpy() == 1))
        rest = self.terms.where(F.col("n") <= self.frequent)
        names, sums = ("n_tokens", "n_known", "base", "term"), None
        for turn in range(TURNS):
            parts = documents.mapInArrow(
                partial(_score_part, order=self.order, buckets=self.buckets, frequent=frequent, turn=turn),
                "bucket long, name binary, doc binary, owner binary, sums binary")
            terms = rest.where(_bucket(F.col("name"), self.buckets) % TURNS == turn).mapInArrow(
                partial(_term_part, buckets=self.buckets), "bucket long, name binary, n binary, term binary, level binary")
            found = parts.groupBy("bucket").cogroup(terms.groupBy("bucket")).applyInArrow(
                _scoring(self.buckets), "bucket long, doc binary, n_tokens binary, n_known binary, base binary, term binary")
            found = found.groupBy("bucket").applyInArrow(
                lambda rows: _add(rows), "doc_id long, n_tokens double, n_known double, base double, term double")
            found = self.space.store(found, f"sums-{turn}")
            sums = found if sums is None else sums.unionByName(found)
        whole = sums.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in names])
        return whole.withColumn("term", F.col("term") + (F.col("n_tokens") - F.col("n_known")) * F.lit(self.unknown))


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def _bucket(name: Column, buckets: int) -> Column:
    """The unsigned remainder of a name, as NumPy gives it."""
    return F.pmod(F.pmod(name, F.lit(buckets)) + F.when(name < 0, F.lit((1 << 64) % buckets)).otherwise(F.lit(0)), F.lit(buckets))


def _base(n: np.ndarray, level: np.ndarray) -> np.ndarray:
    return np.where(level == 1, np.log10(n + 0.1), 0.0)


def _sums(owner: np.ndarray, size: int, values: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.bincount(owner, v, minlength=size) for v in values])


def _score_part(batches: Iterator[pa.RecordBatch], order: int, buckets: int, frequent: Broadcast, turn: int) -> Iterator[pa.RecordBatch]:
    """Sums over frequent n-grams, and the other n-grams by bucket, for the
    buckets whose turn it is."""
    names, base, term, single = frequent.value
    for number, (texts, ids) in enumerate(chunks(batches, "text", "doc_id")):
        ids, sums = np.array(ids, dtype=np.int64), np.zeros((4, len(texts)))
        for level, (first, last, owner) in enumerate(grams(texts, order), 1):
            name = _name(first, last, level).view(np.int64)
            if level == 1 and turn == 0:
                sums[0] += np.bincount(owner, minlength=len(texts))
            bucket = (name.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            now = bucket % TURNS == turn
            name, owner, bucket = name[now], owner[now], bucket[now]
            at = np.minimum(np.searchsorted(names, name), max(0, len(names) - 1))
            hit = names[at] == name if len(names) else np.zeros(len(name), bool)
            sums[1:] += _sums(owner[hit], len(texts), [single[at[hit]], base[at[hit]], term[at[hit]]])
            part = deal(bucket[~hit], name=name[~hit], doc=ids[owner[~hit]])
            empty = pa.array([b""] * part.num_rows, pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, empty, empty], names=[*part.schema.names, "owner", "sums"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(ids[0] + number) % buckets]), *[pa.array([x]) for x in (b"", b"", ids.tobytes(), sums.T.tobytes())]],
            names=["bucket", "name", "doc", "owner", "sums"])


TERMS = {"name": np.int64, "n": np.int64, "term": np.float32, "level": np.int32}


def _term_part(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = {c: batch.column(c).to_numpy().astype(kind) for c, kind in TERMS.items()}
        yield deal((columns["name"].view(np.uint64) % np.uint64(buckets)).astype(np.int64), **columns)


def _scoring(buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(parts: pa.Table, terms: pa.Table) -> pa.Table:
        """Sums by document over the n-grams of a bucket, dealt by document."""
        ids, sums = gathered(parts, "owner", np.int64), gathered(parts, "sums", np.float64).reshape(-1, 4)
        if parts.num_rows and terms.num_rows:
            name, doc = gathered(parts, "name", np.int64), gathered(parts, "doc", np.int64)
            known, n, term, level = (gathered(terms, c, kind) for c, kind in TERMS.items())
            order = np.argsort(known)
            known, n, term, level = known[order], n[order], term[order], level[order]
            at = np.minimum(np.searchsorted(known, name), len(known) - 1)
            hit = known[at] == name
            at, (docs, owner) = at[hit], np.unique(doc[hit], return_inverse=True)
            found = _sums(owner, len(docs), [np.zeros(len(at)), level[at] == 1, _base(n[at], level[at]), term[at]]).T
            ids, sums = np.concatenate((ids, docs)), np.concatenate((sums, found))
        tokens, known, base, term = sums.T
        return pa.Table.from_batches([deal(
            ids % buckets, doc=ids, n_tokens=tokens.astype(np.uint32), n_known=known.astype(np.uint32), base=base, term=term)])

    return score


def _add(rows: pa.Table) -> pa.Table:
    """One row for each document of a bucket."""
    docs, owner = np.unique(gathered(rows, "doc", np.int64), return_inverse=True)
    kinds = {"n_tokens": np.uint32, "n_known": np.uint32, "base": np.float64, "term": np.float64}
    sums = _sums(owner, len(docs), [gathered(rows, c, kind) for c, kind in kinds.items()])
    return pa.table([docs, *sums], names=["doc_id", *kinds])


def corpus_scores(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", order: int = 2, least: int = 1) -> DataFrame:
    """Scores of all ``documents`` by a model of those where ``training`` holds.

    Returns ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)``;
    scores are log10 probabilities, by single tokens with 0.1 added to each
    count, and by the model. Ids are whole numbers. A null text counts as
    empty and has one token, its end. Rows without an id are left out, and
    rows that share an id count as one document with the greatest text."""
    rows = one_row_per_id(documents, id_col, text_col).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    model = KatzModel(rows.where(training), order, least)
    unseen = F.col("n_tokens") - F.col("n_known")
    base = F.col("base") + unseen * F.lit(math.log10(0.1)) - F.col("n_tokens") * F.lit(math.log10(model.tokens + 0.1 * (model.vocabulary + 1)))
    return model.score(rows).select(
        "doc_id", F.col("n_tokens").cast("long"), F.col("n_known").cast("long"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), (F.col("term") / F.lit(math.log(10))).alias("score"))


def document_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likelihood of every document of ``source_dir``; a tenth is held out."""
    out = held_out("doc_id", 10)
    scored = corpus_scores(read(spark, source_dir, "documents"), ~out)
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
