"""Byte-pair encoding by depth-first traversal of a trie of words.

The last token of a word's encoding is settled by the last token of a shorter
prefix, so a word is encoded letter by letter. Each task gathers the distinct
words of its texts in a trie and walks it depth first. A node keeps the last
token of its prefix, and words that begin alike share the nodes of what they
have in common. Texts are then put together from their words' encodings.

A token ends a prefix if the token before it doesn't merge with any of its
parts. Only one of the tokens that a prefix ends in does so.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType
from tokenizers import Tokenizer

from storeledger.llm.tables import read

#: Encoded words, and compared pairs of tokens, that a task keeps; with more it starts anew.
KEPT = 400_000
#: Text bytes whose words share a trie.
CHUNK_BYTES = 4_000_000


def written_tokens(file: dict) -> dict[int, str]:
    """The written form of every token number of a vocabulary file."""
    return {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}


def written(tokens: dict[int, str], ids: bytes) -> str:
    """Tokens in their written form, with a space between. Numbers that no
    token has are left out."""
    return " ".join(filter(None, map(tokens.get, np.frombuffer(ids, dtype="<u4").tolist())))


class Vocabulary:
    """Tokens and merges of a vocabulary file whose words end in a mark.

    The file also says how texts are normalised and split into words. The
    tokenizers library does that word by word; plain ASCII only takes lower
    case and the file's pattern, which is quicker."""

    def __init__(self, content: str):
        file = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        self._normalised, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self._pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = written_tokens(file)
        end, ids = file["model"]["end_of_word_suffix"], file["model"]["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._special = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._at_special = re.compile("(" + ("|".join(map(re.escape, special)) or "(?!)") + ")")
        # A space marks the last letter of a word. No word has one.
        self._ids = {t.removesuffix(end) + " " * t.endswith(end): i for t, i in ids.items()}
        self._bytes = {i: np.array([i], "<u4").tobytes() for i in ids.values()}
        self._longest = max(map(len, self._ids))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        self._rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        made = {ids[a + b]: (ids[a], ids[b], rank) for rank, (a, b) in enumerate(pairs)}
        self._firsts = {i: self._edge(i, made, 0) for i in ids.values()}
        self._lasts = {i: self._edge(i, made, 1) for i in ids.values()}
        self._apart: dict[tuple[int, int], bool] = {}
        self._words: dict[bytes, bytes] = {}

    @staticmethod
    def _edge(token: int, made: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, float]]:
        """The parts at one edge of a token, each with the rank of the merge
        that takes it up."""
        found = [(token, math.inf)]
        while token in made:
            rank, token = made[token][2], made[token][side]
            found.append((token, rank))
        return found

    def _stay_apart(self, before: int, token: int) -> bool:
        """Whether no part at the end of ``before`` merges with a part at the
        start of ``token`` while both last. Of equal merges the left one comes
        first."""
        return not any(
            (rank := self._rank.get((a, b))) is not None and rank < until_a and rank <= until_b
            for a, until_a in self._lasts[before] for b, until_b in self._firsts[token])

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of each distinct word.

        Sorted words are the leaves of their trie in depth-first order. The
        nodes from the root to the present one are in ``lasts`` and ``starts``:
        the last token of each prefix and where it starts."""
        ids, known, found = self._ids.get, self._apart, {}
        lasts, starts, previous = [-1], [0], ""
        for word in sorted(words):
            n, shared = len(word), 0
            for a, b in zip(word[:-1], previous):
                if a != b:
                    break
                shared += 1
            del lasts[shared + 1:], starts[shared + 1:]
            previous, marked = word[:-1], word + " "
            for end in range(shared + 1, n + 1):
                stop = end if end < n else n + 1
                for start in range(end - 1, max(-1, end - self._longest - 1), -1):
                    token = ids(marked[start:stop])
                    if token is None:
                        continue
                    if start:
                        pair = lasts[start], token
                        if (apart := known.get(pair)) is None:
                            apart = known[pair] = self._stay_apart(*pair)
                        if not apart:
                            continue
                    lasts.append(token)
                    starts.append(start)
                    break
            tokens, at = [], n
            while at:
                tokens.append(self._bytes[lasts[at]])
                at = starts[at]
            found[word] = b"".join(tokens[::-1])
            del lasts[n:], starts[n:]
        return found

    def _pieces(self, text: str) -> list[str]:
        """Words of a text in the vocabulary's letters. Special tokens stand as they are."""
        if text.isascii() and text.isprintable() and not self._at_special.search(text):
            return self._pattern.findall(text.lower())
        found = []
        for i, part in enumerate(self._at_special.split(text)):
            found += [part] if i % 2 else [piece for piece, _ in self._split(self._normalised(part))]
        return found

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        split = [text.split() for text in texts]
        for known in (self._words, self._apart):
            if len(known) > KEPT:
                known.clear()
        new = {word: self._pieces(word.decode()) for word in set().union(*split) if word not in self._words}
        tokens = self.encode_words({piece for pieces in new.values() for piece in pieces} - self._special.keys()) | self._special
        for word, pieces in new.items():
            self._words[word] = b"".join([tokens[piece] for piece in pieces])
        return [b"".join(map(self._words.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _vocabulary(content: str) -> Vocabulary:
    """Kept from task to task, with the words encoded so far."""
    return Vocabulary(content)


def load(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file at ``path`` of the driver, sent to all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut to about ``CHUNK_BYTES``, with the values of their last column."""
    for batch in batches:
        values = batch.column(batch.num_columns - 1).cast(pa.binary())
        part = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start), [value or b"" for value in values.slice(start, end - start).to_pylist()]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, decoded: bool) -> Iterator[pa.RecordBatch]:
    words = _vocabulary(vocabulary.value)
    for batch, texts in _parts(batches):
        ids = words.encode(texts)
        more = {"decoded": pa.array([written(words.tokens, i) for i in ids], pa.string())} if decoded else {}
        yield _replaced(batch, ids=pa.array(ids, pa.binary()), **more)


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    tokens = written_tokens(json.loads(vocabulary.value))
    for batch, ids in _parts(batches):
        yield _replaced(batch, decoded=pa.array([written(tokens, i) for i in ids], pa.string()))


def _replaced(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns.values()], names=[*batch.schema.names[:-1], *columns])


def _mapped(rows: DataFrame, step: Callable, column: str, keep: list[str] | None, **new: DataType) -> DataFrame:
    kept = rows.select(*[c for c in (rows.columns if keep is None else keep) if c not in new])
    schema = StructType([*kept.schema.fields, *[StructField(name, kind) for name, kind in new.items()]])
    return rows.select(*kept.columns, F.col(column).alias("searched")).mapInArrow(step, schema)


def encode(documents: DataFrame, vocabulary: Broadcast, text_col: str = "text", keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """``documents`` with ``ids``, the tokens of each whole text as little-endian
    unsigned 32-bit integers, and with ``decoded``, as from ``decode``, if
    that is asked for.

    A null text counts as empty and has no tokens. Rows that repeat, or have no
    id, are encoded like others. ``keep`` names the columns to return, all by
    default; new columns replace those of the same name. A text of any length
    is encoded whole, within one task."""
    new = {"ids": BinaryType()} | ({"decoded": StringType()} if decoded else {})
    return _mapped(documents, partial(_encode, vocabulary=vocabulary, decoded=decoded), text_col, keep, **new)


def decode(documents: DataFrame, vocabulary: Broadcast, ids_col: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``decoded``, the written tokens of ``ids_col`` with a
    space between. Null ids give an empty text."""
    return _mapped(documents, partial(_decode, vocabulary=vocabulary), ids_col, keep, decoded=StringType())


def encoded_documents(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and the decoded text of every
    document of ``source_dir``. The vocabulary is ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names, if no other is given."""
    vocabulary = load(spark, vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode(read(spark, source_dir, "documents"), vocabulary, keep=["doc_id"], decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
