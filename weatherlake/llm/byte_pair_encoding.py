"""Byte-level BPE encoding in time linear in the text, by backtracking from longest matches.

The vocabulary's tokens, with each byte written as the Latin-1 character of
the same value, form one Aho-Corasick automaton.  Encoding a piece takes the
longest token at each position and steps back to shorter ones until every
token may follow its predecessor in a sequence that merging by rank would
give.  Whether two tokens may stand side by side is decided once per pair and
remembered.  The result equals that of applying all merges in rank order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.hashing import blocks
from weatherlake.sources.tables import read_table

#: How texts are cut into pieces that are encoded separately, as the rank files' vocabularies expect.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Most pieces an encoder remembers, and half the token pairs; together at most about 60 MB.
REMEMBERED = 200_000


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file in rank order; each line holds a token in base64 and its rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return tuple(ranks[i] for i in range(len(ranks)))


def piece_finder() -> Callable[[str], list[str]]:
    """Cuts a text into pieces, with white space as Unicode defines it."""
    spaces = (("[^\\s", r"[^\p{White_Space}"), ("\\s", r"\p{White_Space}"), ("\\S", r"\P{White_Space}"))
    pattern = PIECES
    for short, long in spaces:
        pattern = pattern.replace(short, long)
    return regex.compile(pattern).findall


class Encoder(dict):
    """Encodes with one vocabulary, given in rank order; as a dict, it holds the encoded pieces it has met.

    Encoded text is a run of little-endian unsigned 32-bit token ids.
    """

    def __init__(self, tokens: tuple[bytes, ...]):
        super().__init__()
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            self.automaton.add_word(token.decode("latin-1"), i)
        self.lengths = list(map(len, tokens))
        # The longest token that is a proper prefix of each token, or -1.
        self.shorter = [next((self.rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.rank), -1)
                        for t in tokens]
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.pieces = piece_finder()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.compatible) > 2 * REMEMBERED:
            self.compatible.clear()
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def forget(self) -> None:
        """Free what was remembered, so that an idle worker process holds the vocabulary only."""
        self.clear()
        self.compatible.clear()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        whole = self.rank.get(data)
        ids = np.array([whole] if whole is not None else self._backtrack(data), "<u4").tobytes()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def _backtrack(self, data: bytes) -> list[int]:
        lengths, shorter, compatible, count = self.lengths, self.shorter, self.compatible, len(self.tokens)
        size = len(data)
        longest = [0] * size
        for end, token in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token
        chosen: list[int] = []
        closed = set()  # positions where no valid sequence ends
        at, token, last = 0, longest[0], -1
        while True:
            end = at + lengths[token]
            if end not in closed:
                fits = last < 0 or compatible.get(last * count + token)
                if fits is None:
                    fits = compatible[last * count + token] = self.may_follow(last, token)
                if fits:
                    chosen.append(token)
                    if end == size:
                        return chosen
                    at, token, last = end, longest[end], token
                    continue
            token = shorter[token]
            if token < 0:
                closed.add(at)
                token = chosen.pop()
                at -= lengths[token]
                last = chosen[-1] if chosen else -1

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens by rank ends with exactly these two."""
        return self._merge(self.tokens[left] + self.tokens[right]) == [self.tokens[left], self.tokens[right]]

    def _merge(self, data: bytes) -> list[bytes]:
        none, rank = len(self.tokens), self.rank.get
        cuts = list(range(len(data) + 1))
        ranks = [rank(data[i: i + 2], none) for i in range(len(data) - 1)]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            del cuts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank(data[cuts[i]: cuts[i + 2]], none)
            if i:
                ranks[i - 1] = rank(data[cuts[i - 1]: cuts[i + 1]], none)
        return [data[i:j] for i, j in zip(cuts, cuts[1:])]


@lru_cache(maxsize=2)
def _encoder(tokens: tuple[bytes, ...]) -> Encoder:
    return Encoder(tokens)


def encode_texts(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` for every row of ``docs(doc_id, text, ...)``; with ``decode``, the bytes back too.

    ``ids`` packs little-endian unsigned 32-bit token ids.  A null or empty
    text has no tokens.  Ids may be null or repeat, other columns are ignored,
    and an empty table gives no rows.  Texts stay whole at any length.
    """
    tokens = read_ranks(rank_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokens)
        for batch in batches:
            for first, texts in blocks(batch.column("text").to_pylist()):
                ids = [encoder.encode(t.decode("utf-8", "surrogatepass")) for t in texts]
                columns = {"doc_id": batch.column("doc_id").slice(first, len(texts)),
                           "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                           "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(encoder.decode, ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)
        encoder.forget()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_tokens long, ids binary" + ", decoded binary" * decode))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the bytes they decode to, to compare encodings by."""
    return encode_texts(docs, rank_file, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding digests of every stored document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
