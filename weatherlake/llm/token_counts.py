"""Tokens per text under a unigram model, counted once per distinct piece in a trie.

A unigram tokenizer splits a piece into the vocabulary tokens with the highest
total log probability.  The best score up to a character depends only on the
characters before it, so pieces that share a prefix share its scores: they are
kept in a trie, each node of which is computed once, and the node where a piece
ends holds its number of tokens.

The vocabulary is given and stays as it is.  How probable its tokens are is
learned from all texts: a token counts as often as it comes up when texts are
cut from left to right into the longest tokens that match.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.byte_pair_encoding import RANK_FILE, piece_finder, read_ranks
from weatherlake.sources.tables import read_table

TRIE_NODES = 700_000
#: Added to every token's count, so that unused tokens stay possible.
ADDED = 0.1


class UnigramCounter(dict):
    """Token counts under a vocabulary with log probabilities; as a dict, it holds the pieces it has met.

    Equal scores go to the split with fewer tokens.
    """

    def __init__(self, tokens: tuple[bytes, ...], scores: tuple[float, ...]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for token, score in zip(tokens, scores, strict=True):
            self.automaton.add_word(token.decode("latin-1"), (len(token), score))
        self.automaton.make_automaton()
        self.pieces = piece_finder()
        self.forget()

    def forget(self) -> None:
        """Empties the trie, whose size is bounded; counts stay the same, they are only computed again."""
        self.clear()
        self.children: list[dict[int, int]] = [{}]
        self.best = [(0.0, 0)]

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        if len(self.best) > TRIE_NODES:
            self.forget()
        return sum(map(self.__getitem__, self.pieces(text)))

    def __missing__(self, piece: str) -> int:
        data = piece.encode("utf-8", "surrogatepass")
        path, children, best = [0], self.children, self.best
        for byte in data:
            below = children[path[-1]].get(byte)
            if below is None:
                break
            path.append(below)
        known = len(path) - 1
        if known < len(data):
            scores = [best[node] for node in path] + [(-math.inf, 0)] * (len(data) - known)
            for end, (length, score) in self.automaton.iter(data.decode("latin-1")):
                if end >= known:
                    before, count = scores[end + 1 - length]
                    scores[end + 1] = max(scores[end + 1], (before + score, count - 1))
            for at in range(known, len(data)):
                children[path[-1]][data[at]] = len(best)
                path.append(len(best))
                children.append({})
                best.append(scores[at + 1])
        tokens = self[piece] = -best[path[-1]][1]
        return tokens


@lru_cache(maxsize=1)
def _counter(tokens: tuple[bytes, ...], scores: tuple[float, ...]) -> UnigramCounter:
    return UnigramCounter(tokens, scores)


def token_scores(docs: DataFrame, tokens: tuple[bytes, ...]) -> tuple[float, ...]:
    """The log probability of every token, from its share of all longest matches in ``docs(text, ...)``.

    One number per token of the vocabulary reaches the driver.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, used = ahocorasick.Automaton(), Counter()
        for i, token in enumerate(tokens):
            automaton.add_word(token.decode("latin-1"), i)
        automaton.make_automaton()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                data = (text or "").encode("utf-8", "surrogatepass")
                used.update(map(itemgetter(1), automaton.iter_long(data.decode("latin-1"))))
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in (used.keys(), used.values())], ["token", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = np.full(len(tokens), ADDED)
    for row in found.collect():
        counts[row.token] += row.n
    return tuple(np.log(counts / counts.sum()).tolist())


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, n_tokens)`` for every row of ``docs(doc_id, text, ...)``; a null or empty text has none.

    Token probabilities are learned from the same texts.  Ids may be null or
    repeat, other columns are ignored, and an empty table gives no rows.
    """
    tokens = read_ranks(rank_file)
    scores = token_scores(docs, tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokens, scores)
        for batch in batches:
            counts = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n_tokens long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of every stored document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
