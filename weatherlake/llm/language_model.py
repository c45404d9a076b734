"""Text probabilities by prediction by partial matching, learned from the texts themselves.

The model is a trie of byte contexts up to five bytes long with the bytes that
followed them.  A byte seen after the longest known context gets its share
there; otherwise the model escapes to the next shorter context, with a
probability that grows with the variety seen (escape method D), and leaves out
the bytes that the longer context already ruled out (symbol exclusion).

Every sequence of the training texts counts.  All tasks share the scores of the
frequent ones, which cover most of any text; the others stay in a Spark table.
What it takes to score a sequence are those that agree with it in the three
bytes before the last, so these are brought together and scored by a model of
their own, and the results are joined to the texts.

Texts are read as lower-case words with one space between them and one end.
Next to the model's score stands that of a smoothed word frequency model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.hashing import U64, blocks, mix, word_hashes
from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

ORDER = 5
#: Byte sequences and words enter the shared tables from this share of all bytes or words on. Shares sum to one, so there
#: are at most 2**21 of each at any input size. Rarer ones are joined instead.
LEAST_SHARE = 2.0 ** -21
#: Contexts shorter than this are shared whole, at most 2**24 sequences; longer ones are grouped by their last bytes.
GROUP_BYTES = 3
#: Sequences that are scored at a time, unless one group has more.
GROUPED_ROWS = 500_000
END = 10
SMOOTHING = 0.1
MERGE_AT = 3_000_000

_lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte to predict with the five before it, packed in one number, and where each text's begin (and all end)."""
    lines = [b" ".join(text.translate(_lower).split()) for text in texts]
    pad = bytes([END]) * ORDER
    data = np.frombuffer(b"".join(part for line in lines for part in (pad, line, pad[:1])), np.uint8).astype(U64)
    grams = np.zeros(len(data) - ORDER, U64)
    for k in range(ORDER + 1):
        grams = (grams << U64(8)) | data[k: len(data) - ORDER + k]
    sizes = np.fromiter((len(line) + 1 for line in lines), np.int64, len(lines))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    # Windows that would predict a text's padding lie between texts.
    keep = np.ones(len(grams), bool)
    gaps = (starts[1:-1] + ORDER * np.arange(len(lines) - 1))
    keep[(gaps[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[keep], starts


class _Tally:
    """Counts of 64-bit keys, merged whenever many have gathered."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.size += len(self.parts[-1][0])
        if self.size > MERGE_AT:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, U64), np.zeros(0, np.int64)
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.parts = [(keys[first], np.add.reduceat(counts, first))]
        self.size = 0
        return self.parts[0]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, words, ends = _Tally(), _Tally(), 0
    for batch in batches:
        for _, texts in blocks(batch.column("text").to_pylist()):
            grams.add(byte_grams(texts)[0])
            words.add(word_hashes(texts)[0])
            ends += len(texts)
    for word, (keys, counts) in ((False, grams.merge()), (True, words.merge())):
        for i in range(0, len(keys), 500_000):
            part = keys[i: i + 500_000]
            yield pa.RecordBatch.from_pydict({"word": pa.array(np.full(len(part), word)), "key": pa.array(part.view(np.int64)),
                                              "n": pa.array(counts[i: i + 500_000].astype(np.int64))})
    # One end per text, as a word without a hash.
    yield pa.RecordBatch.from_pydict({"word": pa.array([True]), "key": pa.array([None], pa.int64()), "n": pa.array([ends], pa.int64())})


class Table:
    """Looks up many 64-bit keys at once; keys that it doesn't hold give the missing value."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float = np.nan):
        bits = max(4, int(4 * len(keys)).bit_length())
        self.mask, self.missing = (1 << bits) - 1, missing
        self.keys, self.values = np.full(1 << bits, U64(2 ** 64 - 1)), np.full(1 << bits, missing, values.dtype)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[slots[left]] == U64(2 ** 64 - 1)]
            self.keys[slots[free]], self.values[slots[free]] = keys[free], values[free]
            left = left[self.keys[slots[left]] != keys[left]]
            slots[left] = (slots[left] + 1) & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * U64(0x9E3779B97F4A7C15)) >> U64(32)).astype(np.int64) & self.mask

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        found, out = self.keys[slots], self.values[slots]
        left = np.flatnonzero(found != keys)
        out[left] = self.missing
        left = left[found[left] != U64(2 ** 64 - 1)]
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            found = self.keys[slots[left]]
            hit = found == keys[left]
            out[left[hit]] = self.values[slots[left[hit]]]
            left = left[~hit & (found != U64(2 ** 64 - 1))]
        return out


class SortedTable:
    """Looks up keys in a sorted array, for tables that are used too briefly to be hashed; keys that it lacks give NaN."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.nan)


class PartialMatching:
    """Scores bytes from counts per order: ``counts[k]`` holds sorted keys of k context bytes and one symbol, and counts."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]):
        self.hits, self.contexts, self.escapes, self.excluded = [], [], [], []
        below = None
        for order, (keys, n) in enumerate(counts):
            contexts, first, size = np.unique(keys >> U64(8), return_index=True, return_counts=True)
            total = np.add.reduceat(n, first) if len(first) else n
            escape = np.log10(size / (2 * total))
            self.hits.append(SortedTable(keys, np.log10((n - 0.5) / np.repeat(total, size))))
            self.escapes.append(SortedTable(contexts, escape))
            if below is not None:  # what is left of the shorter context once this one's symbols are out
                shorter = U64(2 ** (8 * order) - 1)
                count_below = below[0](keys & shorter)
                rest = below[1](contexts & (shorter >> U64(8))) - (np.add.reduceat(count_below, first) if len(first) else 0)
                kinds = below[2](contexts & (shorter >> U64(8))) - size
                weight = np.log10(np.maximum(rest, 0.5))
                on = np.where(kinds > 0, np.log10(np.maximum(kinds, 1) / 2) - weight, 0.0)
                self.excluded.append((SortedTable(contexts, weight), SortedTable(contexts, on)))
            else:
                self.unseen = -np.log10(max(1, 256 - len(keys)))
                self.excluded.append(None)
            below = (SortedTable(keys, n.astype(float)), SortedTable(contexts, total.astype(float)), SortedTable(contexts, size.astype(float)))
            self.contexts.append(below[0])

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the ones before it."""
        out = self.hits[ORDER](grams).astype(float)
        left = np.flatnonzero(np.isnan(out))
        keys, score = grams[left], np.zeros(len(left))
        ruled_out = np.zeros(len(left), bool)  # whether a longer context was known and its symbols are out
        for order in range(ORDER, -1, -1):
            if not len(left):
                return out
            keys = keys & U64(2 ** (8 * order + 8) - 1)
            here = keys >> U64(8)
            if order < ORDER:
                plain = self.hits[order](keys)
                weight, escape = self.excluded[order + 1]
                counted = np.log10(self.contexts[order](keys) - 0.5) - weight(longer)
                hit = np.where(ruled_out, counted, plain)
                on = np.where(ruled_out, escape(longer), self.escapes[order](here))
            else:
                hit, on = np.full(len(left), np.nan), self.escapes[order](here)
            done = ~np.isnan(hit)
            out[left[done]] = score[done] + hit[done]
            ruled_out = (ruled_out | ~np.isnan(on))[~done]
            left, keys, here = left[~done], keys[~done], here[~done]
            score = score[~done] + np.nan_to_num(on[~done])
            longer = here
        out[left] = score + self.unseen
        return out


def _shorter(keys: np.ndarray, n: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the sequences cut to ``order`` context bytes and the symbol."""
    keys, place = np.unique(keys & U64(2 ** (8 * order + 8) - 1), return_inverse=True)
    return keys, np.bincount(place, n, len(keys)).astype(np.int64)


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of rows that come group by group, in parts that end where a group does."""
    held, size, limit = [], 0, GROUPED_ROWS
    for batch in batches:
        held.append((batch.column("key").to_numpy().view(U64), batch.column("n").to_numpy()))
        size += batch.num_rows
        if size >= limit:
            keys, n = (np.concatenate(x) for x in zip(*held))
            group = (keys >> U64(8)) & U64(2 ** (8 * GROUP_BYTES) - 1)
            cut = int(np.flatnonzero(np.append(True, group[1:] != group[:-1]))[-1])
            if cut:
                yield keys[:cut], n[:cut]
            held, size = [(keys[cut:], n[cut:])], len(keys) - cut
            limit = max(GROUPED_ROWS, 2 * size)
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held))


def score_sequences(asked: DataFrame, grams: DataFrame, short: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``(key, log)`` of every sequence in ``asked(key)`` after all counts in ``grams(key, n)``; ``short`` has the shared orders."""
    shared = asked.sparkSession.sparkContext.broadcast(short)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _whole_groups(batches):
            wanted, seen = np.sort(keys[n == 0]), n > 0
            if len(wanted):
                longer = [_shorter(keys[seen], n[seen], order) for order in range(GROUP_BYTES, ORDER + 1)]
                yield pa.RecordBatch.from_pydict({"key": pa.array(wanted.view(np.int64)),
                                                  "log": pa.array(PartialMatching(shared.value + longer)(wanted))})

    group = F.shiftright("key", 8).bitwiseAND(2 ** (8 * GROUP_BYTES) - 1)
    rows = grams.select("key", "n").union(asked.select("key", F.lit(0).cast("long"))).withColumn("group", group)
    return rows.repartition("group").sortWithinPartitions("group").select("key", "n").mapInArrow(run, "key long, log double")


def learn(training: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Counts of words and of byte sequences in ``training(text)`` as tables, and the bounded arrays that every task shares."""
    counts = stored(training.select(F.col("text").cast("string")).mapInArrow(_count, "word boolean, key long, n long")
                    .groupBy("word", "key").agg(F.sum("n").alias("n")), "training-counts")
    words, grams = counts.filter("word").select("key", "n"), counts.filter("not word").select("key", "n")
    total = words.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long")), F.sum(F.when(F.col("key").isNull(), F.col("n")))).first()
    tokens, distinct, ends = (x or 0 for x in total)
    length = grams.agg(F.sum("n")).first()[0] or 0
    short = [_arrays(grams.groupBy(F.col("key").bitwiseAND(2 ** (8 * order + 8) - 1).alias("key")).agg(F.sum("n").alias("n")))
             for order in range(GROUP_BYTES)]
    # A context has at least the count of each sequence that begins with it, so none that is needed here is missing.
    keys, n = _arrays(grams.filter(F.col("n") >= LEAST_SHARE * length))
    totals = SortedTable(*_arrays(grams.groupBy(F.shiftright("key", 8).alias("key")).agg(F.sum("n").alias("n"))
                                  .filter(F.col("n") >= LEAST_SHARE * length)))
    frequent = _arrays(words.filter(F.col("key").isNotNull() & (F.col("n") >= LEAST_SHARE * tokens)))
    return words, grams, {"short": short, "grams": (keys, np.log10((n - 0.5) / totals(keys >> U64(8)))), "words": frequent,
                          "tokens": tokens, "distinct": distinct, "ends": ends}


def _arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    keys, n = table["key"].to_numpy().astype(np.int64).view(U64), table["n"].to_numpy().astype(np.int64)
    order = np.argsort(keys)
    return keys[order], n[order]


_models: dict[str, tuple[Table, Table]] = {}


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores of every row of ``docs(doc_id, text, ...)`` by models learned from ``training(text, ...)``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that the training texts hold), ``train_tokens``, ``base_score`` of the word
    frequency model and ``score`` by partial matching, both log10
    probabilities.  A null or empty text is just an end.  Ids may be null or
    repeat.  Without training texts every byte is equally likely.
    """
    words, sequences, model = learn(training)
    short = model.pop("short")
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _models:
            _models.clear()
            keys, n = shared.value["words"]
            _models[name] = Table(*shared.value["grams"]), Table(keys, n.astype(float))
        predict, frequent = _models[name]
        ends, row = shared.value["ends"], TaskContext.get().partitionId() << 36
        for batch in batches:
            for first, texts in blocks(batch.column("text").to_pylist()):
                grams, begins = byte_grams(texts)
                sure = predict(grams)
                left = np.isnan(sure)
                score = np.add.reduceat(np.where(left, 0.0, sure), begins[:-1])
                places = np.append(0, np.cumsum(left))[begins]
                hashes, starts = word_hashes(texts)
                counts = frequent(hashes)
                rare = np.isnan(counts)
                known = np.append(0, np.cumsum(~rare))
                logs = np.append(0.0, np.cumsum(np.where(rare, 0.0, np.log10(np.where(rare, 1.0, counts) + SMOOTHING))))
                offsets = np.append(0, np.cumsum(rare))[starts]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(np.arange(row, row + len(texts))), "doc_id": batch.column("doc_id").slice(first, len(texts)),
                    "n_tokens": pa.array(np.diff(starts) + 1), "known": pa.array(np.diff(known[starts]) + int(ends > 0)),
                    "logs": pa.array(np.diff(logs[starts]) + np.log10(ends + SMOOTHING)), "score": pa.array(score),
                    "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                    "grams": pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(grams[left].view(np.int64)))})
                row += len(texts)

    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "row long, doc_id long, n_tokens long, known long, logs double, score double, rare array<long>, grams array<long>"), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words.filter("key is not null"), "key", "left")
            .groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rest")))
    grams = scored.select("row", F.explode("grams").alias("key"))
    deep = (grams.join(score_sequences(grams.select("key").distinct(), sequences, short), "key")
            .groupBy("row").agg(F.sum("log").alias("deep")))
    scale = float(np.log10(model["tokens"] + SMOOTHING * (model["distinct"] + 1)))
    return (scored.drop("rare", "grams").join(rare, "row", "left").join(deep, "row", "left").na.fill(0, ["more", "rest", "deep"])
            .select("doc_id", "n_tokens", (F.col("known") + F.col("more")).alias("n_known"),
                    F.lit(model["tokens"]).cast("long").alias("train_tokens"),
                    (F.col("logs") + F.col("rest") - scale * F.col("n_tokens")).alias("base_score"),
                    (F.col("score") + F.col("deep")).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every stored document by models learned from nine tenths of them; ``held_out`` marks the others."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
