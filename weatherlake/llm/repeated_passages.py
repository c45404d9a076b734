"""Passages that repeat across documents, found as runs of consecutive sentences and removed but for the first.

From every sentence, and up to every sentence, the shortest run of sentences
with enough words is hashed.  Runs with the same hash are repeats; sentences
under any repeat but the first are removed.  Runs that begin at each sentence
find a passage's start and middle, runs that end at each sentence its tail.

Passages whose first or last sentence is long or changed may hold no such run.
So every stretch of 50 words that an earlier place has counts too, wherever
sentences begin and end.  Equal stretches have the same least hash of ten words
in a row; only stretches whose least hash occurs twice are hashed and compared.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.hashing import U64, blocks, mix, shingle_hashes, word_hashes
from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

#: Words that a run has at least; shorter repeats are common phrases rather than copied passages.
RUN_WORDS = 25
#: Words of a stretch that is a repeat wherever sentences begin and end. Twice a run, so that one without a whole sentence
#: has a run's words in one of the sentences that it touches.
STRETCH_WORDS = 2 * RUN_WORDS
ANCHOR_WORDS = 10
#: Least hashes that occur twice are marked in a bit table of this many 64-bit numbers, whatever the input size. Stretches
#: that share a bit by chance are compared in vain.
MARKS = 2 ** 22
WORD = re.compile(r"[^\t-\r ]+")
SENTENCE = re.compile(r"(?:[^.!?\n]|[.!?](?![\s]))*(?:[.!?]+\s*|\n\s*|\Z)", re.S)
_base = U64(0xD6E8FEB86659FD93)


def sentences(text: str) -> list[str]:
    """The text cut after sentence ends and line ends; joined, the parts give the text again."""
    return [part for part in SENTENCE.findall(text) if part]


def _run_hashes(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from begins and ends of runs of words to the hashes of the runs."""
    powers = np.cumprod(np.append(U64(1), np.full(len(hashes), _base)), dtype=U64)
    total = np.append(U64(0), np.cumsum(hashes * powers[:-1], dtype=U64))
    inverse = np.cumprod(np.append(U64(1), np.full(len(hashes), U64(pow(int(_base), -1, 1 << 64)))), dtype=U64)
    return lambda a, b: mix((total[b] - total[a]) * inverse[a] + (b - a).astype(U64)).view(np.int64)


def sentence_runs(texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
    """``(text, first sentence, end, hash)`` of every shortest run of at least 25 words that begins or ends at a sentence."""
    parts = [sentences(text) for text in texts]
    hashes, starts = word_hashes([p.encode("utf-8", "surrogatepass") for part in parts for p in part] or [b""])
    run_hashes = _run_hashes(hashes)
    at = 0
    for i, part in enumerate(parts):
        ends = starts[at: at + len(part) + 1]
        at += len(part)
        if not len(part) or ends[-1] - ends[0] < RUN_WORDS:
            continue
        after = np.searchsorted(ends, ends[:-1] + RUN_WORDS)
        first = np.flatnonzero(after < len(ends))
        before = np.searchsorted(ends, ends[1:] - RUN_WORDS, side="right") - 1
        last = np.flatnonzero(before >= 0)
        runs = np.unique(np.concatenate((first * len(ends) + after[first], before[last] * len(ends) + last + 1)))
        begin, end = np.divmod(runs, len(ends))
        yield i, begin, end, run_hashes(ends[begin], ends[end])


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset, texts in blocks(batch.column("text").to_pylist()):
            ids = batch.column("doc_id").slice(offset, len(texts)).to_numpy(zero_copy_only=False)
            found = list(sentence_runs([t.decode("utf-8", "surrogatepass") for t in texts]))
            if found:
                which, begin, end, key = zip(*found)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(np.repeat(ids[list(which)], [len(b) for b in begin]), pa.int64()),
                    "begin": pa.array(np.concatenate(begin), pa.int32()), "end": pa.array(np.concatenate(end), pa.int32()),
                    "run": pa.array(np.concatenate(key), pa.int64())})


def _stretches(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every stretch of 50 words within one text begins, and its least hash of ten words in a row."""
    if len(words) < STRETCH_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, width, span = shingle_hashes(words, ANCHOR_WORDS), STRETCH_WORDS - ANCHOR_WORDS + 1, 1
    while span < width:
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    begins = np.flatnonzero(text[: len(least)] == text[STRETCH_WORDS - 1:])
    return begins, mix(least[begins]).view(np.int64)


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of the stretches, once for every place in a text that has it."""
    reach = STRETCH_WORDS - ANCHOR_WORDS + 1  # stretches in a row that can share one place
    for batch in batches:
        for _, texts in blocks(batch.column("text").to_pylist()):
            begins, least = _stretches(*word_hashes(texts))
            new = np.ones(len(begins), bool)
            new[1:] = (least[1:] != least[:-1]) | (np.diff(begins) > 1)
            new[reach:] |= least[reach:] == least[:-reach]
            yield pa.RecordBatch.from_pydict({"anchor": pa.array(least[new])})


def _repeated_stretches(texts: DataFrame) -> DataFrame:
    """``(doc_id, begin, run)``: first word and hash of every stretch whose least hash occurs at two places or more."""
    twice = texts.select("text").mapInArrow(_anchors, "anchor long").groupBy("anchor").count().filter("count > 1")
    found = (twice.groupBy(F.shiftright("anchor", 6).bitwiseAND(MARKS - 1).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(anchor & 63 as int)))").alias("bits")).toArrow())
    marks = np.zeros(MARKS, np.int64)
    marks[found["at"].to_numpy()] = found["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, block in blocks(batch.column("text").to_pylist()):
                ids = batch.column("doc_id").slice(offset, len(block)).to_numpy()
                words, starts = word_hashes(block)
                begins, least = _stretches(words, starts)
                begins = begins[(shared.value[(least >> 6) & (MARKS - 1)] >> (least & 63)) & 1 == 1]
                if len(begins):
                    text = np.searchsorted(starts, begins, side="right") - 1
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(ids[text]), "begin": pa.array((begins - starts[text]).astype(np.int32)),
                        "run": pa.array(_run_hashes(words)(begins, begins + STRETCH_WORDS))})

    return texts.mapInArrow(run, "doc_id long, begin int, run long")


def _later(runs: DataFrame, apart: int, name: str) -> DataFrame:
    """The rows of ``runs(doc_id, begin, run, ...)`` whose run has an earlier place, ``apart`` before or in an earlier document."""
    # Counting needs far smaller rows than comparing places, and most runs occur once.
    twice = stored(runs.groupBy("run").count().filter("count > 1").select("run"), f"{name}-found")
    places = stored(runs.join(twice, "run"), f"{name}-places")
    first = places.groupBy("run").agg(F.min(F.struct("doc_id", "begin")).alias("first"))
    return places.join(first, "run").filter((F.col("doc_id") > F.col("first.doc_id")) | (F.col("begin") >= F.col("first.begin") + apart))


def _without_stretches(text: str, parts: list[str], gone: set[int], begins: list[int]) -> list[str]:
    """``parts`` without what the repeated stretches cover: whole sentences, and 25 words or more in a row of others."""
    places = np.array([m.span() for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
    covered = np.zeros(len(places) + 1, np.int64)
    np.add.at(covered, np.minimum(begins, len(places)), 1)
    np.add.at(covered, np.minimum(np.add(begins, STRETCH_WORDS), len(places)), -1)
    covered = np.cumsum(covered)[:-1] > 0
    edges = np.append(0, np.cumsum([len(part) for part in parts]))
    firsts, lasts = np.searchsorted(places[:, 1], edges[:-1], side="right"), np.searchsorted(places[:, 0], edges[1:])
    left = list(parts)
    for i, (first, last) in enumerate(zip(firsts.tolist(), lasts.tolist())):
        here = covered[first:last]
        if i in gone or not here.any():
            continue
        if here.all():
            left[i] = ""
            continue
        turns = np.flatnonzero(np.diff(here.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        for a, b in turns[::-1].tolist():
            if b - a >= RUN_WORDS:
                begin = max(places[first + a, 0] - edges[i], 0)
                left[i] = left[i][:begin] + (left[i][places[first + b, 0] - edges[i]:] if first + b < last else "")
    return left


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, spans, begins in zip(*(batch.column(name).to_pylist() for name in ("text", "spans", "stretches"))):
            parts = sentences(text or "")
            gone = {i for span in spans or () for i in range(span["begin"], span["end"])}
            left = _without_stretches(text or "", parts, gone, begins) if begins else parts
            texts.append("".join(p for i, p in enumerate(left) if i not in gone))
            counts.append(len(parts))
            removed.append(len(gone.union(i for i, p in enumerate(left) if p != parts[i])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()),
                                          pa.array(removed, pa.int64())], ["doc_id", "text", "n_sentences", "n_removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, n_sentences, n_removed)`` for every row of ``docs(doc_id, text, ...)``.

    The first place of a passage, by ``doc_id`` and then place in the text,
    stays; its other places go.  Of a sentence that a repeat of 50 words or more
    covers in part, 25 words or more in a row are cut out and fewer stay;
    ``n_removed`` counts sentences that lost any words.  Case of A-Z and white space don't distinguish
    passages.  A null text becomes empty.  Rows with the same ``doc_id`` lose
    the same sentences; a row without one is returned as it is.  Other columns
    are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = stored(texts.filter("doc_id is not null").mapInArrow(_runs, "doc_id long, begin int, end int, run long"), "sentence-runs")
    stretches = stored(_repeated_stretches(texts.filter("doc_id is not null")), "repeated-stretches")
    later = (_later(runs, 1, "first-runs").select("doc_id", F.struct("begin", "end").alias("span"), F.lit(None).cast("int").alias("stretch"))
             .unionByName(_later(stretches, STRETCH_WORDS, "first-stretches").select("doc_id", F.col("begin").alias("stretch")), True))
    spans = stored(later.groupBy("doc_id").agg(F.collect_set("span").alias("spans"), F.collect_list("stretch").alias("stretches")),
                   "repeated-spans")
    return (texts.join(spans, "doc_id", "left")
            .mapInArrow(_remove, "doc_id long, text string, n_sentences long, n_removed long"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document without the passages that an earlier one has."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
