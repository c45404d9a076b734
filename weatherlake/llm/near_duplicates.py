"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate edges.

Every document is its set of distinct word shingles.  One hash of each shingle
decides both its bin and its rank there; the smallest per bin is the
signature, and a bin without shingles borrows from a non-empty one chosen by
its own random sequence (optimal densification).  Bands of signature rows are
bucket keys.  In each bucket every member is paired with one centre only, so
candidate pairs grow with the members, never with their square; the centre
differs from band to band.  Candidates are confirmed on the full sets, and
confirmed links are closed to groups.  Members that their centre left apart
are then compared in blocks with all others of their bucket, so no link between
two members of a bucket is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.components import connected_components
from weatherlake.llm.hashing import U64, blocks, mix, text_shingles, word_hashes
from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS = 32
BAND_ROWS = 4
BINS = BANDS * BAND_ROWS
SIMILAR_PERCENT = 75
BORROW_STEPS = 256
#: Most shingles, and most texts, of a block that one task compares with another.
BLOCK_SHINGLES = 1 << 20
BLOCK_TEXTS = 1 << 11
SENT = ("key", "doc_id", "part", "asks", "answers", "shingles")

_bin_edges = np.arange(BINS, dtype=U64) << U64(64 - (BINS - 1).bit_length())
_borrow = (mix(np.arange(BINS * BORROW_STEPS, dtype=U64) + U64(77)) % U64(BINS)).astype(np.int64).reshape(-1, BINS)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One signature row per sorted, non-empty set of shingle hashes: the smallest hash of each bin."""
    out = np.empty((len(sets), BINS), U64)
    for row, hashes in zip(out, sets):
        at = np.searchsorted(hashes, _bin_edges)
        row[:] = hashes[np.minimum(at, len(hashes) - 1)]
        full = at < np.append(at[1:], len(hashes))
        empty = np.flatnonzero(~full)
        if len(empty):
            lenders = full[_borrow[:, empty]]
            lender = _borrow[lenders.argmax(0), empty]
            row[empty] = row[np.where(full[lender], lender, full.argmax())]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One bucket key per band for every signature row."""
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=U64) + U64(1), (len(signature), BANDS)).copy()
    for k in range(BAND_ROWS):
        keys = mix(keys * U64(3) + rows[:, :, k])
    return keys.view(np.int64)


def _shingle_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The ids and shingle sets of a batch's texts, block by block."""
    for batch in batches:
        for first, texts in blocks(batch.column("text").to_pylist()):
            words, starts = word_hashes(texts)
            yield (batch.column("doc_id").slice(first, len(texts)),
                   text_shingles(words, starts, SHINGLE_WORDS))


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches):
        keys = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
        filled = [s for s in sets if len(s)]
        bands = iter(band_keys(signatures(filled)) if filled else [])
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
             pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "bands"])


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingle_sets(batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                         ["doc_id", "shingles"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest id reachable over links of 75 % similarity
    or more, the document's own included; ``kept`` marks that document.  A text
    without words (or null) has no shingles, links with nothing and is kept.
    Rows that repeat a ``doc_id`` share its group.  A row without ``doc_id``
    can't be linked: it is kept, with a null component.  Other columns are
    ignored.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>"),
                      "sketches")
    # Texts with equal sets are one class, represented by its smallest id.
    filled = sketches.filter("set_key is not null and doc_id is not null")
    classes = stored(filled.groupBy("set_key").agg(F.min("doc_id").alias("rep")), "text-classes")
    reps = classes.select(F.col("rep").alias("doc_id"), "set_key")
    buckets = stored(filled.join(reps, ["doc_id", "set_key"], "left_semi").dropDuplicates(["doc_id"])
                     .select("doc_id", "n_shingles", F.explode("bands").alias("bucket")), "buckets")
    links = _confirmed_links(texts, buckets)
    groups = stored(classes.join(links, F.col("rep") == F.col("node"), "left")
                    .select("set_key", F.coalesce("component", "rep").alias("group_id")), "text-groups")
    component = F.coalesce("group_id", "doc_id")
    return (sketches.drop("bands").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _confirmed_links(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """``(node, component)`` over the links of each bucket's centre, then over those of members it left apart."""
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    members = stored(buckets.join(stored(crowded, "crowded-buckets"), "bucket"), "bucket-members")
    nodes = stored(members.select("doc_id").distinct(), "candidates")
    sets = stored(texts.join(nodes, "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles array<long>")
                  .dropDuplicates(["doc_id"]), "full-sets")
    order = F.xxhash64("doc_id", "bucket")
    centres = stored(members.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), "doc_id", "n_shingles")).alias("c")),
                     "bucket-centres").select("bucket", "c.*")
    links = stored(_similar(_star_edges(members, centres), sets), "links")
    parts = stored(connected_components(links), "components")
    members = (members.join(parts, F.col("doc_id") == F.col("node"), "left")
               .select("bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("part")))
    further = stored(_links_between_parts(stored(members, "bucket-parts"), sets), "further-links")
    return parts if further.isEmpty() else connected_components(links.union(further))


def _links_between_parts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all parts of a bucket that are similar somewhere, one for each two parts joined.

    Near copies meet in many buckets.  Buckets with the same smallest part are
    one group, so each text is sent once, not once a bucket.  Members outside
    that part are compared with the whole group.  A large group is cut into
    blocks, and each task compares two of them.  It counts shared shingles in an
    index and returns no more links than there are texts, so no pairs are stored.
    """
    torn = (members.groupBy("bucket").agg(F.min("part").alias("group"), F.max("part").alias("last"), F.count(F.lit(1)).alias("n"))
            .filter((F.col("group") < F.col("last")) & (F.col("n") > 2)).select("bucket", "group"))
    grouped = stored(members.join(torn, "bucket").select("group", "doc_id", "part", "n_shingles").distinct(), "torn-groups")
    weight, loose = F.col("n_shingles") + BLOCK_SHINGLES // BLOCK_TEXTS, F.col("part") != F.col("group")
    sizes = grouped.groupBy("group").agg(F.ceil(F.sum(F.when(loose, weight)) / BLOCK_SHINGLES).alias("rows"),
                                         F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("columns"))
    placed = grouped.join(sizes, "group").withColumns({
        "row": F.when(loose, F.pmod(F.xxhash64("doc_id"), "rows")), "column": F.pmod(F.xxhash64("doc_id"), "columns")})
    cell = lambda row, column: F.struct(row.cast("long").alias("row"), column.cast("long").alias("column"))
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: cell(row, F.col("column")))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda column: cell(F.col("row"), column))
    cells = placed.withColumn("cell", F.explode(F.when(loose, F.array_union(down, across)).otherwise(down)))
    sent = cells.select(
        F.xxhash64("group", "cell").alias("key"), "doc_id", "part",
        F.coalesce(F.col("cell.row") == F.col("row"), F.lit(False)).alias("asks"),
        (F.col("cell.column") == F.col("column")).alias("answers"),
    ).join(sets, "doc_id")
    # Groups that share a key by chance are compared with each other too, which does no harm.
    return sent.repartition("key").sortWithinPartitions("key").select(*SENT).mapInArrow(_join_parts, "a long, b long")


def _join_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the texts of each key, which follow one another, and yields the links between their parts."""
    held, links = [], []

    def compare() -> None:
        if held:
            key, *columns = (np.concatenate(c) for c in zip(*(h[:5] for h in held)))
            links.extend(_part_links(*columns, [s for h in held for s in h[5]]))
            held.clear()

    for batch in batches:
        columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in SENT[:5]]
        lists = batch.column("shingles")
        ends = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(columns[0])) + 1).tolist(), len(columns[0])]
        for begin, end in zip(cuts, cuts[1:]):
            if held and end > begin and held[-1][0][0] != columns[0][begin]:
                compare()
            if end > begin:
                held.append([*(c[begin:end] for c in columns), [values[i:j] for i, j in zip(ends[begin:end], ends[begin + 1:end + 1])]])
        yield _link_batch(links)
        links.clear()
    compare()
    yield _link_batch(links)


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _part_links(ids: np.ndarray, parts: np.ndarray, asks: np.ndarray, answers: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links of texts that ask with texts that answer, as long as they join two parts."""
    parts, sizes = parts.copy(), np.array([len(s) for s in sets])
    targets = np.flatnonzero(answers)
    if not len(targets):
        return
    shingles, owner = np.concatenate([sets[t] for t in targets]), np.repeat(np.arange(len(targets)), sizes[targets])
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    for text in np.flatnonzero(asks):
        begin, end = (np.searchsorted(shingles, sets[text], side) for side in ("left", "right"))
        hits = end - begin
        places = np.arange(hits.sum()) + np.repeat(begin - np.cumsum(hits) + hits, hits)
        shared = np.bincount(owner[places], minlength=len(targets))
        similar = targets[100 * shared >= SIMILAR_PERCENT * (sizes[text] + sizes[targets] - shared)]
        others, first = np.unique(parts[similar], return_index=True)
        for part, other in zip(others.tolist(), similar[first].tolist()):
            if part != parts[text]:
                yield int(ids[text]), int(ids[other])
                parts[parts == part] = parts[text]


def _star_edges(members: DataFrame, centres: DataFrame) -> DataFrame:
    """Distinct pairs of a member and the centre of its bucket.

    Sets whose sizes differ too much can't be similar enough and give no pair.
    """
    c = centres.select("bucket", F.col("doc_id").alias("centre"), F.col("n_shingles").alias("size"))
    small, large = F.least("n_shingles", "size"), F.greatest("n_shingles", "size")
    return (members.join(c, "bucket")
            .filter((F.col("doc_id") != F.col("centre")) & (100 * small >= SIMILAR_PERCENT * large))
            .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct())


def _similar(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """The edges whose two sets share 75 % of their union or more."""
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (edges.join(a, "a").join(b, "b").withColumn("shared", shared)
            .filter(100 * F.col("shared") >= SIMILAR_PERCENT * (F.size("x") + F.size("y") - F.col("shared")))
            .select("a", "b"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
