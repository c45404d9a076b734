"""Prepares a document table for language-model training: filter, de-duplicate, decontaminate, mask, tokenize.

Every stage is ``(spark, docs, folder) -> DataFrame``; its result is stored and
read again as the next stage's documents.  All stages but the last return the
columns of the documents they get, whatever those are beside ``doc_id``,
``text``, ``lang`` and ``source``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weatherlake.llm import byte_pair_encoding, decontamination, near_duplicates, personal_data, quality_rules
from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; rows without one stay."""
    return docs.join(stored(ids.select("doc_id").filter("doc_id is not null").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; a repeated ``doc_id`` goes when any of its rows is rejected."""
    return _without(docs, quality_rules.apply_quality_rules(docs).filter("not kept"), "rejected-documents")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group, and one row of every repeated ``doc_id``."""
    groups = stored(near_duplicates.near_duplicate_groups(docs), "duplicate-groups")
    docs = _without(docs, groups.filter("not kept"), "near-duplicates")
    repeated = stored(groups.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return docs
    once = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return _without(docs, repeated, "repeated-rows").union(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no phrase of the benchmark stored in ``folder``."""
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.filter("n_hit > 0"), "contaminated-documents")


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_pair_encoding.RANK_FILE)
    return byte_pair_encoding.encode_texts(docs, ranks)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents stored in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
