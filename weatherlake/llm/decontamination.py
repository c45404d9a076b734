"""Benchmark passages in training documents, found through a distributed positional inverted index.

The index holds a posting (term, document, position) for every occurrence of a
benchmark term.  Shifting a posting back by the term's position in a benchmark
item gives the place where the item would begin; postings of several terms
that agree on that place are a partial match.  The search starts from the
rarest terms of each phrase, whose short lists leave few places, and then
intersects all other terms there.  Runs of agreeing terms are exact phrases;
agreeing but interrupted terms are proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

PHRASE_WORDS = 10
RAREST_TERMS = 2
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Closes every document in the index. No word holds this character.
END = "\x00"


def ascii_lower(text) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _split(text: Column) -> Column:
    """The text's words in order, none for null; an empty string may stand first or last."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN_WORDS)


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``(doc_id, position, term_id)`` of ``terms(term, term_id)`` in every document.

    Each document also has one posting with a null ``term_id``, whose position is its number of words.
    """
    words = _split(F.col("text"))
    texts = docs.select(F.col("doc_id").cast("long"), words.alias("words"))
    first, last = (F.element_at("words", i) == "" for i in (1, -1))
    blank = first.cast("int") + ((F.size("words") > 1) & last).cast("int")
    tokens = (texts.select("doc_id", blank.alias("blank"), F.posexplode(F.concat("words", F.array(F.lit(END)))))
              .toDF("doc_id", "blank", "position", "word").withColumn("key", F.lower("word")))
    end = terms.sparkSession.range(1).select(F.lit(END).alias("term"), F.lit(None).cast("long").alias("term_id"))
    keys = stored(terms.union(end).withColumn("key", F.lower("term")), "index-terms")
    # Full lower-casing finds the term, which the word must also equal with only A-Z lowered.
    ascii_word = F.octet_length("word") == F.char_length("word")
    same = F.col("term_id").isNull() | F.when(ascii_word, F.col("key") == F.col("term")).otherwise(ascii_lower(F.col("word")) == F.col("term"))
    position = F.when(F.col("term_id").isNull(), F.col("position") - F.col("blank")).otherwise(F.col("position"))
    return stored(tokens.join(keys, "key").filter(same).select("doc_id", position.alias("position"), "term_id"), "postings")


def item_texts(items: DataFrame) -> DataFrame:
    """``(name, item_id, words)`` of every benchmark item, with a hash of its words as ``item_id``.

    So items need no id of their own to be found, and different texts under one id stay apart.
    """
    words = F.array_remove(_split(F.col("text")), "")
    return items.select(F.col("item_id").cast("string").alias("name"), F.xxhash64(words).alias("item_id"), words.alias("words"))


def item_terms(texts: DataFrame) -> DataFrame:
    """``(item_id, item_position, term, n)`` for every word of every item; n is the item's word count."""
    words = (texts.filter("size(words) > 0").select("item_id", F.size("words").alias("n"), F.posexplode("words"))
             .toDF("item_id", "n", "item_position", "word").withColumn("term", ascii_lower(F.col("word"))).drop("word"))
    return stored(words.withColumn("term_id", F.xxhash64("term")).distinct(), "item-terms")


def _rarest(items: DataFrame, postings: DataFrame) -> DataFrame:
    """The item positions that are among the rarest terms of any phrase they lie in."""
    counts = stored(postings.groupBy("term_id").agg(F.count(F.lit(1)).alias("frequency")), "term-counts")
    phrase = F.explode(F.sequence(F.greatest(F.lit(0), F.col("item_position") - PHRASE_WORDS + 1),
                                  F.least("item_position", F.greatest(F.lit(0), F.col("n") - PHRASE_WORDS))))
    in_phrases = items.join(counts, "term_id", "left").na.fill(0, ["frequency"]).withColumn("phrase", phrase)
    rank = F.row_number().over(Window.partitionBy("item_id", "phrase").orderBy("frequency", "item_position"))
    chosen = in_phrases.withColumn("rank", rank).filter(F.col("rank") <= RAREST_TERMS)
    return stored(chosen.select("item_id", "item_position", "term_id", "n").distinct(), "rarest-terms")


def find_matches(postings: DataFrame, items: DataFrame) -> DataFrame:
    """Places where an item's terms stand in a document: ``(doc_id, item_id, begin, matched, n)``.

    ``begin`` is the document position of the item's first word and
    ``matched`` the sorted item positions whose terms are in place.
    """
    rare = _rarest(items, postings)
    place = [F.col("doc_id"), F.col("item_id"), (F.col("position") - F.col("item_position")).alias("begin")]
    hits = postings.join(rare, "term_id").select(*place, "item_position", "n")
    needed = F.least(F.lit(RAREST_TERMS), F.col("n"))
    places = stored(hits.groupBy("doc_id", "item_id", "begin", "n").agg(F.count(F.lit(1)).alias("met"))
                    .filter(F.col("met") >= needed).select("doc_id", "item_id", "begin"), "candidate-places")
    docs = stored(places.select("doc_id").distinct(), "candidate-documents")
    near = postings.join(docs, "doc_id", "left_semi")
    wanted = places.join(items, "item_id").withColumn("position", F.col("begin") + F.col("item_position"))
    return (near.join(wanted, ["doc_id", "position", "term_id"])
            .groupBy("doc_id", "item_id", "begin", "n")
            .agg(F.sort_array(F.collect_set("item_position")).alias("matched")))


def phrase_hits(matches: DataFrame) -> DataFrame:
    """Exact phrases ``(doc_id, item_id, first, last)``: runs of ten or more words in place, or a whole shorter item."""
    runs = (matches.select("doc_id", "item_id", "begin", "n", F.posexplode("matched"))
            .groupBy("doc_id", "item_id", "begin", "n", (F.col("col") - F.col("pos")).alias("run"))
            .agg(F.min("col").alias("from"), F.max("col").alias("to")))
    long_enough = F.col("to") - F.col("from") + 1 >= F.least(F.lit(PHRASE_WORDS), F.col("n"))
    return runs.filter(long_enough).select("doc_id", "item_id", (F.col("begin") + F.col("from")).alias("first"),
                                           (F.col("begin") + F.col("to")).alias("last"))


def proximity_hits(matches: DataFrame, share: float = 0.8) -> DataFrame:
    """Items of which at least ``share`` of the words stand in place, interrupted or not: near-verbatim leaks."""
    return (matches.withColumn("share", F.size("matched") / F.col("n")).filter(F.col("share") >= share)
            .select("doc_id", "item_id", "begin", "share"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, how many lie in benchmark phrases, and which items those come from.

    A phrase is ten consecutive words of an item, or all words of a shorter
    one; an item without words (or null) matches nothing.  ``near_items`` are
    those of which most words stand in place, with or without a whole phrase.
    An item without an id counts but isn't named.  A null or empty text is clean.  Rows with the same ``doc_id`` share their findings; a row
    without one is counted but can't be matched.  Repeated items count once.
    """
    texts = item_texts(items)
    terms = item_terms(texts)
    index = build_index(docs, terms.select("term", "term_id").distinct())
    matches = stored(find_matches(index.filter("term_id is not null"), terms), "item-matches")
    hits = stored(phrase_hits(matches), "phrase-hits")
    covered = (hits.select("doc_id", F.explode(F.sequence("first", "last")).alias("position")).distinct()
               .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit")))
    kinds = hits.select("doc_id", "item_id", F.lit("items").alias("kind")).union(
        proximity_hits(matches).select("doc_id", "item_id", F.lit("near_items"))).distinct()
    named = kinds.join(texts.select("item_id", "name").distinct(), "item_id").groupBy("doc_id").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("kind") == k, F.col("name")))).alias(k) for k in ("items", "near_items")])
    findings = stored(named.join(covered, "doc_id", "left"), "findings")
    sizes = index.filter("term_id is null").select("doc_id", F.col("position").cast("long").alias("n_words"))
    return (sizes.join(findings, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    *[F.coalesce(k, F.array().cast("array<string>")).alias(k) for k in ("items", "near_items")]))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every stored document by the stored benchmark, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
