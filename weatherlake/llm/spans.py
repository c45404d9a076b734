"""Matches of patterns in texts, with their places, using Spark's own regular expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


def find_spans(docs: DataFrame, patterns: dict[str, str], signs: dict[str, str]) -> DataFrame:
    """``(doc_id, kind, begin, end, value, before, after)`` for every match of each kind's pattern, leftmost first.

    Places count code points and ``end`` is exclusive.  ``before`` and
    ``after`` hold up to 40 characters on either side, up to the kind's next
    match.  Cutting the text at the matches gives the lengths between them, so
    places are running sums.  ``signs`` holds a quick pattern per kind that any
    text with a match contains; others are passed over.  A null text has no
    matches.
    """
    text = F.col("text")
    cuts = F.array(*(F.when(text.rlike(signs[kind]) & text.rlike(p), F.struct(F.lit(kind).alias("kind"), F.split(text, p, -1).alias("gaps"),
                                                    F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("hits")))
                     for kind, p in patterns.items()))
    found = (docs.select(F.col("doc_id").cast("long"), text.cast("string").alias("text"))
             .select("doc_id", F.explode(F.array_compact(cuts)).alias("c")).select("doc_id", "c.*"))
    lengths = F.zip_with(F.slice("gaps", 1, F.size("hits")), "hits", lambda g, h: F.struct(F.length(g).alias("g"),
                                                                                          F.length(h).alias("h")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("begins"))
    begins = F.aggregate(lengths, start, lambda acc, x: F.struct(
        (acc["at"] + x["g"] + x["h"]).alias("at"), F.array_append(acc["begins"], acc["at"] + x["g"]).alias("begins")),
        lambda acc: acc["begins"])
    after = F.slice("gaps", 2, F.size("hits"))
    rows = found.select("doc_id", "kind", F.inline(F.arrays_zip(begins.alias("begin"), F.col("hits").alias("value"),
                                                                F.col("gaps").alias("before"), after.alias("after"))))
    return rows.filter("begin is not null").select(
        "doc_id", "kind", "begin", (F.col("begin") + F.length("value")).alias("end"), "value",
        F.right("before", F.lit(CONTEXT_CHARS)).alias("before"), F.left("after", F.lit(CONTEXT_CHARS)).alias("after"))


def add_apart(known: DataFrame, added: DataFrame) -> DataFrame:
    """``known`` spans and those ``added`` ones that overlap none of them, as ``(doc_id, kind, begin, end, base)``.

    A text's spans are gone through in order of place, not compared with each other.
    """
    columns = ["doc_id", "kind", "begin", "end", "base"]
    spans = known.select(*columns, F.lit(True).alias("known")).union(added.select(*columns, F.lit(False)))
    text = Window.partitionBy("doc_id")
    reached = F.max(F.when(F.col("known"), F.col("end"))).over(text.orderBy("begin"))
    following = F.min(F.when(F.col("known"), F.col("begin"))).over(text.orderBy(F.desc("begin")))
    spans = spans.withColumns({"reached": reached, "following": following})
    apart = ~(F.coalesce(F.col("reached") > F.col("begin"), F.lit(False)) | F.coalesce(F.col("following") < F.col("end"), F.lit(False)))
    return spans.filter(F.col("known") | apart).select(columns)


def span_list(spans: Column, kinds: list[str]) -> Column:
    """``kind:begin:end`` of distinct spans, by begin and then by the order of ``kinds``, joined with commas."""
    order = F.transform(spans, lambda s: F.struct(s["begin"].alias("b"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("k"),
                                                  s["end"].alias("e"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(F.array_distinct(order)),
                                    lambda s: F.concat_ws(":", s["kind"], s["b"], s["e"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def per_document(docs: DataFrame, spans: DataFrame, counted: list[str], kinds: list[str]) -> DataFrame:
    """One row per row of ``docs`` with its counts of base spans per kind and its lists of base and of all spans.

    ``spans`` has ``doc_id, kind, begin, end, base``.  Rows with the same
    ``doc_id``, null included, share their spans.
    """
    found = spans.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("kind", "begin", "end", "base")).alias("found"))
    found = F.coalesce("found", F.array().cast("array<struct<kind:string,begin:int,end:int,base:boolean>>")), found
    base = F.filter(found[0], lambda s: s["base"])
    return (docs.select(F.col("doc_id").cast("long")).join(found[1], F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", *(_count(base, kind).alias(f"n_{kind}") for kind in counted),
                    span_list(base, kinds).alias("base_spans"), span_list(found[0], kinds).alias("spans")))
