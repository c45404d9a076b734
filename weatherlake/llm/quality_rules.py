"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once.  Per language and source, mergeable quantile
sketches (KLL) of the measures give the middle half of its texts, and a text
far outside that range is rejected.  Fixed cutoffs would reject whole
languages with long words or sources with terse lines; these move with them.
The fewer texts a group has, the more its quartiles lean on its language's, and
those on the quartiles of all texts.  Both come from merged sketches, without
reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: With so many texts, a group's own quartiles weigh as much as those of the wider group.
EVEN_WEIGHT = 200
#: How far beyond the quartiles a text may lie, in widths of the middle half.
REACH = 6.0
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

#: Measure: expression, whether small values are bad too, and the allowance that always holds around the quartiles.
MEASURES = {
    "word_length": ("word_chars / n_words", True, 1.0),
    "symbols_per_word": ("n_symbols / n_words", False, 0.1),
    "repeated_line_share": ("n_dup_lines / n_lines", False, 0.4),
    "repeated_word_share": ("n_repeat_words / n_words", False, 0.3),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words lying in three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, reached = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, reached)
            reached = i + 3
    return covered


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            text = text or ""
            words = text.encode("utf-8", "surrogatepass").split()
            lines = [line for line in text.split("\n") if line.strip(SPACES)]
            rows.append((len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                         len(lines), len(lines) - len(set(lines)), _repeated_words(words)))
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(c, pa.int64()) for c in columns],
            ["doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
             "n_repeat_words"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols, lines and repetition of every text; a null text has none."""
    columns = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"),
                          F.col("text").cast("string"))
    return columns.mapInArrow(_measure, "doc_id long, lang string, source string, n_words long, word_chars long, "
                                        "n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")


def _fences(measured: DataFrame, even_weight: float) -> DataFrame:
    """Lowest and highest accepted value of each measure for every (lang, source)."""
    sketches = measured.filter("not base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(F.expr(e)).alias(m) for m, (e, *_) in MEASURES.items()))
    sketches = stored(sketches, "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.agg(*merged)
    own, lang, every = (d.select(*[c for c in ("lang", "source") if c in d.columns],
                                 F.struct("n", *MEASURES).alias(name))
                        for d, name in ((sketches, "own"), (by_lang, "by_lang"), (overall, "overall")))
    groups = (own.join(lang.withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left")
              .withColumn("one", F.lit(1)).join(every.withColumn("one", F.lit(1)), "one"))
    return stored(groups.select("lang", "source", *(c for m in MEASURES for c in _fence(m, even_weight))), "quality-fences")


def _quartile(measure: str, share: float, even_weight: float) -> Column:
    """A group's quartile, drawn towards its language's and that of all texts by how few texts it rests on."""
    value = F.kll_sketch_get_quantile_double(F.col(f"overall.{measure}"), F.lit(share))
    for group in ("by_lang", "own"):
        weight = F.col(f"{group}.n") / (F.col(f"{group}.n") + even_weight)
        value = weight * F.kll_sketch_get_quantile_double(F.col(f"{group}.{measure}"), F.lit(share)) + (1 - weight) * value
    return value


def _fence(measure: str, even_weight: float) -> list[Column]:
    _, both, allowance = MEASURES[measure]
    q1, q3 = (_quartile(measure, share, even_weight) for share in (0.25, 0.75))
    reach = F.greatest(F.lit(allowance), REACH * (q3 - q1))
    return [(q1 - reach if both else F.lit(float("-inf"))).alias(f"{measure}_low"), (q3 + reach).alias(f"{measure}_high")]


def apply_quality_rules(docs: DataFrame, even_weight: float = EVEN_WEIGHT) -> DataFrame:
    """One row per row of ``docs(doc_id, text, lang, source, ...)``: its counts, ``base_failed``, ``kept``, ``reasons``.

    A text fails the base rules with under 50 words or when more than half of
    its words lie in repeated three-word windows.  Other texts are kept when
    every measure lies within the range of their language and source;
    ``reasons`` lists the measures that don't.  Null languages and sources
    form groups of their own; null and empty texts fail the base rules;
    repeated rows are judged alike; an empty table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = stored(measure_texts(docs).withColumn("base_failed", failed), "text-measures")
    fences = _fences(measured, even_weight).withColumnsRenamed({"lang": "l", "source": "s"})
    outside = [F.when(~F.expr(e).between(F.col(f"{m}_low"), F.col(f"{m}_high")), F.lit(m))
               for m, (e, *_) in MEASURES.items()]
    reasons = F.when(F.col("base_failed"), F.array(F.lit("base"))).otherwise(F.array_compact(F.array(*outside)))
    return (measured.join(fences, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("reasons", reasons)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (F.size("reasons") == 0).alias("kept"), "reasons"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every stored document."""
    return apply_quality_rules(read_table(spark, folder, "documents"))
