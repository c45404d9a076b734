"""Personal data in texts: labelers vote on candidate spans, and a classifier learns from their weighted votes.

Strict patterns give spans that always count.  Looser patterns propose further
candidates.  Three labelers vote on each for, against or not at all: its form,
known parts of such values, and the words around it.  No labels exist, so
expectation-maximisation estimates from agreement alone how each labeler votes
on personal data and on other values, per vote pattern and not per span.  A logistic
regression trained on the resulting probabilities decides on all candidates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlake.llm.spans import add_apart, find_spans, per_document
from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "local_phone", "masked_email", "national_id"]

# A match may begin where the last one ended or where its first run of characters begins; starting inside such a run
# can't succeed where its beginning fails, and trying would take quadratic time on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "local_phone": r"(?<![0-9+)(.-])(?<!\+[0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "masked_email": r"(?i)\b[a-z0-9][a-z0-9._%+-]{0,63}\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,63}(?:\x20?[\[(]dot[\])]\x20?[a-z0-9-]{1,63}){1,4}",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}

SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]", "local_phone": "[0-9][\x20.-][0-9]",
         "masked_email": r"[\[(][aA][tT][\])]", "national_id": "[0-9]-[0-9]"}

#: Ways of writing that leave little doubt.
CLEAR_FORMS = {"local_phone": r"^\([0-9]{3}\)\x20[0-9]{3}-[0-9]{4}$", "masked_email": r"(?i)[\[(]dot[\])]"}
#: Value parts that real addresses and numbers have: common top-level domains, and first digits that are given out.
KNOWN_PARTS = {"masked_email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "local_phone": r"^\(?[2-9]", "national_id": r"^(?!000|666|9)"}
#: Words near a value that say what it is, and words right before it that say it is a code of another sort.
CUES = r"(?i)\b(e-?mail|contact|write|phone|tel|call|mobile|fax|ssn|social|id)\b"
CODES = (r"(?i)\b(sku|part|order|item|model|serial|version|release|invoice|article|lot|batch|case|ticket|catalogue|isbn)"
         r"\b[^A-Za-z]*(?:(?:no|nr|number|id|code)\b[^A-Za-z]*)?$")
LABELERS = ["form", "parts", "cue"]
#: Chances of each vote on personal data and on other values, before anything is learned.
FIRST_RATES = {"for": (0.7, 0.15), "against": (0.05, 0.5), "none": (0.25, 0.35)}
#: As many imagined spans of either sort keep the first rates in force until there are more real ones.
IMAGINED = 20
EM_STEPS = 8


def _passes_luhn(digits: Column) -> Column:
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + _luhn_digit(digits, i))
    return total % 10 == 0


def _luhn_digit(digits: Column, i: Column) -> Column:
    digit = digits.substr(i, F.lit(1)).cast("int")
    doubled = digit * 2
    return F.when((F.length(digits) - i) % 2 == 0, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))


def _base_valid() -> Column:
    """Whether a match of a base kind holds: parts up to 255, a card's length and check digit, a phone's length."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
    kind = F.col("kind")
    card = F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    return (F.when(kind == "email", True).when(kind == "ip", F.col("value").rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", card).when(kind == "phone", F.length(digits).between(9, 15)).otherwise(False))


def _votes(spans: DataFrame) -> DataFrame:
    """Every labeler's vote on loose candidates: ``for``, ``against`` or ``none``."""
    def matches(patterns: dict[str, str]) -> Column:
        return F.coalesce(*(F.when(F.col("kind") == kind, F.col("value").rlike(p)) for kind, p in patterns.items()))

    return spans.withColumns({
        "form": F.when(matches(CLEAR_FORMS), "for").otherwise("none"),
        "parts": F.when(matches(KNOWN_PARTS), "for").otherwise("against"),
        "cue": F.when(F.col("before").rlike(CODES), "against")
        .when(F.concat_ws(" ", "before", "after").rlike(CUES), "for").otherwise("none"),
    })


def _probability(prior: float, rates: dict[str, dict[str, tuple[float, float]]]) -> Column:
    """Probability that a span is personal data, given its votes and how often each labeler votes so if it is and if not."""
    yes, no = F.lit(prior), F.lit(1 - prior)
    for labeler, chances in rates.items():
        chance = F.create_map(*(F.lit(x) for vote, (hit, slip) in chances.items() for x in (vote, F.struct(F.lit(hit), F.lit(slip)))))
        yes, no = yes * chance[F.col(labeler)]["col1"], no * chance[F.col(labeler)]["col2"]
    return yes / (yes + no)


def estimate_votes(patterns: DataFrame) -> DataFrame:
    """``patterns(form, parts, cue, n)`` with the ``probability`` that expectation-maximisation gives each vote pattern."""
    prior, rates = 0.5, {labeler: FIRST_RATES for labeler in LABELERS}
    for _ in range(EM_STEPS):
        p, n = F.col("p"), F.col("n")
        shares = [F.sum(n * p).alias("yes"), F.sum(n * (1 - p)).alias("no")]
        votes = patterns.withColumn("p", _probability(prior, rates)).select("n", "p", F.explode(F.array(*(
            F.struct(F.lit(v).alias("labeler"), F.col(v).alias("vote")) for v in LABELERS))).alias("v"))
        sums = {(r.labeler, r.vote): r for r in votes.groupBy("v.labeler", "v.vote").agg(*shares).collect()}
        if not sums:
            break
        # Every labeler votes once on each span, so the votes of one add up to all spans.
        every = {side: sum(r[side] for (labeler, _), r in sums.items() if labeler == LABELERS[0]) for side in ("yes", "no")}
        prior = (every["yes"] + IMAGINED) / (every["yes"] + every["no"] + 2 * IMAGINED)
        rates = {v: {vote: tuple(
            ((sums[v, vote][side] if (v, vote) in sums else 0.0) + IMAGINED * first) / (every[side] + IMAGINED)
            for side, first in zip(("yes", "no"), chances)) for vote, chances in FIRST_RATES.items()} for v in LABELERS}
    return patterns.withColumn("probability", _probability(prior, rates))


def _features() -> list[Column]:
    return [(F.col(v) == vote).cast("double").alias(f"{v}_{vote}") for v in LABELERS for vote in ("for", "against")]


def train_classifier(patterns: DataFrame) -> Column:
    """A logistic score over votes, above 0 for personal data, trained on every vote pattern's probability."""
    judged = estimate_votes(patterns).select("n", "probability", *_features())
    both = judged.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0)))).withColumn(
        "weight", F.col("n") * F.abs(1 - F.col("label") - F.col("probability")))
    names = [f"{v}_{vote}" for v in LABELERS for vote in ("for", "against")]
    rows = stored(VectorAssembler(inputCols=names, outputCol="features").transform(both)
                  .filter("weight > 0").select("features", "label", "weight").coalesce(1), "span-votes")
    if rows.isEmpty():
        return F.lit(-1.0)
    model = LogisticRegression(weightCol="weight", regParam=0.001, standardization=False, maxIter=15).fit(rows)
    return sum((c * float(w) for c, w in zip(_features(), model.coefficients)), F.lit(float(model.intercept)))


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, kind, begin, end, base)`` of personal data in ``docs(doc_id, text, ...)``.

    ``base`` spans match a strict pattern and always count; others are looser
    candidates that the classifier accepts and that overlap no base span.
    Null and empty texts hold none; an empty table gives no rows.
    """
    strict = F.col("kind").isin(BASE_KINDS)
    candidates = find_spans(docs, PATTERNS, SIGNS).withColumn("base", _base_valid()).filter(F.col("base") | ~strict)
    spans = stored(_votes(candidates).drop("value", "before", "after"), "personal-data-candidates")
    loose = spans.filter(~strict)
    patterns = stored(loose.groupBy(*LABELERS).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    return add_apart(spans.filter("base"), loose.filter(train_classifier(patterns) > 0))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every personal-data span of ``text`` replaced by its kind in angle brackets; all columns stay.

    Spans belong to a text and not only to a ``doc_id``, which may be null or repeat.
    """
    key = F.xxhash64("doc_id", "text")
    spans = personal_data_spans(docs.select(key.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("key")).agg(
        F.array_sort(F.collect_set(F.struct("begin", "end", "kind"))).alias("spans"))
    spans = stored(spans, "masked-spans")
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    text = F.col("row.text")

    def step(acc: Column, s: Column) -> Column:
        more = F.concat(acc["out"], text.substr(acc["at"] + 1, F.greatest(s["begin"] - acc["at"], F.lit(0))),
                        F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["begin"] < acc["at"], acc).otherwise(F.struct(more.alias("out"), s["end"].alias("at")))

    masked = F.aggregate("spans", start, step, lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text))))
    joined = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row")).join(spans, "key", "left")
    return joined.select(*(F.when(F.col("spans").isNull(), text).otherwise(masked).alias("text") if c == "text"
                           else F.col(f"row.{c}") for c in docs.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    docs = read_table(spark, folder, "documents")
    found = per_document(docs, personal_data_spans(docs), BASE_KINDS, KINDS)
    return found.select("doc_id", *(f"n_{k}" for k in BASE_KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
