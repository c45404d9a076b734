"""Secrets in texts: known forms, and strings that a battery of randomness tests can't tell from random ones.

A key or password is drawn at random from an alphabet; words, paths and serial
numbers are not.  For every long unbroken string the scan infers the encoding
(hexadecimal, base 32 or base 64) and tests its characters for a uniform
alphabet (chi-squared), for alternation between the alphabet's halves (runs)
and for dependence of neighbours (serial correlation).  A small p-value says
that the string is not random.  Which p-values are small enough is decided
over all strings of similar length at once by false-discovery control, since
short strings give weaker evidence than long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.llm.spans import add_apart, find_spans, per_document
from weatherlake.llm.storage import stored
from weatherlake.sources.tables import read_table

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "random"]
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"[0-9a-f]{24,}+",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
}
SIGNS = {"assign": "[:=]", "access": "AKIA", "hex": "[0-9][0-9a-f]{5}|[0-9a-f]{24}", "random": "[A-Za-z][0-9]|[0-9][A-Za-z]"}
ASSIGNED = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""

#: Encodings from narrow to wide: name, the characters of a string in it, and its alphabet in order.
ENCODINGS = [
    ("hex", "^[0-9a-f]+$", "0123456789abcdef"), ("upper_hex", "^[0-9A-F]+$", "0123456789ABCDEF"),
    ("base32", "^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), ("upper36", "^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("lower36", "^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", "^[A-Za-z0-9+/]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    ("base64url", "^[A-Za-z0-9_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"),
    ("any", "^[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
FALSE_DISCOVERY_RATE = 0.05
P_STEPS_PER_DECADE = 20


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by a logistic approximation good to 0.0002."""
    return 1 / (1 + F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z))))


def randomness(strings: DataFrame) -> DataFrame:
    """``strings(value, ...)`` with their ``encoding``, length ``n`` and ``p_value``.

    ``p_value`` is the chance that a random string of that encoding and length
    looks at least as regular in the most telling of the three tests, allowing
    for there being three.  Strings of no known encoding are left out.
    """
    body = F.regexp_replace("value", "=+$", "")
    encoding = F.coalesce(*(F.when(body.rlike(form), F.struct(F.lit(name).alias("name"), F.lit(letters).alias("letters")))
                            for name, form, letters in ENCODINGS))
    rows = strings.withColumns({"body": body, "code": encoding}).filter("code is not null and body != ''")
    letters, n = F.col("code.letters"), F.length("body").cast("double")
    size = F.length(letters).cast("double")
    squares = F.aggregate(F.sequence(F.lit(1), F.length(letters)), F.lit(0.0), lambda acc, i: acc + F.pow(
        n - F.length(F.replace("body", letters.substr(i, F.lit(1)), F.lit(""))), F.lit(2.0)))
    zero = F.struct(F.lit(-1.0).alias("last"), *(F.lit(0.0).alias(k) for k in ("runs", "high", "x", "xx", "xy")))

    def step(acc: Column, i: Column) -> Column:
        place = F.position(F.col("body").substr(i, F.lit(1)), letters).cast("double")
        first, half = acc["last"] < 0, size / 2
        turn = first | ((place > half) != (acc["last"] > half))
        return F.struct(place.alias("last"), (acc["runs"] + turn.cast("double")).alias("runs"),
                        (acc["high"] + (place > half).cast("double")).alias("high"), (acc["x"] + place).alias("x"),
                        (acc["xx"] + place * place).alias("xx"),
                        (acc["xy"] + F.when(first, 0.0).otherwise(place * acc["last"])).alias("xy"))

    sums = F.aggregate(F.sequence(F.lit(1), F.length("body")), zero, step)
    rows = rows.withColumns({"n": n, "size": size, "chi": squares * size / n - n, "s": sums})
    df = F.col("size") - 1
    chi_z = (F.pow(F.col("chi") / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / F.sqrt(2 / (9 * df))
    high, low = F.col("s.high"), F.col("n") - F.col("s.high")
    expected = 2 * high * low / F.col("n")
    spread = F.sqrt(F.greatest(expected * (expected - 1) / (F.col("n") - 1), F.lit(1e-9)))
    mean = F.col("s.x") / F.col("n")
    variance = F.greatest(F.col("s.xx") / F.col("n") - mean * mean, F.lit(1e-9))
    serial_z = (F.col("s.xy") / (F.col("n") - 1) - mean * mean) / variance * F.sqrt("n")
    p = F.least(_tail(chi_z), 2 * _tail(F.abs(F.col("s.runs") - expected - 1) / spread), 2 * _tail(F.abs(serial_z)))
    p = F.when(F.col("n") > 1, F.least(F.lit(1.0), 3 * p)).otherwise(1.0)
    return rows.withColumns({"p_value": p, "encoding": F.col("code.name")}).drop("body", "code", "size", "chi", "s")


def regular_limits(tested: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Per length band (powers of two), the largest p-value at which a string is declared not random.

    This is the Benjamini-Hochberg limit, read off a histogram of p-values.
    """
    step = F.floor(-F.log10(F.greatest("p_value", F.lit(1e-300))) * P_STEPS_PER_DECADE)
    bins = stored(tested.groupBy("band", step.alias("step")).agg(F.count(F.lit(1)).alias("n")), "p-value-bins")
    upper = F.pow(F.lit(10.0), -F.col("step") / P_STEPS_PER_DECADE)
    rank = F.sum("n").over(Window.partitionBy("band").orderBy(F.desc("step")))
    total = F.sum("n").over(Window.partitionBy("band"))
    return (bins.withColumns({"upper": upper, "rank": rank, "total": total})
            .filter(F.col("upper") <= rate * F.col("rank") / F.col("total")).groupBy("band").agg(F.max("upper").alias("limit")))


def secret_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, kind, begin, end, base)`` of secrets in ``docs(doc_id, text, ...)``.

    ``base`` spans have a known form: a value assigned to a telling name, an
    access key or a long hexadecimal string.  ``random`` spans are other strings
    with a letter beside a digit that pass as random and overlap no base span.  Null
    and empty texts hold none; an empty table gives no rows.
    """
    found = find_spans(docs, PATTERNS, SIGNS)
    base = (F.when(F.col("kind") == "assign", F.length(F.regexp_extract("value", ASSIGNED, 1)) >= 6)
            .when(F.col("kind") == "access", F.length("value") >= 20).otherwise(F.col("kind") == "hex"))
    mixed = F.col("value").rlike(SIGNS["random"])
    found = stored(found.withColumn("base", base).filter(F.col("base") | ((F.col("kind") == "random") & mixed))
                   .drop("before", "after"), "secret-candidates")
    tested = randomness(found.filter("not base")).withColumn("band", F.floor(F.log2("n")))
    tested = stored(tested, "tested-strings")
    limits = regular_limits(tested)
    added = tested.join(limits, "band", "left").filter(F.col("p_value") > F.coalesce("limit", F.lit(0.0)))
    return add_apart(found.filter("base"), added)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every stored document."""
    docs = read_table(spark, folder, "documents")
    found = per_document(docs, secret_spans(docs), BASE_KINDS, KINDS)
    return found.select("doc_id", *(f"n_{k}" for k in BASE_KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
