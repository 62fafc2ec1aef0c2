"""Credentials in texts: known forms, and strings too random to be words.

Three patterns find assigned secrets, access keys and long hexadecimal strings. A
battery of tests then judges every other long string of letters and digits, by the
alphabet of its likely encoding (hexadecimal, base 32 or base 64):

  * chi-squared: how evenly the string uses its alphabet;
  * runs: how often letters, capitals and digits take turns;
  * serial correlation: how far a character depends on the one before.

Each test gives a score for "more random than written text of this length can be". The
scores are combined, and a cut-off per length class keeps the expected share of false
findings below ``FALSE_SHARE`` (Benjamini and Hochberg's rule over all strings of the
corpus). Short strings need clearer evidence, as their scores vary more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankwatch.llm.common import pick, read
from rankwatch.llm.spans import between, listed, located, masked, matches, ordered

ASSIGN = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")

FALSE_SHARE = 0.01
SCORE_STEP = 0.25
# What written text looks like in each alphabet: squared deviation from even use per
# character, share of places where the character class changes, and serial correlation.
TEXT_DEVIATION = {16: 1.0, 32: 1.5, 64: 2.0}
TEXT_CHANGES = 0.12
TEXT_CORRELATION = 0.35


def randomness(string: Column) -> Column:
    """Combined score of the three tests; higher means more random than written text."""
    body = F.regexp_replace(string, "=+$", "")
    # Strings of a single character or of padding only have nothing to test.
    body = F.when(F.char_length(body) > 1, body)
    n = F.char_length(body).cast("double")
    size = F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(body.rlike("^[A-Z2-7]+$"), 32.0).otherwise(64.0)
    deviation = F.when(size == 16, TEXT_DEVIATION[16]).when(size == 32, TEXT_DEVIATION[32]).otherwise(TEXT_DEVIATION[64])

    chars = F.split(body, "")
    squares = F.aggregate(
        F.array_distinct(chars), F.lit(0.0),
        lambda total, c: total + F.pow(n - F.char_length(F.replace(body, c, F.lit(""))), F.lit(2.0)),
    )
    chi = squares * size / n - n
    chi_score = (size - 1 + n * deviation - chi) / F.sqrt(2 * (size - 1) + 4 * n * deviation)

    classes = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        body, "[0-9]", "0"), "[a-z]", "a"), "[A-Z]", "A"), "+/_-=", "-----")
    changes = F.char_length(body) - F.char_length(F.regexp_replace(classes, r"(.)\1+", "$1"))
    changes = n - 1 - changes
    runs_score = (changes - (n - 1) * TEXT_CHANGES) / F.sqrt((n - 1) * TEXT_CHANGES * (1 - TEXT_CHANGES))

    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    # Sums without the mean inside, which would be computed anew for every character.
    total = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c)
    spread = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c * c) - total * total / n
    products = F.aggregate(
        F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * b),
        F.lit(0.0), lambda a, c: a + c,
    )
    ends = F.ascii(body) + F.ascii(F.right(body, F.lit(1)))
    lagged = products - total / n * (2 * total - ends) + (n - 1) * (total / n) * (total / n)
    serial_score = (TEXT_CORRELATION - F.abs(F.when(spread > 1e-3, lagged / spread).otherwise(1.0))) * F.sqrt(n)
    return (chi_score + runs_score + serial_score) / math.sqrt(3)


def length_class(string: Column) -> Column:
    return F.floor(F.log2(F.char_length(string))).cast("int")


def random_cutoffs(documents: DataFrame, text_col: str = "text", false_share: float = FALSE_SHARE) -> dict[int, float]:
    """Lowest score that counts as random, per length class, from all strings of the corpus.

    Scores are counted in steps, so the result is a few rows whatever the input.
    """
    strings = pick(documents, text=text_col).select(F.explode(matches(F.col("text"), RANDOM)).alias("string"))
    scored = strings.select(
        length_class(F.col("string")).alias("length"),
        F.least(F.greatest(F.floor(randomness(F.col("string")) / SCORE_STEP), F.lit(-40)), F.lit(160)).alias("bin"),
    )
    counts = scored.groupBy("length", "bin").agg(F.count(F.lit(1)).alias("n"))
    by_length = Window.partitionBy("length")
    score = F.col("bin") * SCORE_STEP
    # Upper bound of the normal tail; scores up to 1 are never evidence.
    tail = F.when(score > 1, F.exp(-score * score / 2) / (score * math.sqrt(2 * math.pi))).otherwise(0.5)
    kept = counts.select(
        "length", score.alias("score"), tail.alias("tail"), F.sum("n").over(by_length).alias("all"),
        F.sum("n").over(by_length.orderBy(F.desc("bin"))).alias("at_least"),
    ).where(F.col("tail") * F.col("all") <= false_share * F.col("at_least"))
    return {r["length"]: r["cutoff"] for r in kept.groupBy("length").agg(F.min("score").alias("cutoff")).collect()}


def with_secrets(documents: DataFrame, cutoffs: dict[int, float], text_col: str = "text", to: str = "secrets") -> DataFrame:
    """Add the array of secret spans (``kind``, ``start``, ``end``) by start and kind.

    A null or empty text has none. Strings that a known form covers whole are not
    reported again as random.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = documents.withColumns({
        "_assign": matches(text, ASSIGN), "_access": matches(text, ACCESS), "_hex": matches(text, HEX), "_random": matches(text, RANDOM),
    })
    found = found.withColumns({
        "_values": F.when(F.size("_assign") > 0, matches(text, ASSIGN, 2)).otherwise(F.expr("cast(array() as array<string>)")),
        "_valid": F.transform("_random", lambda s: F.coalesce(randomness(s) >= cutoff_of(s, cutoffs), F.lit(False))),
    })
    yes = lambda column: F.transform(column, lambda _: F.lit(True))
    known = F.concat(
        located("assign", F.col("_assign"), between(text, ASSIGN, F.col("_assign")), F.transform("_values", lambda v: F.char_length(v) >= 8)),
        located("access", F.col("_access"), between(text, ACCESS, F.col("_access")), yes("_access")),
        located("hex", F.col("_hex"), between(text, HEX, F.col("_hex")), yes("_hex")),
    )
    odd = F.when(F.exists("_valid", lambda v: v), located("random", F.col("_random"), between(text, RANDOM, F.col("_random")), F.col("_valid")))
    found = found.withColumns({"_known": known, "_odd": F.coalesce(odd, F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)"))})
    new = F.filter("_odd", lambda r: ~F.exists("_known", lambda k: (k["start"] <= r["start"]) & (r["end"] <= k["end"])))
    return found.withColumn(to, ordered(F.concat("_known", new), KINDS)).drop(
        "_assign", "_access", "_hex", "_random", "_values", "_valid", "_known", "_odd"
    )


def cutoff_of(string: Column, cutoffs: dict[int, float]) -> Column:
    """The cut-off of a string's length class; classes without one accept nothing."""
    out = F.lit(math.inf)
    for length, cutoff in cutoffs.items():
        out = F.when(length_class(string) == length, cutoff).otherwise(out)
    return out


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """Secret spans of every text: the id column and ``secrets``, one row per input row."""
    rows = pick(documents, id_col, text=text_col)
    return with_secrets(rows, random_cutoffs(rows, false_share=false_share)).drop("text")


def redact_secrets(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with every secret in the text replaced by ``[SECRET]``; null texts stay null."""
    found = with_secrets(documents, random_cutoffs(documents, text_col), text_col, "_secrets")
    return found.withColumn(text_col, masked(F.col(text_col), F.col("_secrets"), lambda kind: F.lit("[SECRET]"))).drop("_secrets")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
