"""Personal data in texts, and the words that give it away.

Patterns find mail addresses, network addresses, card numbers and phone numbers. These
are the protected entities. Masking them is not enough where a name always stands beside
the same address: from the whole corpus, the share of a word's texts in which it stands
beside one entity is estimated, and the information that this gives about the entity
(pointwise, in bits). A word whose share reaches ``GENERALISE`` is replaced by a general
term; from ``REMOVE`` on it is removed. This holds in all texts, as the word gives most away
where the entity is not named.

Only different texts count, so that copies of a text, however many, are no evidence. All
steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import match_keys, pick, read, stored
from rankwatch.llm.spans import NO_SPANS, between, listed, located, masked, matches, ordered

# Mail and network addresses start at the start of a run of their characters or where the last match
# ended; any later start in the run would fail as well, and trying them all takes quadratic time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap test that every text with a match passes.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
KINDS = (*PATTERNS, "general", "remove")

AROUND = 80
TERM = r"\p{L}{2,}+"
MIN_TEXTS = 5
MIN_BITS = 3.0
GENERALISE = 0.5
REMOVE = 0.9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def weigh(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(number), ""), weigh)
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def checked(kind: str, values: Column) -> Column:
    """For each match of a kind, whether it is one."""
    return F.transform(values, lambda value: valid(kind, value))


def valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|\z)){4}\z")
    length = F.char_length(digits(value))
    if kind == "card":
        return F.when(length.between(14, 19), luhn(digits(value))).otherwise(False)
    return length.between(10, 15) if kind == "phone" else F.lit(True)


def with_personal_data(documents: DataFrame, text_col: str = "text", to: str = "personal") -> DataFrame:
    """Add the spans of personal data, by start and kind; a null text has none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.expr("cast(array() as array<string>)")
    found = documents.withColumns({
        f"_{kind}": F.when(text.contains("@") if kind == "email" else text.rlike(HINTS[kind]), matches(text, pattern)).otherwise(none)
        for kind, pattern in PATTERNS.items()
    })
    spans = [
        located(kind, F.col(f"_{kind}"), between(text, pattern, F.col(f"_{kind}")), checked(kind, F.col(f"_{kind}")))
        for kind, pattern in PATTERNS.items()
    ]
    return found.withColumn(to, ordered(F.concat(*spans), KINDS)).drop(*(f"_{kind}" for kind in PATTERNS))


def neighbours(text: Column, spans: Column) -> Column:
    """Distinct pairs of an entity and a word around it."""
    def around(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        entity = F.xxhash64(span["kind"], F.when(span["kind"] == "email", F.lower(value)).otherwise(digits(value)))
        from_ = F.greatest(span["start"] - AROUND, F.lit(0))
        before, after = F.substring(text, from_ + 1, span["start"] - from_), F.substring(text, span["end"] + 1, F.lit(AROUND))
        # Words at the outer edge may be cut off and are left out.
        before = F.when(from_ > 0, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
        after = F.when(F.char_length(after) == AROUND, F.regexp_replace(after, r"\p{L}+\z", "")).otherwise(after)
        words = F.concat(matches(before, TERM), matches(after, TERM))
        return F.transform(words, lambda w: F.struct(entity.alias("entity"), F.lower(w).alias("term")))

    return F.array_distinct(F.flatten(F.transform(spans, around)))


def revealing_terms(scanned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words that give an entity away, and where words that might do so occur.

    The first table has ``entity``, ``term``, ``share`` and ``bits``, the second ``row``,
    ``word`` as written there and ``term``. ``scanned`` has all texts, each with its
    ``row``, ``digest`` and words around entities. A word is looked up in the corpus only if
    the texts that have it beside some entity do not already rule it out.
    """
    beside = scanned.select("digest", F.explode("terms").alias("t")).select("digest", "t.entity", "t.term")
    different = F.countDistinct("digest")
    joint = beside.groupBy("entity", "term").agg(different.alias("together")).where(F.col("together") >= MIN_TEXTS)
    least = stored(beside.groupBy("term").agg(different.alias("least")).where(F.col("least") >= MIN_TEXTS), "words-beside")
    joint = stored(match_keys(joint, least, "term", "inner").where(F.col("together") >= GENERALISE * F.col("least")).drop("least"), "revealing-words")
    wanted = stored(joint.select("term").distinct(), "wanted-words")
    words = scanned.select("row", "digest", F.explode(F.array_distinct(matches(F.col("text"), TERM))).alias("word"))
    occurring = stored(match_keys(words.withColumn("term", F.lower("word")), wanted, "term", "left_semi"), "occurrences")
    used = occurring.groupBy("term").agg(different.alias("texts"))
    n = float(max(1, scanned.where(F.col("text").isNotNull()).select(different).first()[0]))
    at_entity = beside.groupBy("entity").agg(different.alias("mentions"))
    share = F.col("together") / F.col("texts")
    told = joint.join(used, "term").join(at_entity, "entity").select(
        "entity", "term", share.alias("share"), F.log2(share * n / F.col("mentions")).alias("bits"),
    ).where((F.col("share") >= GENERALISE) & (F.col("bits") >= MIN_BITS))
    return told, occurring.select("row", "word", "term")


def occurrences(kind: str, text: Column, words: Column) -> Column:
    """Spans of all places where one of the words stands as a whole word."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    spans = located(kind, found, F.split(text, pattern, -1), F.transform(found, lambda _: F.lit(True)))
    return F.when(F.size(words) > 0, spans).otherwise(F.expr(NO_SPANS))


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data and of words that give it away, one row per input row.

    Columns: the id and ``personal``, spans of kind ``email``, ``ip``, ``card``, ``phone``,
    ``general`` (a word to be replaced by a general one) and ``remove``. Null and empty
    texts have none; rows that repeat an id are looked at one by one.
    """
    found = with_personal_data(pick(documents, id=id_col, text=text_col))
    scanned = stored(found.select(
        F.monotonically_increasing_id().alias("row"), "id", "text", F.xxhash64("text").alias("digest"), "personal",
        F.when(F.size("personal") > 0, neighbours(F.col("text"), F.col("personal"))).alias("terms"),
    ), "personal-data")
    told, occurring = revealing_terms(scanned)
    told = stored(told.groupBy("term").agg(F.max("share").alias("share")), "told-words")
    listed_if = lambda condition: F.collect_list(F.when(condition, F.col("word")))
    marks = stored(match_keys(occurring, told, "term", "inner").groupBy("row").agg(
        listed_if(F.col("share") < REMOVE).alias("general"), listed_if(F.col("share") >= REMOVE).alias("remove"),
    ), "marks")
    words = F.concat(*(occurrences(kind, F.col("text"), F.col(kind)) for kind in ("general", "remove")))
    apart = F.filter(words, lambda w: ~F.exists("personal", lambda p: (p["start"] < w["end"]) & (w["start"] < p["end"])))
    extra = F.when(F.col("general").isNotNull(), apart).otherwise(F.expr(NO_SPANS))
    return match_keys(scanned.select("row", "id", "text", "personal"), marks, "row", "left").select(
        F.col("id").alias(id_col), ordered(F.concat("personal", extra), KINDS).alias("personal"),
    )


def mask_personal_data(text: Column, spans: Column) -> Column:
    """The text with entities named by kind, revealing words generalised or removed."""
    return masked(text, spans, lambda kind: F.when(kind == "remove", "").when(kind == "general", "[TERM]").otherwise(
        F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    ))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind, and all spans."""
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read(spark, tables_dir, "documents")).select(
        "doc_id", *(count(kind) for kind in PATTERNS),
        F.sha2(listed(F.filter("personal", lambda s: s["kind"].isin(*PATTERNS))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("personal")).alias("spans"),
    )
