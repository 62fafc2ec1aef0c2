"""Language of whole texts: the language family first, then the language within it.

Texts become counts of hashed byte trigrams. Linear support vector machines first tell
families apart, then, one machine for each pair, the closely related languages within the
chosen family. The machines are trained on the driver from at most about
``SAMPLE_PER_LANGUAGE`` labelled texts per language and broadcast as one small matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwatch.llm.common import map_arrow, pick, read

# Language codes by family. A language that is not listed belongs to the family "other".
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg sr hr bs sl mk",
    "turkic": "tr kk ky uz az tt tk ug",
    "indic": "hi bn ur pa mr gu ne si",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
    "east asian": "zh ja ko",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

BUCKETS = 4096
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# ASCII letters in lower case, all other ASCII as a space, bytes beyond ASCII as they are.
LETTER_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed trigram shares."""
    spaced = b" " + b" ".join(text.encode().translate(LETTER_BYTES).split()) + b" "
    codes = np.frombuffer(spaced, dtype=np.uint8).astype(np.uint32)
    hashed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D) >> 20
    counts = np.bincount(hashed, minlength=BUCKETS).astype(np.float32)
    return np.sqrt(counts / max(1, len(hashed)))


def separate(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights and offset of a linear support vector machine (squared hinge loss).

    Accelerated gradient descent; each side weighs the same, however many examples it has.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.25 * (2 * penalty * ahead - 2 * x.T @ (weight * slack * y))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class Duels:
    """One machine for each pair of classes; the class with the best average chance wins."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def train(cls, x: np.ndarray, labels: np.ndarray) -> Duels:
        classes = sorted(set(labels.tolist()))
        rows = [np.isin(labels, pair) for pair in combinations(classes, 2)]
        machines = [separate(x[r], labels[r] == a) for r, (a, _) in zip(rows, combinations(classes, 2), strict=True)]
        return cls(classes, np.array(machines, dtype=np.float32).reshape(len(machines), x.shape[1] + 1))

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights[:, :-1] @ features + self.weights[:, -1]
        chances = 1 / (1 + np.exp(-4 * np.clip(margins, -8, 8)))
        total = np.zeros(len(self.classes))
        for (a, b), chance in zip(combinations(range(len(self.classes)), 2), chances.tolist(), strict=True):
            total[a] += chance
            total[b] += 1 - chance
        best = int(total.argmax())
        return self.classes[best], float(total[best]) / (len(self.classes) - 1)


@dataclass
class LanguageModel:
    families: Duels | None
    languages: dict[str, Duels]

    @classmethod
    def train(cls, x: np.ndarray, languages: list[str]) -> LanguageModel:
        if not languages:
            return cls(None, {})
        labels = np.array(languages)
        families = np.array([FAMILY_OF.get(code, "other") for code in languages])
        within = {family: Duels.train(x[families == family], labels[families == family]) for family in sorted(set(families.tolist()))}
        return cls(Duels.train(x, families), within)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score between 0 and 1; ``und`` for texts without a letter."""
        if self.families is None or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        features = trigrams(text)
        family, sure = self.families.decide(features)
        language, surer = self.languages[family].decide(features)
        return language, sure * surer


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on a random sample of about ``sample_per_language`` labelled texts per language."""
    rows = pick(labelled, text=text_col, lang=lang_col).where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(F.broadcast(sizes), "lang").where(place < sample_per_language / F.col("n")).select("lang", "text")

    def features(batches):
        for batch in batches:
            vectors = [trigrams(t).tobytes() if LETTER.search(t) else None for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["lang", "features"])

    found = [r for r in map_arrow(sample, features, "lang string, features binary").collect() if r["features"] is not None]
    found.sort(key=lambda r: (r["lang"], bytes(r["features"])))
    x = np.array([np.frombuffer(r["features"], dtype=np.float32) for r in found], dtype=np.float32).reshape(len(found), BUCKETS)
    return LanguageModel.train(x, [r["lang"] for r in found])


def predict_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` of every row.

    Null and empty texts and those without a letter are ``und`` with score 0. Only the
    text decides, so equal texts get equal answers.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            answers = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a for a, _ in answers], pa.string()), pa.array([s for _, s in answers], pa.float64())],
                [id_col, "lang_pred", "score"],
            )

    rows = pick(documents, id_col, text_col)
    return map_arrow(rows, predict, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents never takes part in training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    documents = pick(read(spark, tables_dir, "documents"), "doc_id", "text", "lang")
    model = train_languages(documents.where(~held_out(F.col("doc_id"))))
    return predict_languages(documents, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
