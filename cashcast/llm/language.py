"""Language of documents by the nearest of several centroids per language.

Texts become normalised TF-IDF vectors of letter trigrams, hashed to a fixed
width. Each language's training vectors are clustered, and a document takes the language of
the centroid with the highest cosine. Some training documents are held back from clustering; a document farther from
its centroid than nearly all of those of its language and like length, by a margin, is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashcast.operators.joins import join_small
from cashcast.storage import cut_lineage

WIDTH = 4096
#: Most documents the model learns from, shared evenly by the languages.
SAMPLE = 4000
CENTROIDS = 3
#: Of each language's training documents every so many-th is held back to set the limits.
HELD_BACK = 4
#: A document is rejected below MARGIN times this quantile of the held-back cosines of its language and like length.
QUANTILE = 0.02
MARGIN = 0.75
SEED = 3

_LETTER = np.zeros(256, dtype=np.int64)
_LETTER[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def trigram_counts(text: str) -> np.ndarray:
    """Counts of byte trigrams of the lower-cased words, hashed to WIDTH places; all else parts words."""
    codes = _LETTER[np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", dtype=np.uint8)]
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    if len(codes) < 3:
        return np.zeros(WIDTH, dtype=np.int64)
    mixed = codes[:-2] * 7919 + codes[1:-1] * 104729 + codes[2:] * 1299709
    return np.bincount((mixed ^ (mixed >> 12)) & (WIDTH - 1), minlength=WIDTH)


@dataclass
class Model:
    """What predictions need: weights by trigram, unit centroids with their languages, least cosines by centroid and length."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighed = np.log1p(counts).astype(np.float32) * self.weights
        return weighed / np.maximum(np.linalg.norm(weighed, axis=1, keepdims=True), 1e-12)

    def predict(self, counts: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine of the nearest centroid, and whether it is too far away."""
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best].astype(float), 0, 1)
        return [self.languages[k] for k in best], score, score < self.least[best, length_class(counts)]


def length_class(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts.sum(axis=1) + 1).astype(int), 31)


def _clusters(vectors: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Unit centroids of a few rounds of spherical k-means."""
    centres = vectors[rng.choice(len(vectors), min(count, len(vectors)), replace=False)]
    for _ in range(10):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def limits(cosines: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Least accepted cosine by length class; classes without a document take the nearest that has one.

    Half as long a text has about the root of half the cosine, so shorter classes take that much less.
    """
    least = np.zeros(32)
    filled = np.unique(classes)
    for k in range(32 if len(filled) else 0):
        nearest = filled[np.abs(filled - k).argmin()]
        least[k] = MARGIN * np.quantile(cosines[np.abs(classes - nearest) <= 1], QUANTILE) * min(1.0, 2.0 ** ((k - nearest) / 2))
    return least


def training_rows(labelled: DataFrame, sample: int = SAMPLE, seed: int = SEED) -> DataFrame:
    """Rows (lang, place, counts) of distinct texts: for each language the first ones by hash, an equal part of ``sample``.

    A rate with ample slack first thins large languages, so that few rows are ranked. Copies of a text
    leave each task once.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    usable = usable.select("lang", "text", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1).alias("place"))
    texts = cut_lineage(usable.select("lang", "place").distinct(), "distinct-texts")
    sizes = cut_lineage(texts.groupBy("lang").agg(F.count("*").alias("texts")), "languages")
    each = max(1, sample // max(1, sizes.count()))
    thinned = join_small(texts, sizes, "lang", "inner").filter(F.col("place") / F.lit(2.0**63) <= F.lit(2.0 * each + 100) / F.col("texts"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    picked = cut_lineage(thinned.withColumn("rank", rank).filter(F.col("rank") <= each).select("lang", "place"), "picked-texts")

    def counted(batches):
        seen = set()
        for batch in batches:
            rows = []
            for lang, place, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "place", "text"))):
                if (lang, place) not in seen:
                    seen.add((lang, place))
                    rows.append((lang, place, trigram_counts(text).astype(np.uint16).tobytes()))
            langs, places, found = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(places, pa.int64()), pa.array(found, pa.binary())], ["lang", "place", "counts"])

    drawn = join_small(usable, picked, ["lang", "place"], "left_semi").select("lang", "place", "text")
    return drawn.mapInArrow(counted, "lang string, place long, counts binary").dropDuplicates(["lang", "place"])


def fit(labelled: DataFrame, sample: int = SAMPLE, centroids: int = CENTROIDS, seed: int = SEED) -> Model | None:
    """Learn from the rows of ``labelled`` (text, lang) with a label and a letter; None if there are none."""
    rows = sorted(training_rows(labelled, sample, seed).collect())
    if not rows:
        return None
    counts = np.stack([np.frombuffer(row.counts, dtype=np.uint16) for row in rows])
    lang = np.array([row.lang for row in rows], dtype=object)
    weights = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    model = Model(weights, np.zeros((0, WIDTH), np.float32), [], np.zeros((0, 32)))
    vectors, classes = model.vectors(counts), length_class(counts.astype(np.int64))
    rng = np.random.default_rng(seed)
    for one in sorted(set(lang)):
        own = np.flatnonzero(lang == one)
        back = np.arange(len(own)) % HELD_BACK == HELD_BACK - 1
        centres = _clusters(vectors[own[~back]], centroids, rng)
        least = limits((vectors[own[back]] @ centres.T).max(axis=1), classes[own[back]])
        model.centroids = np.concatenate([model.centroids, centres])
        model.languages += [one] * len(centres)
        model.least = np.concatenate([model.least, np.tile(least, (len(centres), 1))])
    limited = model.least.any(axis=1)
    if limited.any():  # languages with too few texts to hold any back take the mildest limits of the others
        model.least[~limited] = model.least[limited].min(axis=0)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_language(docs: DataFrame, **settings) -> DataFrame:
    """All columns of ``docs`` and lang_pred, score, rejected, learned from its own labelled rows.

    Rows that are held out never teach. Texts that are null or have no
    letter are ``und`` with score 0 and rejected; so is everything if no row is labelled.
    """
    model = fit(docs.filter(~held_out()), **settings)
    columns = docs.columns

    def predicted(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            langs, scores, rejected = ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
            lettered = [i for i, t in enumerate(texts) if t and model and any(map(str.isalpha, t))]
            for low in range(0, len(lettered), 500):
                part = lettered[low : low + 500]
                found, score, far = model.predict(np.stack([trigram_counts(texts[i]) for i in part]))
                for i, one in zip(part, found):
                    langs[i] = one
                scores[part], rejected[part] = score, far
            new = [pa.array(langs, pa.string()), pa.array(scores), pa.array(rejected)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*columns, "lang_pred", "score", "rejected"])

    clear = docs.drop("lang_pred", "score", "rejected")
    columns = clear.columns
    schema = StructType([*clear.schema]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return clear.mapInArrow(predicted, schema)
