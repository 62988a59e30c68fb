"""Language identification using string kernels and kernel ridge regression.

Each language is fitted one-vs-rest on kernel features against a fixed number of landmark texts (the
Nyström method). Tasks accumulate the normal equations over a bounded sample of labelled documents,
and only these small matrices are collected. Prediction uses the full text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    substr,
    xxhash64,
)

from tallyhouse.llm.arrays import byte_lengths, decode_texts, slice_by_weight
from tallyhouse.llm.frames import stage
from tallyhouse.llm.string_kernel import (
    MAX_TEXTS_PER_BATCH,
    Landmarks,
    PresenceMatrix,
    build_ngram_index,
)
from tallyhouse.operators.sets import top_n_per_group
from tallyhouse.sources.scratch import release

UNDETERMINED = "und"

MIN_SCORE = 0.25
"""Text in a script or language not seen during training scores below this threshold."""

MAX_LANGUAGES = 512
"""Maximum number of distinct labels allowed, to keep the model small."""

PASSAGE_CHARS = (12, 60, 400)
"""Each training document contributes its full text plus one passage of each of these lengths."""

LANDMARK_CHARS = 4096
"""Maximum length of a training text or passage that can be sampled as a landmark."""

_TRAINING_PARTITIONS = 8
_TRAINING_BATCH_BYTES = 2**20
_SCORING_BATCH_BYTES = 2**17


@dataclass(frozen=True)
class LanguageModel:
    """Regression coefficients, expanded into ``weights`` per language and n-gram."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to the new directory ``path``, for reuse on unlabelled corpora."""
        fields = {
            "languages": pa.array([self.languages], pa.list_(pa.string())),
            "grams": [self.grams.astype("<u4").tobytes()],
            "weights": [self.weights.astype("<f8").tobytes()],
        }
        spark.createDataFrame(pa.table(fields)).write.parquet(path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model saved to ``path`` by :meth:`write`."""
        languages, ngrams, weights = spark.read.parquet(path).first()
        ngrams = np.frombuffer(ngrams, "<u4")
        weights = np.frombuffer(weights, "<f8").reshape(len(languages), len(ngrams) + 1)
        return cls(tuple(languages), ngrams, weights)


def fit_language_model(
    documents: DataFrame,
    per_language: int = 1000,
    landmarks: int = 512,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model deterministically, using only the ``text`` and ``lang`` columns.

    Rows are ignored if ``lang`` is null or the text is null or has no letters. Texts are
    deduplicated within each language. If no rows remain, the model has no languages.

    Args:
        per_language: Maximum number of distinct texts sampled per language.
        landmarks: Total number of landmarks, split evenly across languages.
        ridge: Regularization penalty on the norm of each language's function.
    """
    if min(per_language, landmarks) < 1 or ridge <= 0:
        raise ValueError(
            "The sample, the landmarks and the ridge penalty must be positive."
        )
    languages, sample = _sample_per_language(documents, per_language)
    if not languages:
        return LanguageModel((), np.empty(0, np.uint32), np.empty((0, 1)))
    examples = stage(_with_passages(sample))
    candidates = examples.filter(F.length("text") <= LANDMARK_CHARS)
    landmark_df = top_n_per_group(
        candidates, ["lang"], ["draw"], max(landmarks // len(languages), 1)
    )
    basis = Landmarks(sorted(row.text for row in landmark_df.select("text").collect()))

    partitions = examples.withColumn(
        "part", pmod("draw", lit(_TRAINING_PARTITIONS)).cast("int")
    )
    partitions = partitions.repartitionById(_TRAINING_PARTITIONS, "part").groupBy(
        "part"
    )
    partitions = partitions.applyInArrow(
        lambda table: _normal_equations(table, basis, languages), "sums binary"
    )
    sums = sum(
        np.frombuffer(buffer)
        for buffer in sorted(row.sums for row in partitions.collect())
    )
    release(examples)

    landmark_kernel = basis.kernel(basis.presence)
    n_landmarks = len(landmark_kernel)
    gram_matrix, moments = np.hsplit(sums.reshape(n_landmarks, -1), [n_landmarks])
    # Diagonal jitter keeps the system non-singular if two landmarks have the same n-grams.
    penalty = ridge * landmark_kernel + 1e-8 * np.eye(n_landmarks)
    coefficients = np.linalg.solve(gram_matrix + penalty, moments)
    return LanguageModel(languages, basis.grams, basis.folded(coefficients))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Classify the full text, returning a struct of ``lang`` and a ``score`` from 0 to 1.

    The score is the highest regression output, which estimates that language's probability. Ties
    are broken alphabetically. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages.
    """

    @arrow_udf("lang string, score double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngram_index = build_ngram_index(model.grams)
        labels = pa.array([*model.languages, UNDETERMINED])
        for texts in batches:
            label_ids = np.full(len(texts), len(model.languages))
            scores = np.zeros(len(texts))
            for rows, presence in (
                _iter_presence_matrices(texts, _SCORING_BATCH_BYTES)
                if model.languages
                else ()
            ):
                raw_scores = presence.times(ngram_index, model.weights)
                label_ids[rows] = np.where(
                    presence.counts > 0, raw_scores.argmax(axis=1), label_ids[rows]
                )
                scores[rows] = raw_scores.max(axis=1).clip(0, 1)
            yield pa.StructArray.from_arrays(
                [labels.take(label_ids), scores], ["lang", "score"]
            )

    return classify(text.cast("string"))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text has letters and scores at least ``min_score``, preserving all columns.

    If the model has no languages, scoring is skipped and only texts without letters are dropped.
    """
    valid_docs = documents.filter(_has_letter())
    if not model.languages:
        return valid_docs
    return valid_docs.filter(predict_language(col("text"), model)["score"] >= min_score)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_per_language(
    documents: DataFrame, per_language: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages and a sample of the minimum-hash text per language and hash bucket."""
    valid_docs = documents.select(
        col("lang").cast("string"), col("text").cast("string")
    )
    valid_docs = valid_docs.filter(isnotnull("lang") & _has_letter())
    valid_docs = valid_docs.withColumn("draw", xxhash64("text"))
    buckets = valid_docs.groupBy("lang", pmod("draw", lit(per_language)))
    sample_keys = stage(buckets.agg(F.min("draw").alias("draw")).select("lang", "draw"))
    languages = sorted(
        row.lang
        for row in sample_keys.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    # At most MAX_LANGUAGES * per_language hashes are broadcast.
    sample = valid_docs.join(broadcast(sample_keys), ["lang", "draw"], "left_semi")
    return tuple(languages), sample.distinct()


def _with_passages(sample: DataFrame) -> DataFrame:
    """Augment the sample with short passages so short texts score as confidently as long ones."""

    def extract_passage(length: int) -> Column:
        n_offsets = greatest(F.length("text") - length, lit(1))
        start = pmod(xxhash64("draw", lit(length)), n_offsets)
        return substr("text", start.cast("int") + 1, lit(length))

    texts = array_distinct(array("text", *map(extract_passage, PASSAGE_CHARS)))
    examples = sample.select("lang", explode(texts).alias("text")).filter(_has_letter())
    return examples.withColumn("draw", xxhash64(lit("example"), "text"))


def _iter_presence_matrices(
    texts: pa.Array, batch_bytes: int
) -> Iterator[tuple[slice, PresenceMatrix]]:
    min_weight = batch_bytes // MAX_TEXTS_PER_BATCH + 1
    for rows in slice_by_weight(
        np.maximum(byte_lengths(texts), min_weight), batch_bytes
    ):
        yield rows, PresenceMatrix.of(decode_texts(texts[rows]))


def _normal_equations(
    examples: pa.Table, basis: Landmarks, languages: tuple[str, ...]
) -> pa.Table:
    """Return [K'K | K'Y], where K is the examples' kernel matrix and Y their one-hot labels."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    label_ids = pc.index_in(examples["lang"], pa.array(languages)).to_numpy()
    sums = 0
    for rows, presence in _iter_presence_matrices(
        examples["text"], _TRAINING_BATCH_BYTES
    ):
        kernel = basis.kernel(presence)
        sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[label_ids[rows]]])
    return pa.table({"sums": [sums.tobytes()]})
