"""Nearest-centroid language identification, with several TF-IDF centroids per language."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.errors import SettingsError
from tallystar.llm.steps import materialize_step

UNDETERMINED = "und"
FEATURES = 1 << 16
LONGEST_NGRAM = 3

_CLUSTERING_ROUNDS = 8
_MIN_CLUSTER_SHARE = 0.05
_LENGTH_BUCKETS = 16
_PREDICTION_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class Sparse(NamedTuple):
    """A sparse vector of hashed n-gram features."""

    features: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Sparse":
        values = self.values * idf[self.features]
        return Sparse(self.features, values / np.linalg.norm(values))

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return self.values @ centroids.take(self.features, axis=0)


def ngram_counts(text: str | None) -> Sparse | None:
    """Count the hashed character 1- to 3-grams of the lowercased text.

    Each run of non-letters is collapsed to one space. Returns None if the text has no letters.
    """
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    if not is_letter.any():
        return None
    keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[keep_mask]
    ngram_hashes = [code_points * np.uint32(0x9E3779B1)]
    for offset in range(1, LONGEST_NGRAM):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] ^ code_points[offset:]) * np.uint32(0x85EBCA6B)
        )
    features, counts = np.unique(np.concatenate(ngram_hashes) >> 16, return_counts=True)
    return Sparse(features.astype(np.uint16), counts.astype(np.float32))


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids, one per column, and the expected cosine similarity by text length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: Sequence[str]
    log_lengths: Sequence[float]
    usual_cosines: Sequence[float]

    def predict(
        self, text: str | None, min_score_ratio: float
    ) -> tuple[str, float, bool]:
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = counts.weighted(self.idf).cosines(self.centroids)
        score = min(float(cosines.max()), 1.0)
        expected_score = np.interp(
            np.log(counts.values.sum()), self.log_lengths, self.usual_cosines
        )
        return (
            self.languages[cosines.argmax()],
            score,
            bool(score < min_score_ratio * expected_score),
        )


def fit_language_model(
    labelled: DataFrame, sample_size: int = 4000, centroids_per_language: int = 4
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of at most ``sample_size`` distinct rows.

    Sampling is hash-based and stratified evenly by language, so neither a dominant language nor
    heavily duplicated text skews it. Only n-gram counts are collected to the driver. Rows with a
    null label or no letters are ignored; if no rows remain, the model has no languages.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    candidates = labelled.where(is_valid).select(
        "lang", F.xxhash64("text").alias("draw"), "text"
    )
    languages = labelled.select("lang").dropna().distinct().count()
    if sample_size < max(languages, 1) or centroids_per_language < 1:
        raise SettingsError(
            f"each of {languages} languages needs a sampled row and a centroid"
        )
    # Give each language the same number of hash buckets and sample the minimum hash in each.
    bucket = F.pmod("draw", F.lit(sample_size // max(languages, 1))).alias("seat")
    sample_keys = materialize_step(
        candidates.groupBy("lang", bucket).agg(F.min("draw").alias("draw"))
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text_hash, text in zip(
                batch["lang"], batch["draw"], batch["text"]
            ):
                if counts := ngram_counts(text.as_py()):
                    serialized = {
                        name: array.tobytes()
                        for name, array in counts._asdict().items()
                    }
                    yield pa.RecordBatch.from_pylist(
                        [{"lang": lang, "draw": text_hash, **serialized}]
                    )

    sample = sorted(
        candidates.join(sample_keys.rows, ["lang", "draw"], "semi")
        .dropDuplicates(["lang", "draw"])
        .mapInArrow(
            count_ngrams, "lang string, draw long, features binary, values binary"
        )
        .collect()
    )
    sample_keys.discard()
    counts = [
        Sparse(
            np.frombuffer(row["features"], np.uint16),
            np.frombuffer(row["values"], np.float32),
        )
        for row in sample
    ]
    return _fit(
        np.array([row.lang for row in sample], object), counts, centroids_per_language
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_ratio: float = 0.6
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` based on the full ``text``, without a shuffle.

    The prediction is the language of the nearest centroid, and the score is its cosine similarity.
    A text is rejected as an outlier if its score is below ``min_score_ratio`` times the expected
    score for its length; it is still assigned the nearest language.

    If the text is null or has no letters, or the model has no languages, the row is labelled
    ``und`` with score 0 and rejected. Ties are broken by language name. All rows are preserved,
    including duplicates. Existing columns with the three output names are replaced; others are kept.
    """

    @F.arrow_udf(from_arrow_schema(_PREDICTION_SCHEMA))
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py(), min_score_ratio) for text in texts]
        return pa.array(predictions, pa.struct(_PREDICTION_SCHEMA))

    # Wrap the UDF in a generator so that filtering on the prediction does not evaluate it twice.
    prediction = F.inline(F.array(predict("text")))
    return documents.drop(*_PREDICTION_SCHEMA.names).select("*", prediction)


def _fit(labels: np.ndarray, counts: list[Sparse], max_clusters: int) -> LanguageModel:
    doc_frequency = np.zeros(FEATURES, np.float32)
    for vector in counts:
        doc_frequency[vector.features] += 1
    idf = 1 + np.log((1 + len(counts)) / (1 + doc_frequency))
    if not counts:
        return LanguageModel(idf, np.zeros((FEATURES, 0), np.float32), [], [], [])
    vectors = [vector.weighted(idf) for vector in counts]

    # Exclude likely mislabelled texts, which would create centroids in another language's region.
    label_names, label_ids = np.unique(labels, return_inverse=True)
    matches_label = (
        _assign_clusters(vectors, _compute_centroids(vectors, label_ids)) == label_ids
    )
    language_centroids = []
    for label_id in range(len(label_names)):
        has_label = label_ids == label_id
        train_mask = (
            has_label & matches_label if matches_label[has_label].any() else has_label
        )
        language_centroids.append(
            _spherical_k_means(list(compress(vectors, train_mask)), max_clusters)
        )
    centroids = np.hstack(language_centroids)
    languages = np.repeat(
        label_names, [matrix.shape[1] for matrix in language_centroids]
    ).tolist()

    log_lengths = np.log([vector.values.sum() for vector in counts])
    cosines = np.array([vector.cosines(centroids).max() for vector in vectors])
    buckets = np.array_split(np.argsort(log_lengths), min(_LENGTH_BUCKETS, len(counts)))
    # A single word carries little signal, so the expected score drops to zero at that length.
    calibration = [(min(np.log(8 * LONGEST_NGRAM), log_lengths.min() - 1), 0.0)]
    calibration += [
        (np.median(log_lengths[bucket]), np.median(cosines[bucket]))
        for bucket in buckets
    ]
    return LanguageModel(idf, centroids, languages, *zip(*calibration))


def _spherical_k_means(vectors: list[Sparse], max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids, dropping tiny clusters so outliers get no centroid."""
    assignments = np.arange(len(vectors)) % max_clusters
    for _ in range(_CLUSTERING_ROUNDS):
        sizes = np.bincount(assignments)
        is_large = (sizes >= min(_MIN_CLUSTER_SHARE * len(vectors), sizes.max()))[
            assignments
        ]
        centroids = _compute_centroids(
            list(compress(vectors, is_large)), assignments[is_large]
        )
        assignments = _assign_clusters(vectors, centroids)
    return centroids


def _compute_centroids(vectors: list[Sparse], groups: np.ndarray) -> np.ndarray:
    unique_groups, groups = np.unique(groups, return_inverse=True)
    sums = np.zeros((FEATURES, len(unique_groups)), np.float32)
    for vector, group in zip(vectors, groups):
        sums[vector.features, group] += vector.values
    return sums / np.linalg.norm(sums, axis=0)


def _assign_clusters(vectors: list[Sparse], centroids: np.ndarray) -> np.ndarray:
    return np.array([vector.cosines(centroids).argmax() for vector in vectors])
