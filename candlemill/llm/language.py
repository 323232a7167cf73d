"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one classification with linear support vector machines (SVMs) over hashed character n-grams.
A classifier trained only on Spanish and Portuguese, for example, can focus on the features that separate the two.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, from_json, inline, lit, row_number, xxhash64

from candlemill.llm.arrays import segment_ids, concat_ranges
from candlemill.llm.descent import logistic, minimize
from candlemill.llm.rows import nest_row, unnest_row, with_struct_fields
from candlemill.llm.sampling import sample_per_label
from candlemill.llm.texts import (
    extend_hash,
    flatten,
    letter_code_points,
    apply_text_udf,
)
from candlemill.sources.scratch import materialize

UNDETERMINED = "und"
MAX_PAIRWISE_CLASSIFIERS = 4096

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ["lt", "lv"],
    "Celtic": ["br", "cy", "ga", "gd"],
    "Germanic": [
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ],
    "Indo-Iranian": ["bn", "fa", "hi", "mr", "ne", "ps", "ur"],
    "Malayo-Polynesian": ["id", "jv", "ms", "su", "tl"],
    "Romance": ["ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Turkic": ["az", "kk", "ky", "tk", "tr", "tt", "uz"],
    "Uralic": ["et", "fi", "hu"],
}

_BUCKET_BITS = 12
_NUM_FEATURES = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_ROWS_PER_CHUNK = 256
_MISCLASSIFICATION_COST = 4.0
_MAX_ITERATIONS = 150
# Each SVM is trained to a target margin of 1, which this slope maps to a score of 0.98.
_SCORE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One row of `weights` per pair of classes in `rivals`; a positive margin is a vote for the pair's first class."""

    rivals: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class index and a score from its minimum margin. Ties go to the higher score."""
        num_classes = len(self.rivals)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        first, second = np.triu_indices(num_classes, 1)
        margins[:, first, second] = np.einsum("df,cf->dc", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        scores = logistic(_SCORE_SLOPE * margins.min(axis=2))
        predictions = ((margins > 0).sum(axis=2) + scores / 2).argmax(axis=1)
        return predictions, scores[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (`families`) and one language classifier per family (`languages`)."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict:
        features = char_ngram_features(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            families, family_scores = self.families.decide(features)
            for family_idx, classifier in enumerate(self.languages):
                rows = np.flatnonzero((families == family_idx) & features.any(axis=1))
                predictions, language_scores = classifier.decide(features[rows])
                languages[rows] = np.array(classifier.rivals, object)[predictions]
                scores[rows] = family_scores[rows] * language_scores
        return {"lang_pred": languages, "score": scores}


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = 1000,
) -> LanguageModel:
    """Fit a language identification model on the rows that have both `lang` and `text`.

    Each pairwise classifier is fitted in its own task, on at most `max_rows` distinct texts per class.
    The model holds up to `MAX_PAIRWISE_CLASSIFIERS` classifiers of 16 KB each. With no labelled text, it predicts
    `UNDETERMINED` for every input.
    """
    labelled_df = docs.filter(col("text") != "").select(
        "text", col("lang").alias("label")
    )
    ngrams_col = apply_text_udf(
        _pack_ngram_features, "grams binary", chunk_rows=_ROWS_PER_CHUNK
    )
    sample_df = materialize(
        with_struct_fields(
            sample_per_label(labelled_df, "text", max_rows), ngrams_col
        ).drop("text")
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(sample_df.select("label").distinct().collect()):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    class_pairs = list(combinations(languages_by_family.values(), 2))
    class_pairs += [
        ([first], [second])
        for languages in languages_by_family.values()
        for first, second in combinations(languages, 2)
    ]
    if len(class_pairs) > MAX_PAIRWISE_CLASSIFIERS:
        raise ValueError(
            f"{len(class_pairs)} contests are too many; put more of the languages into families"
        )
    fitted_weights = iter(_fit_pairwise_classifiers(sample_df, class_pairs, max_rows))

    def build_next_classifier(classes: list[str]) -> OneVsOneClassifier:
        weights = [next(fitted_weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, _NUM_FEATURES)
        )

    return LanguageModel(
        build_next_classifier(list(languages_by_family)),
        [
            build_next_classifier(languages)
            for languages in languages_by_family.values()
        ],
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1. Null text or text without letters gets `und` and score 0.

    The score is near 1 when both stages are confident, and drops by up to half for each ambiguous stage.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows whose detected language scores at least `min_score` and is in `wanted`, if given."""
    df = nest_row(docs, _predict_language(model).alias("found"))
    is_confident = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return unnest_row(
        df.filter(
            is_confident
            if wanted is None
            else is_confident & col("found.lang_pred").isin(*wanted)
        )
    )


def char_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return square roots of each text's relative hashed n-gram frequencies: a unit vector, or zeros if no letters."""
    code_points, offsets = letter_code_points(texts)
    row_offsets = segment_ids(offsets) << _BUCKET_BITS
    lengths = np.diff(offsets)
    counts = np.zeros(len(texts) * _NUM_FEATURES + 1, np.float32)
    hashes = np.zeros(len(code_points), np.uint64)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = extend_hash(hashes, np.roll(code_points, -shift))
        buckets = row_offsets | (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        # Count n-grams that cross a text boundary in an extra bucket, which is discarded.
        num_invalid = np.minimum(lengths, shift)
        buckets[concat_ranges(offsets[1:] - num_invalid, num_invalid)] = len(counts) - 1
        counts += np.bincount(buckets, minlength=len(counts))
    counts = counts[:-1].reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True)) * (lengths > 1)[:, None]


def fit_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced linear SVM with squared hinge loss on `labels` of 1 and -1, and return its weights."""
    costs = (
        _MISCLASSIFICATION_COST
        * len(labels)
        / np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - labels * (features @ weights), 0)
        return weights @ weights + costs @ np.square(slack), 2 * (
            weights - costs * slack * labels @ features
        )

    return minimize(objective, np.zeros(features.shape[1]), _MAX_ITERATIONS)


def _pack_ngram_features(texts: pa.Array) -> dict:
    return {
        "grams": [
            row.tobytes() for row in char_ngram_features(texts).astype(np.float16)
        ]
    }


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(
        model.predict, "lang_pred string, score double", chunk_rows=_ROWS_PER_CHUNK
    )


def _fit_pairwise_classifiers(
    sample_df: DataFrame, class_pairs: list[tuple], max_rows: int
) -> list[np.ndarray]:
    """Fit one SVM for each pair of language lists in `class_pairs` and return their weights."""

    def fit_pair(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("side", "ascending"), ("draw", "ascending")])
        features = (
            flatten(examples["grams"].combine_chunks())[0]
            .view(np.float16)
            .reshape(-1, _NUM_FEATURES)
        )
        weights = fit_svm(features.astype(float), examples["side"].to_numpy()).astype(
            np.float32
        )
        return pa.table(
            {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
        )

    assignments: dict[str, list[dict]] = {}
    for pair_id, (positive, negative) in enumerate(class_pairs):
        for language in positive + negative:
            assignments.setdefault(language, []).append(
                {"contest": pair_id, "side": 1 if language in positive else -1}
            )
    assignments_col = from_json(
        lit(json.dumps(assignments)),
        "map<string, array<struct<contest: int, side: int>>>",
    )

    train_df = sample_df.select("*", inline(assignments_col[col("label")]))
    # Rehash to avoid sampling bias: a high-volume language has smaller `draw` values than rarer ones in its family.
    within_limit = (
        row_number().over(
            Window.partitionBy("contest", "side").orderBy(xxhash64("draw"))
        )
        <= max_rows
    )
    train_df = (
        train_df.repartitionById(max(len(class_pairs), 1), "contest")
        .withColumn("within", within_limit)
        .filter("within")
    )
    weight_rows = (
        train_df.groupBy("contest")
        .applyInArrow(fit_pair, "contest int, weights binary")
        .collect()
    )
    return [np.frombuffer(weights, np.float32) for _, weights in sorted(weight_rows)]
