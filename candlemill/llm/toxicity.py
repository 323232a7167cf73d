"""Toxicity scoring with a factorization machine over hashed terms.

A term is a word or its 3-, 5- or 7-letter prefix, so inflected forms of a known word also match. A term that accounts
for at least 1% of a text's words also emits a high-frequency feature. In addition to per-term weights, the model
learns pairwise interactions, such as an insult combined with the name of a group.

The most predictive terms get dedicated features. All others are hashed into shared buckets, which also have weights
and latent vectors, so a term that is uninformative on its own can still contribute through an interaction.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, desc, explode

from candlemill.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    segment_ids_at,
    concat_ranges,
)
from candlemill.llm.factorization import (
    SparseExamples,
    Machine,
    fit_factorization_machine,
)
from candlemill.llm.rows import with_struct_fields
from candlemill.llm.sampling import sample_per_label
from candlemill.llm.texts import extend_hash, letter_code_points, apply_text_udf
from candlemill.operators.ordering import keep_latest
from candlemill.sources.scratch import materialize

_STEM_LENGTHS = (3, 5, 7)
_FREQUENT_SHARE = 0.01
_TERM_BITS = 31
_PLACES = 64
_RARITY_DISCOUNT = 10
_BUCKET_BITS = 13


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_terms: int = 2048,
    factors: int = 8,
    penalty: float = 0.25,
    steps: int = 300,
) -> Machine:
    """Fit a toxicity model on `docs` joined to `labels` by `doc_id`. `toxic` values other than 0 or 1 are ignored.

    A document with multiple labels is toxic if any label is 1, and duplicate rows count once. At most `max_rows`
    documents are sampled per class, then weighted to restore the class proportions. Terms are counted in Spark. The
    `max_terms` most predictive ones get dedicated features, and the rest share hash buckets. With no labels, every
    text scores 0.5.
    """
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
    )
    doc_labels = doc_labels.agg(F.max("toxic").alias("label")).join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(sample_per_label(doc_labels, "doc_id", max_rows)), "doc_id"
    )
    sample = with_struct_fields(
        sample, apply_text_udf(_build_term_lists, "terms array<int>")
    ).drop("text")
    sample = materialize(keep_latest(sample, ["doc_id"], ["terms"]))
    top_terms, chi_square = _select_terms_by_chi_square(sample, max_terms)
    buckets = np.arange(-(2**_BUCKET_BITS), 0, dtype=np.int32)
    # Buckets get full regularization, or their linear weights would overfit before any interaction is learned.
    features = np.concatenate((buckets, top_terms))
    chi_square = np.concatenate((np.zeros(len(buckets)), chi_square))

    def featurize(terms: pa.Array) -> pa.Array:
        examples = _build_examples(
            len(terms),
            terms.value_parent_indices().to_numpy(),
            terms.flatten().to_numpy(),
            features,
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(examples.case, minlength=examples.count)),
            examples.feature,
        )

    table = (
        sample.withColumn("terms", arrow_udf(featurize, "array<int>")("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    terms = table["terms"].combine_chunks()
    targets = table["label"].to_numpy()
    text_indices = terms.value_parent_indices().to_numpy()
    feature_indices = terms.flatten().to_numpy()
    # Drop buckets that never occur in the sample, since they cannot be trained.
    seen = np.bincount(feature_indices, minlength=len(features)) > 0
    train_set = SparseExamples(
        len(table), text_indices, (np.cumsum(seen, dtype=np.int32) - 1)[feature_indices]
    )
    sample_weights = (
        table["share"].to_numpy() * len(targets) / np.bincount(targets)[targets]
    )
    return fit_factorization_machine(
        features[seen],
        chi_square[seen],
        train_set,
        targets,
        sample_weights,
        factors,
        penalty,
        steps,
    )


def score_toxicity(docs: DataFrame, model: Machine) -> DataFrame:
    """Add `score`, the estimated probability that the text is toxic. Texts without words use only the bias term."""

    def score_texts(texts: pa.Array) -> dict:
        return {
            "score": model.probabilities(
                _build_examples(len(texts), *hashed_terms(texts), model.features)
            )
        }

    return with_struct_fields(docs, apply_text_udf(score_texts, "score double"))


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term hash) pairs as two parallel arrays."""
    points, offsets = letter_code_points(texts)
    boundaries = np.flatnonzero(points == 0)
    lengths = np.diff(boundaries, append=len(points)) - 1
    text_indices = segment_ids_at(offsets, boundaries)
    # Weight each letter by its position in the word, so any prefix can be hashed as a difference of cumulative sums.
    positions = np.arange(_PLACES, dtype=np.uint64)
    position_weights = extend_hash(extend_hash(positions, positions), positions)
    sums = np.cumsum(
        points
        * position_weights[
            concat_ranges(np.zeros_like(boundaries), lengths + 1) & (_PLACES - 1)
        ]
    )
    pairs = []
    for stem_len in (0, *_STEM_LENGTHS):
        words = np.flatnonzero(lengths >= max(stem_len, 1))
        hashes = extend_hash(
            sums[boundaries[words] + (stem_len or lengths[words])]
            - sums[boundaries[words]],
            np.uint64(stem_len),
        )
        pairs.append(
            text_indices[words] << _TERM_BITS
            | (hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int64)
        )
    # Term hashes are even; hash + 1 identifies the term's high-frequency feature.
    pairs, counts = np.unique(np.concatenate(pairs) & ~1, return_counts=True)
    is_frequent = (
        counts
        >= _FREQUENT_SHARE * np.bincount(text_indices[lengths > 0])[pairs >> _TERM_BITS]
    )
    pairs = np.sort(np.concatenate((pairs, pairs[is_frequent] + 1)))
    return pairs >> _TERM_BITS, (pairs & (2**_TERM_BITS - 1)).astype(np.int32)


def _build_term_lists(texts: pa.Array) -> dict:
    text_indices, terms = hashed_terms(texts)
    return {
        "terms": pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts))), terms
        )
    }


def _build_examples(
    count: int, text_indices: np.ndarray, terms: np.ndarray, features: np.ndarray
) -> SparseExamples:
    """Build sparse examples, mapping each term to its own entry in `features` or else to its bucket (a negative ID)."""
    vocabulary = pa.array(features)
    buckets = ~(terms >> (_TERM_BITS - _BUCKET_BITS))
    feature_indices = (
        pc.coalesce(pc.index_in(terms, vocabulary), pc.index_in(buckets, vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    pairs = np.sort(
        (text_indices << _TERM_BITS | feature_indices)[feature_indices >= 0]
    )
    pairs = pairs[run_start_mask(pairs)]
    return SparseExamples(
        count, pairs >> _TERM_BITS, (pairs & (2**_TERM_BITS - 1)).astype(np.int32)
    )


def _select_terms_by_chi_square(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `max_terms` terms by chi-square against the label, along with their scores, sorted by term.

    Only terms that occur in at least two texts are considered.
    """
    total_count, toxic_count = sample.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    counts = sample.select("label", explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    ).filter("texts > 1")
    doc_freq = col("texts") / max(total_count, 1)
    chi_square = (col("toxic") - doc_freq * toxic_count) ** 2 / (
        col("texts") * (1 - doc_freq) + _RARITY_DISCOUNT
    )
    top_terms = (
        counts.select("term", chi_square.alias("evidence"))
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    table = top_terms.toArrow().sort_by("term")
    return table["term"].to_numpy(), table["evidence"].to_numpy()
