"""Quality filters based on simple counts and on a document's divergence from its language profile.

A language profile consists of two histograms over all documents in that language: one of character classes, and one
of the most common words with a final bin for all other words. Tables, symbol noise, all-caps text and keyword lists
have a high Jensen-Shannon distance from them. So do very short texts, due to sampling noise, which the minimum
length thresholds account for.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, sort_array, struct, when

from candlemill.llm.arrays import run_start_mask, segment_ids
from candlemill.llm.rows import encode_utf8, with_struct_fields
from candlemill.llm.suffixes import tied_row_mask, sort_stably
from candlemill.llm.texts import (
    iter_chunk_slices,
    code_points,
    decode,
    apply_text_udf,
    split_words,
)
from candlemill.operators.ordering import keep_latest
from candlemill.sources.scratch import materialize

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "other",
)
MAX_LANGUAGES = 10_000

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_PROSE_PUNCTUATION = ".,;:!?'\"()-"
_COUNT_CHUNK_BYTES = 2**23
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class LanguageProfile:
    """A language's `CHARACTER_CLASSES` weights and the counts of its common `words`, with a last bin for the rest."""

    class_weights: np.ndarray
    words: pa.Array
    word_counts: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality filters.

    A text always fails with fewer than `min_words` words or over `max_repeat_percent` of them in repeated trigrams.
    The class distance check requires `min_class_chars` characters; the word check, `min_histogram_words` words.
    The maximum distances apply to long texts; shorter ones get an allowance for sampling noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_class_chars: int = 100
    min_histogram_words: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.35


def build_language_profiles(
    docs: DataFrame, common_words: int = 32, min_words: int = 1000
) -> dict[str, LanguageProfile]:
    """Build a profile for each non-null `lang` that has at least `min_words` words across all of its rows."""
    texts = docs.filter(col("lang").isNotNull()).select(
        "lang", encode_utf8("text").alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_by_language, "lang string, word binary, class int, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "word", "class").agg(
            F.sum("count").alias("count")
        )
    )

    class_totals = [
        F.sum(when(col("class") == class_id, col("count")))
        for class_id in range(len(CHARACTER_CLASSES))
    ]
    word_total = F.sum(when(col("word").isNotNull(), col("count"))).alias("words")
    totals = (
        counts.groupBy("lang")
        .agg(array(*class_totals).alias("classes"), word_total)
        .filter(col("words") >= min_words)
    )
    top_words = keep_latest(
        counts.filter("word IS NOT NULL"), ["lang"], ["count", "word"], common_words
    )
    top_words = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("count", "word")), False).alias("common")
    )
    languages = (
        totals.join(top_words, "lang")
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    def build_profile(
        class_sums: list[int], n_words: int, top_entries: list[tuple[int, bytes]]
    ) -> LanguageProfile:
        frequencies, words = zip(*top_entries)
        word_counts = np.array([*frequencies, n_words - sum(frequencies)])
        return LanguageProfile(
            np.square(np.array(class_sums, float)),
            pa.array(words, pa.large_binary()),
            word_counts,
        )

    return {lang: build_profile(*stats) for lang, *stats in languages}


def evaluate_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to rows with `text` and `lang`. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: number of words, and of code points in those words
    - `n_symbols`: number of characters from `#*$%&|<>`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once
    - `base_failed`: whether the text is too short or too repetitive; null and empty texts count as too short
    - `reference`: the row's `lang` if it has a profile, otherwise the language with the smallest word distance
    - `class_distance`, `word_distance`: Jensen-Shannon distances from that profile, 0 to 1; null if too short to check
    - `kept`: not `base_failed` and no distance exceeds its threshold. With no profiles, only `base_failed` applies.
    """

    def compute_metrics(texts: pa.Array, langs: pa.Array) -> dict:
        return _compute_quality_metrics(texts, langs, profiles, thresholds)

    return with_struct_fields(
        docs,
        apply_text_udf(compute_metrics, _METRICS_SCHEMA, col("lang").cast("string")),
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `counts` and the `reference` distribution."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(probs, out=np.zeros_like(probs), where=probs > 0)).sum(
            axis=-1
        )

    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference / reference.sum()
    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "lang": pa.string(),
            "word": pa.binary(),
            "class": pa.int32(),
            "count": pa.int64(),
        }
    )
    n_classes = len(CHARACTER_CLASSES)
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for texts in (
                lang_texts[chunk]
                for chunk in iter_chunk_slices(lang_texts, _COUNT_CHUNK_BYTES)
            ):
                words, counts = (
                    split_words(texts, _SPACES, lower=True)[0].value_counts().flatten()
                )
                class_sums = sum(
                    _sum_sqrt_proportions(_class_counts(texts[chunk]))
                    for chunk in iter_chunk_slices(texts)
                )
                columns = [
                    pa.repeat(lang, len(words) + n_classes),
                    pa.concat_arrays([words, pa.nulls(n_classes, words.type)]),
                    pa.concat_arrays(
                        [pa.nulls(len(words), pa.int64()), pa.array(range(n_classes))]
                    ),
                    np.append(counts, class_sums),
                ]
                yield pa.record_batch(columns, schema=schema)


def _sum_sqrt_proportions(counts: np.ndarray) -> np.ndarray:
    """Sum the square roots of each text's class proportions, weighted by text length.

    Averaging square roots keeps a minority of low-quality texts from skewing the profile.
    """
    return (
        np.rint(np.sqrt(counts * counts.sum(axis=1, keepdims=True)))
        .astype(np.int64)
        .sum(axis=0)
    )


def _classify_code_points(points: np.ndarray) -> np.ndarray:
    characters = points.astype("<u4").view("<U1")
    str_ops = np.strings
    class_masks = [
        predicate(characters)
        for predicate in (
            str_ops.islower,
            str_ops.isupper,
            str_ops.isalpha,
            str_ops.isdigit,
            str_ops.isspace,
        )
    ]
    class_masks.append(np.isin(characters, list(_PROSE_PUNCTUATION)))
    return np.select(class_masks, range(len(class_masks)), len(class_masks))


def _class_counts(texts: pa.Array) -> np.ndarray:
    points, offsets = code_points(decode(texts))
    class_ids = _classify_code_points(np.arange(256))[points.astype(np.uint8)]
    non_latin1 = np.flatnonzero(points > 255)
    class_ids[non_latin1] = _classify_code_points(points[non_latin1])
    return _histograms(class_ids, offsets, len(CHARACTER_CLASSES))


def _histograms(bin_ids: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    return np.bincount(
        segment_ids(offsets) * n_bins + bin_ids, minlength=(len(offsets) - 1) * n_bins
    ).reshape(-1, n_bins)


def _compute_quality_metrics(
    texts: pa.Array,
    langs: pa.Array,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds,
) -> dict:
    words, offsets = split_words(texts, _SPACES)
    words = words.dictionary_encode()
    class_counts = _class_counts(texts)
    n_words = np.diff(offsets)
    n_chars = class_counts.sum(axis=1)
    n_repeat_words = _count_repeated_words(words, offsets)
    base_failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )

    reference_langs, distances, n_bins = _compare_to_profiles(
        class_counts, words, offsets, langs, profiles
    )
    sample_sizes = np.stack((n_chars, n_words))
    is_scored = np.isfinite(distances) & (
        sample_sizes
        >= np.maximum(
            [[thresholds.min_class_chars], [thresholds.min_histogram_words]], 1
        )
    )
    # A sample of size n from a histogram with k bins has an expected squared distance of (k - 1) / (8 n ln 2).
    sampling_noise = (n_bins - 1) / (8 * np.log(2) * np.maximum(sample_sizes, 1))
    exceeds_threshold = (
        np.square(distances)
        > np.square([[thresholds.max_class_distance], [thresholds.max_word_distance]])
        + sampling_noise
    )
    return {
        "n_words": n_words,
        "word_chars": n_chars - _count_occurrences(texts, _SPACES),
        "n_symbols": _count_occurrences(texts, _SYMBOLS),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & ~(is_scored & exceeds_threshold).any(axis=0),
        "reference": reference_langs,
        "class_distance": pa.array(distances[0], mask=~is_scored[0]),
        "word_distance": pa.array(distances[1], mask=~is_scored[1]),
    }


def _compare_to_profiles(
    class_counts: np.ndarray,
    words: pa.DictionaryArray,
    offsets: np.ndarray,
    langs: pa.Array,
    profiles: Mapping[str, LanguageProfile],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's reference language, distances and numbers of bins (row 0: classes, row 1: words)."""
    reference_langs = np.full(len(langs), None)
    distances = np.full((2, len(langs)), np.inf)
    n_bins = np.ones((2, len(langs)))
    lowercase_vocab = split_words(words.dictionary, _SPACES, lower=True)[0]
    declared_indices = (
        pc.index_in(langs, pa.array(list(profiles), langs.type))
        .fill_null(-1)
        .to_numpy()
    )
    for index, (lang, profile) in enumerate(profiles.items()):
        if (is_eligible := (declared_indices == index) | (declared_indices < 0)).any():
            word_bins = (
                pc.index_in(lowercase_vocab, profile.words)
                .fill_null(len(profile.words))
                .to_numpy()
            )
            histograms = _histograms(
                word_bins[words.indices.to_numpy()], offsets, len(profile.word_counts)
            )
            word_distances = jensen_shannon(histograms, profile.word_counts)
            is_closer = is_eligible & (word_distances < distances[1])
            reference_langs[is_closer] = lang
            distances[:, is_closer] = (
                jensen_shannon(class_counts[is_closer], profile.class_weights),
                word_distances[is_closer],
            )
            n_bins[:, is_closer] = [
                [len(profile.class_weights)],
                [len(profile.word_counts)],
            ]
    return reference_langs, distances, n_bins


def _count_occurrences(texts: pa.Array, chars: bytes) -> np.ndarray:
    return np.array(
        [len(text) - len(text.translate(None, chars)) for text in texts.to_pylist()]
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: pa.DictionaryArray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text.

    An n-gram can only repeat if its prefix does, so each pass prunes the candidates for the next sort.
    """
    word_ids = words.indices.to_numpy()
    text_ids = segment_ids(offsets)
    vocab_size = len(words.dictionary)
    starts = np.flatnonzero(text_ids[2:] == text_ids[:-2])
    groups = text_ids[starts]
    for shift in range(3):
        order, keys = sort_stably(
            groups * vocab_size + word_ids[starts + shift],
            (int(groups.max(initial=0)) + 1) * vocab_size,
        )
        is_run_start = run_start_mask(keys)
        is_tied = tied_row_mask(is_run_start)
        starts = starts[order[is_tied]]
        groups = np.cumsum(is_run_start)[is_tied]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_ids[is_covered], minlength=len(offsets) - 1)
