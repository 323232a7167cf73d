"""Tokenize documents and split their token IDs into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from candlemill.llm.rows import encode_utf8
from candlemill.llm.texts import (
    iter_chunk_slices,
    unflatten,
    decode,
    flatten,
    release_memory,
)

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 2**24
_WORDS_PER_STRING = 256
_TRAILING_PUNCTUATION = ".,"


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to every document, so a null or empty text yields one piece of length 1. Only documents with
    more than `capacity` IDs are split, with the remainder in the first piece. Input rows are not deduplicated.
    The tokenizer file is read on the driver and serialized with the tasks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_bytes = _token_bytes(json.loads(tokenizer_json))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or Tokenizer.from_str(tokenizer_json)
            for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                for chunk, ids, offsets in _encode(
                    tokenizer, batch["text"][rows], token_bytes
                ):
                    ids_with_eos = np.insert(ids, offsets[1:], end_id)
                    yield _split_into_pieces(
                        batch["doc_id"][rows][chunk],
                        ids_with_eos,
                        np.diff(offsets) + 1,
                        capacity,
                    )
                release_memory()

    texts = docs.select(
        docs["doc_id"].cast("long"), encode_utf8(make_valid_utf8("text")).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return each token's byte length by ID, or None if splitting at `_word_end_mask` could change the tokenization."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not any(
            model.get(option)
            for option in ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
        )
        and not any(config[step] for step in ("normalizer", "padding", "truncation"))
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            set(token["content"]) & set(f" \n{_TRAILING_PUNCTUATION}")
            for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark offsets in `[0, len(data)]` where whitespace follows a visible character or punctuation follows a letter."""
    is_word_end = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    for delimiters, can_split in (
        (" \n", is_visible),
        (_TRAILING_PUNCTUATION, is_letter),
    ):
        for delimiter in delimiters:
            is_word_end[1:-1] |= can_split & (next_bytes == ord(delimiter))
    return is_word_end


def _encode(
    tokenizer: Tokenizer, texts: pa.Array, token_bytes: np.ndarray | None
) -> Iterator[tuple]:
    """Yield the row slice, concatenated token IDs and offsets of each chunk. Repeated words are tokenized once."""
    if token_bytes is None:
        yield from (
            (chunk, *_encode_whole(tokenizer, texts[chunk]))
            for chunk in iter_chunk_slices(texts)
        )
        return
    words, word_offsets = _pretokenize(texts)
    word_tokens, offsets = _encode_words(tokenizer, words.dictionary, token_bytes)
    for chunk in iter_chunk_slices(texts):
        bounds = word_offsets[chunk.start : chunk.stop + 1]
        word_ids = words.indices.to_numpy()[bounds[0] : bounds[-1]]
        sizes = offsets[word_ids + 1] - offsets[word_ids]
        yield chunk, word_tokens[
            concat_ranges(offsets[word_ids], sizes)
        ], sizes_to_offsets(sizes)[bounds - bounds[0]]


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = flatten(texts)
    is_boundary = _word_end_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize `words` and return the concatenated token IDs and the offset of each word.

    Per-string overhead is high, so words are concatenated where tokens cannot merge across them. Word boundaries are
    then recovered from the tokens' byte lengths.
    """
    data, offsets = flatten(words)
    is_boundary = ~_word_end_mask(data)[offsets]
    is_boundary[::_WORDS_PER_STRING] = True
    ids, _ = _encode_whole(tokenizer, unflatten(data, offsets[is_boundary]))
    return ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), offsets)


def _encode_whole(
    tokenizer: Tokenizer, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = [np.empty(0, ID_TYPE)], []
    for rows in iter_chunk_slices(strings):
        id_lists = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                decode(strings[rows]), add_special_tokens=False
            )
        ]
        ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
        sizes.extend(map(len, id_lists))
    return np.concatenate(ids), sizes_to_offsets(sizes)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // capacity)
    doc_indices = segment_ids(sizes_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        sizes[doc_indices] - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    packed_ids = unflatten(
        ids.view(np.uint8), sizes_to_offsets(lengths) * ID_TYPE.itemsize
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
