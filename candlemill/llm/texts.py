"""Vectorized processing of whole texts with NumPy, in chunks of bounded size."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from candlemill.llm.arrays import sizes_to_offsets
from candlemill.llm.rows import encode_utf8

CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**14

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def apply_text_udf(
    func: Callable[..., Mapping[str, object]],
    schema_ddl: str,
    *extra_columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = CHUNK_ROWS,
) -> Column:
    """Apply `func` to chunks of `text` and `extra_columns`, returning a struct column that matches `schema_ddl`.

    `func` must return a mapping from field names to arrays.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for rows in iter_chunk_slices(columns[0], chunk_bytes, chunk_rows):
            result = func(*[column[rows] for column in columns])
            chunks.append(
                pa.record_batch(dict(result), pa.schema(arrow_type)).to_struct_array()
            )
        release_memory()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return arrow_udf(process_batch, schema).asNondeterministic()(
        encode_utf8("text"), *extra_columns
    )


def release_memory() -> None:
    """Release unused Arrow pool memory, which would otherwise be held by the idle Python workers Spark keeps alive."""
    pa.default_memory_pool().release_unused()


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within `max_bytes` and `max_rows`. An oversized text gets its own chunk."""
    _, offsets = flatten(texts)
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into an array of byte strings. This is the inverse of `flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = False
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on `separators` and return the words and each text's word offset. `lower` affects ASCII only."""
    data, offsets = flatten(texts)
    content = data.tobytes().lower() if lower else data.tobytes()
    is_word_byte = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    follows_word_byte = np.append(False, is_word_byte)
    follows_word_byte[offsets] = False
    is_word_start = is_word_byte & ~follows_word_byte[:-1]
    word_bytes = np.frombuffer(content.translate(None, separators), np.uint8)
    words = unflatten(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def decode(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the offset of each string."""
    return np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"), sizes_to_offsets(
        [len(text) for text in strings]
    )


def letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `code_points`, but lowercased, with each run of non-letters collapsed to 0 and each text bounded by 0s."""
    points, offsets = code_points([f" {text.lower()} " for text in decode(texts)])
    is_letter = np.strings.isalpha(points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return (points * is_letter)[keep_mask], sizes_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )


def extend_hash(hashes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with one more symbol. Use the high bits, which are well mixed."""
    return (
        (hashes >> np.uint64(29)) + hashes + symbols + np.uint64(1)
    ) * _HASH_MULTIPLIER
