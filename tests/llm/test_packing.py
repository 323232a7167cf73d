import os
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import queries
from candlemill.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from candlemill.llm.tokens import ID_TYPE, default_tokenizer, token_pieces
from tests.llm import corpora
from tests.llm.corpora import (
    TABLES_DIR,
    assert_same_multiset,
    make_documents,
    generate_text,
    read_table_rows,
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + length <= capacity), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def reference_chunks(
    docs: list[tuple], capacity: int, tokenizer_file: str
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    chunks = []
    for doc_id, text, *_ in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def assert_best_fit(rows: list, capacity: int) -> None:
    bin_loads = []
    for _, chunks in groupby(
        sorted(rows, key=lambda row: (row.sequence_id, row.offset)),
        lambda row: row.sequence_id,
    ):
        offsets, lengths = zip(*[(row.offset, row.length) for row in chunks])
        assert offsets == (0, *accumulate(lengths[:-1]))
        bin_loads.append(sum(lengths))
    assert sorted(bin_loads) == reference_best_fit(
        [row.length for row in rows], capacity
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_plan_from_length_histogram_matches_reference_best_fit(lengths):
    bin_loads: Counter = Counter()
    for slots in plan_best_fit(Counter(lengths), 20):
        for rank in range(slots.end_rank - slots.first_rank):
            sequence_id = slots.first_sequence + rank // slots.each
            assert (
                bin_loads[sequence_id]
                == slots.first_offset + rank % slots.each * slots.length
            )
            bin_loads[sequence_id] += slots.length
    assert sorted(bin_loads.values()) == reference_best_fit(lengths, 20)


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 2049)}, 2048)
        )
        < 20_000
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    fragments = "a é ß 's ' 1 ! . , a. 語 <|endoftext|>"
    whitespace_texts = [
        generate_text(seed, 40, fragments)
        .replace("1", "\n ")
        .replace("!", "\u00a0\u0085\t")
        for seed in range(60)
    ]
    rows = corpora.make_edge_case_rows() + [
        (doc_id, text, None) for doc_id, text in enumerate(whitespace_texts)
    ]
    docs = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA)
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    assert_same_multiset(
        token_pieces(docs, path, 64).collect(), reference_chunks(rows, 64, path)
    )


def test_packs_duplicate_rows_and_skewed_lengths_regardless_of_partitioning(spark):
    rows = [(i % 50 or None, 0, 7 if i % 3 else i % 16 + 1) for i in range(900)]
    chunks = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, piece int, length long")
    )
    packed = pack_pieces(chunks, 16).collect()
    assert_best_fit(packed, 16)
    assert_same_multiset((row[:3] for row in packed), rows)
    assert_same_multiset(pack_pieces(chunks.repartition(3), 16).collect(), packed)
    corpora.assert_conflicting_columns_preserved(packed)
    with pytest.raises(ValueError, match="no length between 1 and 8"):
        pack_pieces(chunks, 8)


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs = make_documents(spark, [None, *(generate_text(i, i) for i in range(40))])
    packed = pack_pieces(token_pieces(docs, default_tokenizer(), 32), 32)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for chunk in packed.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[4 * chunk.offset :][: 4 * chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_handles_empty_table(spark):
    assert (
        assemble_sequences(
            pack_pieces(token_pieces(make_documents(spark, []), default_tokenizer()))
        ).collect()
        == []
    )


def test_query_packs_every_chunk(spark):
    rows = queries.packed_pieces(spark, TABLES_DIR).collect()
    chunks = reference_chunks(
        read_table_rows(spark, "documents", "doc_id", "text"), 2048, default_tokenizer()
    )
    assert_same_multiset(
        (row[:5] for row in rows),
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks],
    )
    assert_best_fit(rows, 2048)
