import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from furrow.llm import jobs, packing, tokens
from furrow.llm.packing import SequenceLimits
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"aZsÉßÿ×ª.,'<|#7Σİ😀 \t\n\x0b\x1c\x85\xa0̸́̌\0J=",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_vocabulary_path(file_name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(get_vocabulary_path(request.param)).read_text("utf-8")
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_within_limits(limits, chunks):
    """Assert that sequences are contiguous and within token and segment limits; return their count."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id].append(chunk.length)
    assert all(
        sum(s) <= limits.tokens and len(s) <= limits.segments
        for s in sequences.values()
    )
    return len(sequences)


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_is_correct_after_cache_eviction(ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2000)
    encoder = tokens.Encoder(Path(get_vocabulary_path()).read_text("utf-8"))
    for seed in range(5):
        assert encoder.encode(pa.array([prose(seed, 50)]))[0].tolist() == ids_of(
            prose(seed, 50)
        )


def test_dot_product_packing_pairs_complementary_chunks():
    lengths = np.array([5, 5, 5, 5])
    loss_token_counts = np.array([1, 1, 4, 4])
    sequence_ids, offsets = packing.dot_product_packing(
        lengths, loss_token_counts, SequenceLimits(10, 4, 5)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [5, 5, 0, 0])
    with pytest.raises(ValueError):
        packing.dot_product_packing(lengths, loss_token_counts, SequenceLimits(4, 4, 5))


def test_instruction_packing_respects_all_limits_and_preserves_tokens(spark, ids_of):
    # Synthetic prompts and responses.
    rows = [(n, prose(n, n % 13), prose(-n, n * 7 % 5)) for n in range(300)]
    rows += [
        (300, None, None),
        (301, prose(1, 90), prose(2, 90)),
        (302, prose(3, 90), ""),
    ]
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=24)
    pairs_df = spark.createDataFrame(
        rows, "n long, prompt string, response string"
    ).coalesce(2)
    chunks_df = packing.cut(
        packing.tokenize_instructions(pairs_df, get_vocabulary_path(), 2), limits
    )
    packed_df = packing.place(chunks_df, limits, pool_pieces=100)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assert_within_limits(limits, packed_df.collect()) == len(sequences)
    assert all(row.loss_mask.count("1") <= 24 for row in sequences.values())

    actual = defaultdict(list)
    for chunk in packed_df.orderBy("start").collect():
        sequence = sequences[chunk.sequence_id]
        tokens_with_mask = list(
            zip(np.frombuffer(sequence.ids, "<u4"), sequence.loss_mask)
        )
        actual[chunk.n] += tokens_with_mask[chunk.offset : chunk.offset + chunk.length]
    for n, prompt, response in rows:
        assert actual[n] == [(i, "0") for i in ids_of(prompt)] + [
            (i, "1") for i in [*ids_of(response), 2]
        ]


def test_packs_all_edge_case_and_duplicate_rows(spark, ids_of):
    rows = make_edge_case_rows() + [(1, "again")] * 200
    docs_df = with_conflicting_columns(
        documents(spark, rows), "start", "total", "pool", "ids", "draw"
    )
    chunks_df = packing.cut(
        packing.tokenize_documents(docs_df, get_vocabulary_path(), 2).drop("text")
    )
    packed_chunks = packing.place(chunks_df, pool_pieces=20).collect()
    assert_within_limits(SequenceLimits(), packed_chunks)
    assert sum(chunk.length for chunk in packed_chunks) == sum(
        len(ids_of(text)) + 1 for _, text in rows
    )
    assert {(chunk.total, chunk.pool, chunk.draw) for chunk in packed_chunks} == {
        ("mine",) * 3
    }


def test_empty_table(spark):
    assert (
        jobs.build_packing_plan(jobs.tokenize_and_chunk(documents(spark, []))).count()
        == 0
    )


def test_job_packs_every_token_once_with_low_padding(spark, medium_data, ids_of):
    docs_df = jobs.read_table(spark, medium_data, "documents")
    chunks = jobs.packed_sequences(spark, medium_data).orderBy("start").collect()
    expected = {
        row.doc_id: np.array([*ids_of(row.text), 2], "<u4") for row in docs_df.collect()
    }
    token_counts = dict.fromkeys(expected, 0)
    for chunk in chunks:
        token_ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert assert_within_limits(SequenceLimits(), chunks) * 4096 < 1.01 * sum(
        token_counts.values()
    )
    assert_same_rows(
        jobs.build_packing_plan(jobs.tokenize_and_chunk(docs_df.repartition(3))), chunks
    )
