"""Test sequence packing with an exact round trip, and first-fit placement against a linear scan of the bins."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from modelward.llm import jobs
from modelward.llm.packing import (
    TournamentTree,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from modelward.llm.tokenizing import Encoder, load_tokenizer_json
from tests.llm.support import (
    to_multiset,
    make_edge_case_documents,
    make_random_text,
    table,
    with_conflicting_columns,
)

TOKENIZER_DEFINITION = load_tokenizer_json(jobs.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)


def tokenize_document(text: str | None) -> np.ndarray:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder, reference = (
        factory(load_tokenizer_json(name)) for factory in (Encoder, Tokenizer.from_str)
    )
    edge_cases = st.sampled_from(
        [*" \n\u00a0\u0301\x1fΣİ'1.", "'s", "<|endoftext|>", "word"]
    )

    @settings(deadline=None, max_examples=200, database=None)
    @given(st.lists(st.text() | st.lists(edge_cases).map("".join), min_size=1))
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_tournament_tree_finds_first_fit_bin():
    tree = TournamentTree(100)
    loads = [0] * 500
    rng = random.Random(0)
    for size in (rng.randint(1, 100) for _ in range(500)):
        bin_index = next(i for i, load in enumerate(loads) if load + size <= 100)
        assert tree.place(size) == (bin_index, loads[bin_index])
        loads[bin_index] += size
    with pytest.raises(ValueError, match="exceeds the length"):
        tree.place(101)


def test_packs_each_group_first_fit_decreasing_and_separates_duplicates(session):
    rng = random.Random(0)
    chunks = [(n, rng.randint(1, 60)) for n in range(1, 400)]
    chunks_df = table(
        session, chunks + chunks[:200] + [(0, 7)] * 201, "doc_id bigint, length bigint"
    )
    packed = pack_chunks(chunks_df, sequence_length=100, group_pieces=100).toPandas()
    packed["bin"], packed["group"] = divmod(packed.sequence_id, 8)
    for _, group in packed.groupby("group"):
        loads, expected = [0] * len(group), []
        for length in sorted(group.length, reverse=True):
            bin_index = next(i for i, load in enumerate(loads) if load + length <= 100)
            expected.append((bin_index, loads[bin_index], length))
            loads[bin_index] += length
        assert to_multiset(
            zip(group["bin"], group.offset, group.length)
        ) == to_multiset(expected)

    is_hot_key = packed.doc_id == 0
    assert (
        len(packed) == 800
        and not packed[~is_hot_key].duplicated(["doc_id", "sequence_id"]).any()
    )
    assert packed[is_hot_key].group.value_counts().max() < 35


def test_packing_round_trip_preserves_all_tokens(spark, cramped):
    docs = make_edge_case_documents() + [
        (n, make_random_text(n, n)) for n in range(20, 220)
    ]

    def pack_documents(session, data):
        data = with_conflicting_columns(table(session, data), "length", "offset")
        chunks_df = tokenize_and_chunk(
            data, TOKENIZER_DEFINITION, 2, sequence_length=1000
        )
        return pack_chunks(chunks_df, sequence_length=1000, group_pieces=200)

    packed_df = pack_documents(spark, docs)
    assert to_multiset(packed_df.drop("ids")) == to_multiset(
        pack_documents(cramped, docs[::-1]).drop("ids")
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 1000).collect()
    }
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start,
            bytes(
                sequences[chunk.sequence_id].ids[4 * chunk.offset :][: 4 * chunk.length]
            ),
        )
        for chunk in packed_df.collect()
    )
    encoded = [(n, tokenize_document(text)) for n, text in docs]
    assert actual == Counter(
        (n, start, ids[start : start + 1000].tobytes())
        for n, ids in encoded
        for start in range(0, len(ids), 1000)
    )


def test_skips_padding_when_length_is_a_power_of_two(spark):
    rows = [(0, 0, 3, bytes(12)), (0, 3, 1, b"\x01\0\0\0"), (1, 0, 3, bytes(12))]
    chunks_df = table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(
        assemble_sequences(chunks_df, pad_id=9, sequence_length=6).collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert ids == [[0, 0, 0, 1], [0, 0, 0, 9, 9, 9]] and sequences[0].piece_offsets == [
        0,
        3,
    ]


def test_handles_empty_input(spark):
    assert jobs.pack_with_checksums(table(spark, [])).collect() == []


def test_job_packs_all_tokens_with_high_utilization(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    ids_by_doc = {n: tokenize_document(text) for n, text in zip(docs.doc_id, docs.text)}
    chunks = (
        jobs.packed_pieces(spark, sample_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    for chunk in chunks.itertuples():
        token_ids = ids_by_doc[chunk.doc_id]
        checksum = zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length].tobytes()
        )
        assert (chunk.doc_tokens, chunk.ids_crc32) == (len(token_ids), checksum)
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        n: len(ids_by_doc[n]) for n in ids_by_doc
    }
    lengths = chunks.groupby("sequence_id").length
    assert (lengths.cumsum() - chunks.length == chunks.offset).all()
    assert lengths.sum().max() <= 4096 and lengths.sum().mean() > 0.99 * 4096
