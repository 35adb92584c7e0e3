import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from synthledger.llm import jobs, packing, tokens
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import read_input_records, collect_dicts, collect_multiset

FRAGMENTS = [
    *" \n\t\xa0　\x1c\x85'.,!?@-éŉǅ中7🙂",
    "  ",
    "the",
    "It",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.just(" ") | st.text(max_size=2)).map(
    "".join
)


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.read_tokenizer(jobs.tokenizer_path()))


def encode_texts(encoder, *texts):
    return encoder.encode(pa.array(["not asked for", *texts])[1:]).to_pylist()


@settings(max_examples=2000, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_cached_encoding_matches_tokenizer(encoder, token_ids, texts):
    assert encode_texts(encoder, *texts) == [
        tokens.pack_token_ids(token_ids(text)[:-1]) for text in texts
    ]


def test_encodes_low_code_points_at_all_word_boundaries(
    encoder, token_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 5)
    text = "".join(
        "a_ _b_.\n_  _\nc".replace("_", chr(code_point)) for code_point in range(0x3100)
    )
    assert encode_texts(encoder, text) == [tokens.pack_token_ids(token_ids(text)[:-1])]


def test_encoder_supports_word_bpe_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  WORDS, here"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(tokens.Encoder(tokens.read_tokenizer(path)), text) == [
        tokens.pack_token_ids(expected)
    ]


def test_piece_lengths():
    assert packing.piece_lengths(1, 1024) == [1]
    assert packing.piece_lengths(1024, 1024) == [1024]
    assert packing.piece_lengths(2048 + 512 + 5, 1024) == [1024, 1024, 512, 4, 1]


def test_edge_case_rows_round_trip(odd_docs, no_docs, token_ids):
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected.update(
            (doc_id, position, token) for position, token in enumerate(token_ids(text))
        )
    chunks = collect_dicts(packing.pack(odd_docs, jobs.tokenizer_path()))
    actual = Counter()
    for chunk in chunks:
        ids = np.frombuffer(chunk["ids"], "<u4").tolist()
        actual.update(
            (chunk["doc_id"], *indexed_token)
            for indexed_token in enumerate(ids, chunk["start"])
        )
    assert actual == expected
    assert sorted(chunk["sequence_id"] for chunk in chunks) == list(range(len(chunks)))
    assert not collect_dicts(packing.pack(no_docs, jobs.tokenizer_path()))


def test_batches_are_bucketed_by_length_regardless_of_partitioning(spark, as_if_large):
    docs = documents(spark, [generate_text(seed, 3 * seed) for seed in range(60)])
    chunks_df = packing.decompose(docs, jobs.tokenizer_path(), max_length=32)
    bucketed_df = packing.bucket(chunks_df, batch_tokens=64)
    rows = collect_dicts(bucketed_df.orderBy("sequence_id"))
    assert [row["length"] for row in rows] == sorted(
        (row["length"] for row in rows), reverse=True
    )
    batch_sizes = Counter((row["length"], row["batch"]) for row in rows)
    for (length, batch), size in batch_sizes.items():
        assert size * length == 64 or (length, batch + 1) not in batch_sizes
    assert collect_multiset(
        packing.bucket(chunks_df.repartition(3), batch_tokens=64)
    ) == collect_multiset(bucketed_df)


def test_max_length_must_be_power_of_two(no_docs):
    with pytest.raises(ValueError, match="power of two"):
        packing.pack(no_docs, jobs.tokenizer_path(), max_length=1000)


def test_packed_sequences_job_covers_all_tokens(spark, small_dir, token_ids):
    rows = collect_dicts(jobs.packed_sequences(spark, small_dir))
    chunks_by_doc = defaultdict(list)
    assert len({row["sequence_id"] for row in rows}) == len(rows)
    for row in sorted(rows, key=lambda row: row["start"]):
        chunks_by_doc[row["doc_id"]].append(row)
    for doc in read_input_records(small_dir, "documents"):
        ids = np.array(token_ids(doc["text"]), "<u4")
        position = 0
        for chunk in chunks_by_doc[doc["doc_id"]]:
            assert chunk["length"] <= 1024 and chunk["length"].bit_count() == 1
            assert (chunk["start"], chunk["offset"], chunk["doc_tokens"]) == (
                position,
                0,
                len(ids),
            )
            assert chunk["ids_crc32"] == zlib.crc32(
                ids[position : position + chunk["length"]]
            )
            position += chunk["length"]
        assert position == len(ids)
