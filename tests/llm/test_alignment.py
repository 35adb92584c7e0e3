import hashlib
import struct
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from synthledger.llm import alignment, jobs, vocabularies
from tests.llm.support import documents, generate_text
from tests.support import read_input_records, collect_dicts

FRAGMENTS = [
    *"aeT1'.; \n\r\t\0é中🙂ﬁ▁\u00a0\u2028",
    "  ",
    *"the 's <s> <|endoftext|> <0x41>".split(),
]
METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@pytest.fixture(scope="module")
def paths():
    return jobs.tokenizer_path(), jobs.tokenizer_path(name=jobs.SECOND_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def aligner(paths):
    path_a, path_b = paths
    return alignment.Aligner(
        vocabularies.byte_level(path_a),
        vocabularies.load_sentencepiece_vocabulary(path_b),
    )


@pytest.fixture(scope="module")
def encoders(aligner):
    return aligner.a.new_encoder(), aligner.b.new_encoder()


@pytest.fixture(scope="module")
def tokenize(paths):
    """Return a function that encodes a full text to (token id, byte length) pairs per tokenizer."""
    tokenizer_a = Tokenizer.from_file(paths[0])
    tokenizer_b = SentencePieceProcessor(model_file=paths[1])
    tokenizer_a.encode_special_tokens = True

    def piece_size(token_id):
        return (
            1
            if tokenizer_b.is_byte(token_id)
            else len(tokenizer_b.id_to_piece(token_id).replace("▁", " ").encode())
        )

    def tokenize(text):
        a = tokenizer_a.encode(" " + text, add_special_tokens=False)
        b = tokenizer_b.encode(text)
        return list(zip(a.ids, map(len, a.tokens))), list(zip(b, map(piece_size, b)))

    return tokenize


def reference_links(a, b):
    """Return the index pairs of all tokens whose byte ranges overlap."""
    token_index_by_byte = (
        [i for i, (_, size) in enumerate(tokens) for _ in range(size)]
        for tokens in (a, b)
    )
    return sorted(set(zip(*token_index_by_byte, strict=True)))


def reference_groups(a, b):
    end_offsets = [list(accumulate(size for _, size in tokens)) for tokens in (a, b)]
    shared_ends = set(end_offsets[0]) & set(end_offsets[1])
    left, right = (
        "".join(
            f"{token_id}{';' if end in shared_ends else ','}"
            for (token_id, _), end in zip(tokens, ends)
        )
        for tokens, ends in zip((a, b), end_offsets)
    )
    return list(map("|".join, zip(left.split(";"), right.split(";"), strict=True)))[:-1]


def reference_results(tokenize, docs):
    valid_flags = (doc["text"] and "▁" not in doc["text"] for doc in docs)
    tokenized = [
        tokenize(doc["text"]) if is_valid else ([], [])
        for doc, is_valid in zip(docs, valid_flags)
    ]
    pairs_by_doc = [
        [(a[i][0], b[j][0]) for i, j in reference_links(a, b)] for a, b in tokenized
    ]
    counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc, (a, b), pairs in zip(docs, tokenized, pairs_by_doc):
        groups = reference_groups(a, b)
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in pairs)
        metrics = (
            len(a),
            len(b),
            len(groups),
            len(pairs),
            n_best,
            sum(map(counts.get, pairs)),
        )
        yield doc["doc_id"], *metrics, ";".join(groups)


def collect_results(rows, groups_col):
    return Counter(
        tuple(row[name] for name in ("doc_id", *METRIC_COLUMNS, groups_col))
        for row in collect_dicts(rows)
    )


@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join), min_size=1)
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, tokenize, texts):
    for side, encoder in enumerate(encoders):
        actual = encoder.encode(pa.array([" " + text for text in texts])).to_pylist()
        assert [list(struct.iter_unpack("<I", ids)) for ids in actual] == [
            [(token_id,) for token_id, _ in tokenize(text)[side]] for text in texts
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        vocabularies.byte_level(jobs.tokenizer_path(name="word_bpe_49k.json"))


def test_links_include_all_overlapping_token_pairs(spark, aligner, tokenize):
    texts = ["Unbelievably, 中文 🙂 costs 12345 €", "", generate_text(1, 40)]
    actual = collect_dicts(
        aligner.links(aligner.encode(documents(spark, texts))).orderBy("doc_id", "end")
    )
    expected = []
    for doc_id in (0, 2):
        a, b = tokenize(texts[doc_id])
        for i, j in reference_links(a, b):
            end = min(
                sum(size for _, size in tokens) for tokens in (a[: i + 1], b[: j + 1])
            )
            expected.append((doc_id, end, i, a[i][0], j, b[j][0]))
    assert [tuple(row.values())[1:] for row in actual] == expected


@pytest.mark.parametrize("limit", [0, 10**6], ids=["joined", "broadcast"])
def test_handles_edge_case_rows(
    spark, aligner, tokenize, odd_docs, no_docs, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", limit)
    monkeypatch.setattr(alignment, "MAX_HELD_COUNTS", limit)
    extra_texts = [
        "a▁b",
        "<|endoftext|> and </s>",
        "  spaces  ",
        "x" * 5_000,
        *["the same"] * 2_000,
    ]
    docs = odd_docs.unionByName(documents(spark, extra_texts), allowMissingColumns=True)
    result_df = aligner.scored_groups(aligner.encode(docs))
    assert collect_results(result_df, "groups") == Counter(
        reference_results(tokenize, collect_dicts(docs))
    )
    assert not collect_dicts(aligner.scored_groups(aligner.encode(no_docs)))


def test_invalid_utf8_yields_no_tokens(spark, aligner):
    # The text is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    result_df = aligner.scored_groups(aligner.encode(docs))
    assert collect_results(result_df, "groups") == {(1, 0, 0, 0, 0, 0, 0, ""): 1}


def test_job_matches_reference(spark, small_dir, tokenize):
    expected = Counter(
        (*metrics, hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for *metrics, groups in reference_results(
            tokenize, read_input_records(small_dir, "documents")
        )
    )
    assert (
        collect_results(jobs.token_alignment(spark, small_dir), "groups_sha256")
        == expected
    )
