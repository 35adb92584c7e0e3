"""Pack documents into training sequences by power-of-two decomposition.

Each document is split according to the binary representation of its length, and pieces of equal
length form a bucket. Every piece is a complete sequence, so none needs padding or crosses a
document boundary (Pouransari et al., "Dataset Decomposition", 2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from synthledger.functions.columns import column
from synthledger.llm.batches import batch_slices, use_small_batches, valid_utf8_text
from synthledger.llm.corpus import stored
from synthledger.llm.tokens import ID_BYTES, Encoder, pack_token_ids, read_tokenizer
from synthledger.operators.ranking import numbered

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack(
    docs: DataFrame, tokenizer_path: str, max_length: int = 1024, eos_token_id: int = 0
) -> DataFrame:
    """Run `decompose` followed by `bucket`, returning one row per training sequence."""
    return bucket(decompose(docs, tokenizer_path, max_length, eos_token_id))


def decompose(
    docs: DataFrame, tokenizer_path: str, max_length: int = 1024, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each row's `text`, append `eos_token_id` and split into pieces, longest first.

    Returns `doc_id`, `start` (token offset within the document), `length`, `doc_tokens` and `ids`
    (little-endian uint32). A null or empty text yields a single piece containing `eos_token_id`.
    Rows are split independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input yields no pieces. Each text is encoded whole and must fit in task memory.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        eos_bytes = pack_token_ids([eos_token_id])
        for batch in batches:
            for row_slice in batch_slices(batch["text"]):
                encoded_docs = [
                    ids + eos_bytes
                    for ids in encoder.encode(batch["text"][row_slice]).to_pylist()
                ]
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice], encoded_docs, max_length
                )

    use_small_batches()
    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def bucket(pieces: DataFrame, batch_tokens: int = 1 << 16, seed: int = 0) -> DataFrame:
    """Assign each piece a `sequence_id`, an `offset` in that sequence (always 0) and a `batch`.

    Sequence ids start at 0 and are ordered by descending length, in seeded random order within each
    bucket. `batch` restarts at 0 in each bucket, and every batch but the last holds `batch_tokens`
    tokens. Duplicate pieces get consecutive ids. Other columns are preserved.
    """
    passthrough_cols = pieces.drop("sequence_id", "offset", "batch").columns
    keyed_df = stored(
        pieces.select(
            monotonically_increasing_id().alias("label"),
            struct(*map(column, passthrough_cols)).alias("piece"),
        )
    )
    sort_hash = xxhash64(lit(seed), "piece.doc_id", "piece.start", "piece.doc_tokens")
    sort_keys_df = keyed_df.select("label", "piece.length", sort_hash.alias("draw"))
    ranked_df = numbered(sort_keys_df, [desc("length"), "draw"])
    bucket_starts = ranked_df.groupBy("length").agg(F.min("position").alias("first"))
    tokens_before = (col("position") - col("first")) * col("length")
    assignments = ranked_df.join(
        broadcast(bucket_starts), "length"
    ).select(  # One row per power of two.
        "label",
        (col("position") - 1).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        floor(tokens_before / batch_tokens).alias("batch"),
    )
    return keyed_df.join(assignments, "label").select(
        "piece.*", "sequence_id", "offset", "batch"
    )


def piece_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Return the fewest powers of two up to `max_length` that sum to `num_tokens`, largest first."""
    num_full_pieces, remainder = divmod(num_tokens, max_length)
    bits = reversed(range(remainder.bit_length()))
    return [max_length] * num_full_pieces + [
        1 << bit for bit in bits if remainder >> bit & 1
    ]


def _build_pieces_batch(
    doc_ids: pa.Array, encoded_docs: list[bytes], max_length: int
) -> pa.RecordBatch:
    rows = []
    for doc_index, ids in enumerate(encoded_docs):
        start, num_tokens = 0, len(ids) // ID_BYTES
        for length in piece_lengths(num_tokens, max_length):
            piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
            rows.append((doc_index, start, length, num_tokens, piece))
            start += length
    doc_indices, *columns = map(pa.array, zip(*rows))
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]
    return pa.record_batch([doc_ids.take(doc_indices), *columns], names=names)
