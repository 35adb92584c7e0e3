"""Align two tokenizations of a corpus to transfer logits, labels or embeddings between them.

Both tokenizers, A and B, encode the text with a leading space. A *link* pairs an A token and a B
token whose byte ranges overlap. Token boundaries common to both split a text into *groups*.

Tasks work on Arrow arrays: the id lists are flattened, a cumulative sum per document gives each
token's end offset, and the two sides are hash joined on document and end offset. Each task
pre-aggregates its link counts per id pair and Spark merges them, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    nullif,
    try_validate_utf8,
    when,
)

from synthledger.llm.batches import release_memory, batch_slices, use_small_batches
from synthledger.llm.corpus import stored
from synthledger.llm.tokens import ID_BYTES, reslice_binary_array, get_value_offsets
from synthledger.llm.vocabularies import Vocabulary
from synthledger.operators.joins import skew_aware_join
from synthledger.session import default_settings

# Counts are broadcast rather than joined for up to this many id pairs (17 bytes each).
MAX_BROADCAST_PAIRS = 2_000_000
# A task flushes its partial counts to Spark once it has buffered this many.
MAX_HELD_COUNTS = 1_000_000

_PAIR_COLUMNS = ["a_id", "b_id"]
_DOCUMENT_SCHEMA = "row long, doc_id long"
_GROUPS_SCHEMA = f"{_DOCUMENT_SCHEMA}, n_a long, n_b long, n_groups long, n_links long, groups string"
_OFFSET_BITS = 32
# Token id frequencies are highly skewed, which the default codec does not exploit.
_ZSTD_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class Aligner:
    """Aligns two vocabularies' tokens. Call `encode` once and pass its result to other methods."""

    a: Vocabulary
    b: Vocabulary

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Materialize a table with a unique `row`, `doc_id`, and packed `a_ids` and `b_ids`.

        A text has no tokens if it is null, empty or not valid UTF-8, or if either tokenizer's ids
        do not decode back to it. Texts are never truncated; a task needs about 50 times a text's
        size in memory. Duplicate rows and null ids are kept, and other columns are ignored.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoders = [(vocab, vocab.new_encoder()) for vocab in (self.a, self.b)]
            for batch in _slice_batches(batches, "text"):
                texts = batch["text"]
                ids = [
                    _unpack_ids(encoder.encode(texts), f"<u{ID_BYTES}")
                    for _, encoder in encoders
                ]
                is_lossless = pc.and_(
                    _decodes_to_text(self.a, ids[0], texts),
                    _decodes_to_text(self.b, ids[1], texts),
                )
                a_ids, b_ids = (
                    pc.if_else(is_lossless, _pack_ids(token_ids, vocab.id_type), b"")
                    for token_ids, (vocab, _) in zip(ids, encoders)
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "a_ids": a_ids, "b_ids": b_ids}
                )

        use_small_batches()
        prefixed_text = concat(lit(" "), nullif(try_validate_utf8("text"), lit("")))
        texts_df = docs_df.select(
            col("doc_id").cast("long"), prefixed_text.alias("text")
        ).fillna({"text": ""})
        encoded_df = texts_df.mapInArrow(
            encode_batches, "doc_id long, a_ids binary, b_ids binary"
        )
        with default_settings(docs_df.sparkSession, _ZSTD_CONF):
            return stored(encoded_df.withColumn("row", monotonically_increasing_id()))

    def links(self, encoded_df: DataFrame) -> DataFrame:
        """Return each link with its document, `end` byte offset, and both tokens' index and id."""

        def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, "a_ids"):
                a, b = self._sides(batch)
                links = _build_links(a, b)
                doc_indices = links["document"]
                link_columns = {
                    "end": pc.bit_wise_and(links["key"], (1 << _OFFSET_BITS) - 1),
                    "a_index": pc.subtract(links["a"], a.ids.offsets.take(doc_indices)),
                    "a_id": links["a_id"],
                    "b_index": pc.subtract(links["b"], b.ids.offsets.take(doc_indices)),
                    "b_id": links["b_id"],
                }
                doc_keys = batch.select(["row", "doc_id"]).take(doc_indices)
                yield _concat_columns(doc_keys, pa.record_batch(link_columns))

        link_schema = "end long, a_index long, a_id int, b_index long, b_id int"
        return encoded_df.mapInArrow(link_batches, f"{_DOCUMENT_SCHEMA}, {link_schema}")

    def pair_counts(self, encoded_df: DataFrame) -> DataFrame:
        """Return the corpus-wide link `count` for each linked (`a_id`, `b_id`) pair.

        A pair is `best` if no other pair has a higher count for its `b_id`.
        """

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in _slice_batches(batches, "a_ids"):
                buffer.append(
                    _count_links(_build_links(*self._sides(batch)), _PAIR_COLUMNS)
                )
                if sum(map(len, buffer)) >= MAX_HELD_COUNTS:
                    yield from _merge_link_counts(buffer)
                    buffer = []
            yield from _merge_link_counts(buffer)

        partial_counts_df = encoded_df.mapInArrow(
            compute_partial_counts, "a_id int, b_id int, links long"
        )
        counts_df = partial_counts_df.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("links").alias("count")
        )
        max_count = F.max("count").over(
            Window.partitionBy("b_id")
        )  # At most one row per `a_id`.
        return counts_df.withColumn("best", col("count") == max_count)

    def groups(self, encoded_df: DataFrame) -> DataFrame:
        """Return `n_a`, `n_b`, `n_groups`, `n_links` and a `groups` string for each document.

        The string lists the decimal ids in order, as in `a1,a2|b1;a3|b2,b3`. It is empty for a
        document with no tokens.
        """

        def summarize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, "a_ids"):
                a, b = self._sides(batch)
                yield _summarize_alignment(batch, a, b, _build_links(a, b))

        return encoded_df.mapInArrow(summarize_batches, _GROUPS_SCHEMA)

    def scored_groups(self, encoded_df: DataFrame) -> DataFrame:
        """Return `groups` with each document's links scored by the corpus-wide `pair_counts`.

        `n_best` counts the links whose pair is `best`, and `count_sum` sums the links' pair counts.
        Both are 0 for a document with no tokens. Empty input produces an empty result.
        """
        counts_df = stored(self.pair_counts(encoded_df))
        if counts_df.count() <= MAX_BROADCAST_PAIRS:
            return self._scored_by_broadcast(encoded_df, counts_df)
        return self._scored_by_join(encoded_df, counts_df)

    def _scored_by_broadcast(
        self, encoded_df: DataFrame, counts_df: DataFrame
    ) -> DataFrame:
        table = counts_df.toArrow().sort_by(
            [(name, "ascending") for name in _PAIR_COLUMNS]
        )
        columns = (
            _key(*table.select(_PAIR_COLUMNS).columns),
            table["count"],
            table["best"],
        )
        broadcast_counts = encoded_df.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in columns]
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys, counts, is_best = broadcast_counts.value
            for batch in _slice_batches(batches, "a_ids"):
                a, b = self._sides(batch)
                links = _build_links(a, b)
                pair_keys = _key(links["a_id"], links["b_id"]).dictionary_encode()
                lookup_indices = np.searchsorted(keys, pair_keys.dictionary)[
                    pair_keys.indices
                ]
                doc_offsets = _document_offsets(links["document"], len(batch))
                scores = {
                    name: np.diff(
                        np.append(0, np.cumsum(values[lookup_indices]))[doc_offsets]
                    )
                    for name, values in (("n_best", is_best), ("count_sum", counts))
                }
                yield _concat_columns(
                    _summarize_alignment(batch, a, b, links), pa.record_batch(scores)
                )

        return encoded_df.mapInArrow(
            score_batches, f"{_GROUPS_SCHEMA}, n_best long, count_sum long"
        )

    def _scored_by_join(self, encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
        def count_document_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches, "a_ids"):
                links = _build_links(*self._sides(batch))
                links = links.append_column("row", batch["row"].take(links["document"]))
                yield from _count_links(links, ["row", *_PAIR_COLUMNS]).to_batches()

        doc_pairs_df = encoded_df.mapInArrow(
            count_document_pairs, "row long, a_id int, b_id int, links long"
        )
        scores_df = (
            skew_aware_join(doc_pairs_df, counts_df, _PAIR_COLUMNS, "inner")
            .groupBy("row")
            .agg(
                F.sum(when(col("best"), col("links"))).alias("n_best"),
                F.sum(col("links") * col("count")).alias("count_sum"),
            )
        )
        return (
            self.groups(encoded_df)
            .join(scores_df, "row", "left")
            .fillna(0, ["n_best", "count_sum"])
        )

    def _sides(self, batch: pa.RecordBatch) -> tuple[_TokenBatch, _TokenBatch]:
        a = _TokenBatch(
            "a", _unpack_ids(batch["a_ids"], self.a.id_type), self.a.token_bytes
        )
        return a, _TokenBatch(
            "b", _unpack_ids(batch["b_ids"], self.b.id_type), self.b.token_bytes
        )


@dataclass(frozen=True)
class _TokenBatch:
    """The token `ids` of each document in a batch, for one `side` of the alignment."""

    side: str
    ids: pa.LargeListArray
    token_bytes: pa.Array

    def ends(self) -> pa.Table:
        """Return each token's flattened index and a join `key` of its document and end offset."""
        doc_indices = pc.list_parent_indices(self.ids)
        token_lengths = pc.binary_length(self.token_bytes).take(
            pc.list_flatten(self.ids)
        )
        cumulative_bytes = pc.cumulative_sum(token_lengths)
        doc_starts = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(
            self.ids.offsets
        )
        end_offsets = pc.subtract(cumulative_bytes, doc_starts.take(doc_indices))
        return pa.table(
            {
                "key": _key(doc_indices, end_offsets),
                self.side: np.arange(len(end_offsets)),
            }
        )

    def listed(self, last_indices: pa.Array) -> pa.Array:
        """Format the ids as comma-separated strings, one per group ending at `last_indices`."""
        dict_encoded = self.ids.values.dictionary_encode()
        id_strings = dict_encoded.dictionary.cast(pa.string()).take(
            dict_encoded.indices
        )
        offsets = np.append(0, last_indices.to_numpy() + 1)
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, id_strings), ",")


def _build_links(a: _TokenBatch, b: _TokenBatch) -> pa.RecordBatch:
    """Return the links in order, with a `closes` flag on the last link of each group.

    Every token end offset on either side is also the end of exactly one link, which pairs the
    first token on each side that ends at or after that offset.
    """
    joined = a.ends().join(b.ends(), "key", join_type="full outer", use_threads=False)
    sort_order = np.argsort(joined["key"].to_numpy(), kind="stable")
    keys, *token_indices = (
        joined[name].combine_chunks().take(sort_order) for name in ("key", "a", "b")
    )
    links = {
        "key": keys,
        "document": pc.shift_right(keys, _OFFSET_BITS),
        "closes": pc.and_(*(indices.is_valid() for indices in token_indices)),
    }
    for tokens, indices in zip((a, b), map(pc.fill_null_backward, token_indices)):
        links[tokens.side] = indices
        links[f"{tokens.side}_id"] = tokens.ids.values.take(indices)
    return pa.record_batch(links)


def _summarize_alignment(
    batch: pa.RecordBatch, a: _TokenBatch, b: _TokenBatch, links: pa.RecordBatch
) -> pa.RecordBatch:
    group_ends = links.select(["document", "a", "b"]).filter(links["closes"])
    groups = pc.binary_join_element_wise(
        a.listed(group_ends["a"]), b.listed(group_ends["b"]), "|"
    )
    groups_by_doc = pa.LargeListArray.from_arrays(
        _document_offsets(group_ends["document"], len(batch)), groups
    )
    summary = {
        "n_a": a.ids.value_lengths(),
        "n_b": b.ids.value_lengths(),
        "n_groups": groups_by_doc.value_lengths(),
        "n_links": np.diff(_document_offsets(links["document"], len(batch))),
        "groups": pc.binary_join(groups_by_doc, ";"),
    }
    return _concat_columns(batch.select(["row", "doc_id"]), pa.record_batch(summary))


def _count_links(links: pa.RecordBatch, keys: list[str]) -> pa.Table:
    counts = (
        pa.table(links).group_by(keys, use_threads=False).aggregate([([], "count_all")])
    )
    return counts.rename_columns({"count_all": "links"})


def _merge_link_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    grouped = pa.concat_tables(partial_counts).group_by(
        _PAIR_COLUMNS, use_threads=False
    )
    return (
        grouped.aggregate([("links", "sum")])
        .rename_columns({"links_sum": "links"})
        .to_batches()
    )


def _decodes_to_text(
    vocab: Vocabulary, ids: pa.LargeListArray, texts: pa.Array
) -> pa.Array:
    """Return whether each id list decodes to exactly the bytes of its text."""
    tokens = vocab.token_bytes.take(ids.values)
    decoded = reslice_binary_array(tokens, get_value_offsets(tokens)[ids.offsets])
    return pc.equal(decoded, texts.cast(pa.large_binary()))


def _unpack_ids(packed: pa.Array, id_type: np.dtype | str) -> pa.LargeListArray:
    packed = pa.concat_arrays([packed]).cast(
        pa.large_binary()
    )  # Copy to drop any slice offset.
    offsets = get_value_offsets(packed) // np.dtype(id_type).itemsize
    ids = np.frombuffer(packed.buffers()[2], id_type, offsets[-1])
    return pa.LargeListArray.from_arrays(offsets, ids.astype(np.int32))


def _pack_ids(ids: pa.LargeListArray, id_type: np.dtype) -> pa.Array:
    id_bytes = pa.array(
        [ids.values.to_numpy().astype(id_type).tobytes()], pa.large_binary()
    )
    return reslice_binary_array(
        id_bytes, ids.offsets.to_numpy() * id_type.itemsize
    ).cast(pa.binary())


def _key(high: pa.Array, low: pa.Array) -> pa.Array:
    """Pack two integers of up to 32 bits into a composite key that preserves their sort order."""
    return pc.add(pc.shift_left(high.cast(pa.int64()), _OFFSET_BITS), low)


def _document_offsets(doc_indices: pa.Array, count: int) -> np.ndarray:
    """Return the start offsets of `count` documents in a sorted column, plus the end offset."""
    return np.searchsorted(doc_indices, np.arange(count + 1))


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        left.columns + right.columns, left.column_names + right.column_names
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in batch_slices(batch[name]):
            yield batch[row_slice]
    release_memory()
