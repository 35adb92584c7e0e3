"""Encode text with a `tokenizers` file, caching the token ids of each distinct word per task."""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from synthledger.llm.batches import release_memory, batch_slices, use_small_batches

ID_BYTES = 4
MAX_CACHED_WORDS = 340_000

# UTF-8 Latin letters with an optional leading space. The byte-level pre-tokenizer never splits these.
_PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]++|\xC3[^\x97\xB7]|[\xC4-\xC8].)++")


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer definition. It is shipped with the tasks, so executors don't need the file."""
    return Path(path).read_text("utf-8")


def count_tokens(texts: Column, tokenizer_path: str) -> Column:
    """Count the tokens in each non-null text, without adding special tokens."""
    definition = read_tokenizer(tokenizer_path)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(definition)
        for batch in batches:
            byte_lengths = [
                pc.binary_length(encoder.encode(batch[chunk]))
                for chunk in batch_slices(batch)
            ]
            yield pa.array(np.concatenate(byte_lengths) // ID_BYTES)

    use_small_batches()
    return arrow_udf(count_batch_tokens, "long")(texts)


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, untruncated.

    A byte-level tokenizer splits a text into words and encodes each independently. Texts are
    therefore split where the pre-tokenizer is guaranteed to split, and each part's ids are cached.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._ids = _WordCache(tokenizer)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. `texts` must not contain nulls."""
        if not self._by_word:
            packed_ids = [
                _encode_and_pack(self._tokenizer, text) for text in texts.to_pylist()
            ]
            return pa.array(packed_ids, pa.large_binary())
        texts = pa.concat_arrays([texts]).cast(
            pa.large_binary()
        )  # Copy to drop any slice offset.
        text_offsets = get_value_offsets(texts)
        word_offsets = self._word_borders(texts)
        words = reslice_binary_array(texts, word_offsets).dictionary_encode()
        unique_word_ids = [
            self._ids[word] for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(unique_word_ids, pa.large_binary()).take(words.indices)
        release_memory()
        return reslice_binary_array(
            ids, get_value_offsets(ids)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _word_borders(self, texts: pa.Array) -> np.ndarray:
        """Return offsets in the concatenated texts where the pre-tokenizer splits in any context."""
        offsets = get_value_offsets(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
        is_visible = (data > 0x20) & (data < 0x7F)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        # Non-ASCII whitespace starts with byte C2 or E1 to E3 in UTF-8.
        is_non_space = is_visible | (data > 0xC2) & (data < 0xE1) | (data > 0xE3)
        is_single_newline = (
            is_visible[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
        )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
        is_boundary[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
        is_boundary[2:-1] |= is_single_newline
        for (
            token
        ) in (
            self._added
        ):  # Matched before pre-tokenization, so don't split texts containing them.
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class _WordCache(dict):
    """A bounded cache mapping UTF-8 text to its packed token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        # Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
        non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        code_points = (
            0x100 + non_printable.index(byte) if byte in non_printable else byte
            for byte in range(256)
        )
        self._spelling = "".join(map(chr, code_points))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if _PLAIN_WORD_PATTERN.fullmatch(word):
            mapped_word, _ = codecs.charmap_decode(word, "strict", self._spelling)
            ids = pack_token_ids([token.id for token in self._merge(mapped_word)])
        else:
            ids = _encode_and_pack(self._tokenizer, word.decode())
        self[word] = ids
        return ids


def _encode_and_pack(tokenizer: Tokenizer, text: str) -> bytes:
    return pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def get_value_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each value in an unsliced binary array, plus the end offset."""
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def reslice_binary_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy view of a binary array's data, split at the given offsets."""
    buffers = [None, pa.py_buffer(offsets), values.buffers()[2]]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
