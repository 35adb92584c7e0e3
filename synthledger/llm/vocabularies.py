"""A common interface over tokenizer libraries for encoding texts and mapping token ids to bytes.

Special token strings are treated as plain text. A vocabulary embeds the contents of its file, so
executors don't need access to it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from synthledger.llm.tokens import (
    MAX_CACHED_WORDS,
    Encoder,
    pack_token_ids,
    read_tokenizer,
    reslice_binary_array,
    get_value_offsets,
)

SPACE_MARKER = "\u2581"
# Any common normaliser changes this text: it has extra spaces, a ligature, a capital and a tab.
_NORMALISATION_PROBE = "  \ufb01  A\t "


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and a per-task encoder factory for texts with a leading space."""

    token_bytes: pa.Array
    new_encoder: Callable[[], Encoder | PieceEncoder]

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian integer type that holds every token id."""
        return np.min_scalar_type(len(self.token_bytes) - 1).newbyteorder("<")


def byte_level(path: str) -> Vocabulary:
    """Load a byte-level vocabulary from a `tokenizers` file."""
    config = json.loads(read_tokenizer(path))
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    definition = json.dumps(config)
    tokenizer = Tokenizer.from_str(definition)
    if not isinstance(tokenizer.pre_tokenizer, ByteLevel):
        raise ValueError(f"{path} is not a byte-level tokenizer")

    # Non-printable Latin-1 bytes are mapped, in order, to code points starting at U+0100.
    non_printable = sorted(set(range(0x100)) - set(map(ord, ByteLevel.alphabet())))
    code_point_to_byte = dict(enumerate(non_printable, 0x100))
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = [
        added_tokens.get(token_id)
        or (tokenizer.id_to_token(token_id) or "")
        .translate(code_point_to_byte)
        .encode("latin-1")
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    ]
    return Vocabulary(
        pa.array(token_bytes, pa.large_binary()), partial(Encoder, definition)
    )


def load_sentencepiece_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a `sentencepiece` model, which must add a prefix space to each text."""
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    if not processor.normalize("a").startswith(SPACE_MARKER):
        raise ValueError(f"{path} puts no space before a text")
    token_bytes = pa.array(_get_piece_bytes(processor), pa.large_binary())
    return Vocabulary(token_bytes, partial(PieceEncoder, model))


class PieceEncoder:
    """Produces the same ids as `SentencePieceProcessor.encode` on a text minus its leading space.

    Texts are split between byte pairs that are never adjacent in any piece, since no token can span
    them, and each part's ids are cached. If the model normalises its input, texts are encoded whole.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self._by_word = processor.normalize(
            _NORMALISATION_PROBE
        ) == f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARKER)
        self._ids = _PieceCache(processor)
        self._separable = np.ones((0x100, 0x100), bool)
        for piece in _get_piece_bytes(processor):
            self._separable[list(piece[:-1]), list(piece[1:])] = False
        # Never split inside a UTF-8 character or next to a literal SPACE_MARKER in the text.
        first_byte, _, last_byte = SPACE_MARKER.encode()
        self._separable[:, 0x80:0xC0] = self._separable[:, first_byte] = (
            self._separable[last_byte]
        ) = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. `texts` must not contain nulls."""
        if not self._by_word:
            packed_ids = [
                pack_token_ids(self._processor.encode(text[1:]))
                for text in texts.to_pylist()
            ]
            return pa.array(packed_ids, pa.large_binary())
        texts = pa.concat_arrays([texts]).cast(pa.large_binary())
        text_offsets = get_value_offsets(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8, text_offsets[-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = reslice_binary_array(texts, word_offsets).dictionary_encode()
        unique_word_ids = [
            self._ids[word] for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(unique_word_ids, pa.large_binary()).take(words.indices)
        return reslice_binary_array(
            ids, get_value_offsets(ids)[np.searchsorted(word_offsets, text_offsets)]
        )


class _PieceCache(dict):
    """A bounded cache mapping a text fragment to its packed token ids."""

    def __init__(self, processor: SentencePieceProcessor) -> None:
        # A leading NUL never merges, so it isolates the fragment from the model's prefix space.
        self._encode = processor.encode
        self._lead = len(processor.encode("\0"))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        self[word] = ids = pack_token_ids(self._encode(b"\0" + word)[self._lead :])
        return ids


def _get_piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
        return (
            bytes.fromhex(piece[len("<0x") : -1])
            if processor.is_byte(token_id)
            else piece.encode()
        )

    return list(map(id_to_bytes, range(len(processor))))
