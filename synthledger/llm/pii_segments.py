"""Vectorised tokenisation and feature extraction for all candidate segments of a text.

A token is a single symbol, a line break, or a word including its inner punctuation. Its *full shape*
maps letters and digits to `a`, `A` and `0`, its *shape* collapses the repeats in the full shape, and
its *punctuation shape* distinguishes only punctuation. Features are 64-bit hashes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from synthledger.llm.pii_patterns import is_iban, is_ip
from synthledger.llm.semi_crf import Features

MAX_TOKENS = 9
# A segment's features depend on at most this many tokens on either side.
CONTEXT_TOKENS = 6
# Inserted between texts so that context windows never reach into a neighbouring text.
PADDING = "\n" * CONTEXT_TOKENS
# Segment-level features start with this many shape hashes. Two small integers follow, encoding the
# segment's contents and its prose word count; the limits below are their exclusive upper bounds.
FORMS = 3
CONTENTS_LIMIT, PROSE_LIMIT = 21 << 8, 4 << 2

# Any other punctuation is part of a word if at most two such characters lie between alphanumerics.
_SEPARATORS = "=:,;\"'<>@()[]{}"
_IPV6_OR_TIME = re.compile(r":(?:[0-9A-Fa-f]{0,4}:){1,6}(?=[0-9A-Fa-f])")
_SPACE, _WORD, _INNER_SIGN, _SEPARATOR = range(4)
_LOWER, _UPPER, _DIGIT = map(ord, "aA0")
# A character class mask has one bit each for lower case, upper case and digits.
_ONLY_LOWER, _ONLY_DIGITS = 0b001, 0b100

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# One multiplier for each of a token's first 24 characters; later characters are ignored.
_POSITION_HASHES = np.append(
    np.random.default_rng(0).integers(0, 2**64, 24, np.uint64), np.uint64(0)
)


class RawFeatures(NamedTuple):
    """`Features` before hashing, with one tuple of arrays per feature template.

    `whole` yields the segment-level features for each segment length. Single-token segments also
    get the features in `single`.
    """

    first: list[tuple]
    last: list[tuple]
    single: list[tuple]
    whole: Iterator[list[tuple]]
    breaks: np.ndarray

    def edge_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash keys of the `first` and `last` token features."""
        return _keys(1, self.first), _keys(100, self.last)


class Tokens:
    """The tokens of `text`, with code point offsets in `starts` and `ends` (exclusive)."""

    def __init__(self, text: str) -> None:
        self.text = text
        codes, code_points = pd.factorize(
            np.frombuffer(text.encode("utf-32-le"), "<u4")
        )
        lookup = np.array(
            [_classify_char(chr(point)) for point in code_points], np.uint32
        ).reshape(-1, 3)
        roles = np.pad(lookup[:, 0].astype(np.uint8)[codes], 2)
        for match in _IPV6_OR_TIME.finditer(text):
            roles[match.start() + 2 : match.end() + 2] = _WORD

        is_word = roles == _WORD
        is_punct = roles == _INNER_SIGN
        is_single = is_word[1:-3] & is_word[3:-1]
        is_pair = (
            is_word[1:-3] & is_punct[3:-1] & is_word[4:]
            | is_word[:-4] & is_punct[1:-3] & is_word[3:-1]
        )
        is_word[2:-2] |= is_punct[2:-2] & (is_single | is_pair)
        non_space = roles[2:-2] != _SPACE
        same_token = is_word[1:-2] & is_word[2:-1]
        self.starts = np.flatnonzero(non_space & ~same_token[:-1])
        self.ends = np.flatnonzero(non_space & ~same_token[1:]) + 1

        # From here on, character indices exclude spaces.
        codes = codes[non_space]
        self._classes = lookup[:, 1][codes]
        self._lowered = lookup[:, 2][codes]
        self._sizes = self.ends - self.starts
        self._firsts = np.cumsum(self._sizes) - self._sizes
        self._owners = np.repeat(np.arange(len(self._sizes)), self._sizes)

    def features(self) -> Features:
        """Return the hashed features of all segments of up to MAX_TOKENS tokens."""
        raw = self.traits()
        by_length = list(raw.whole)
        by_length[0] += raw.single
        return Features(
            *raw.edge_keys(),
            [hash_segment_features(group) for group in by_length],
            raw.breaks,
        )

    def traits(self) -> RawFeatures:
        """Extract the raw features that `features` hashes."""
        classes, sizes = self._classes, self._sizes
        is_lower, is_upper, is_digit = (
            classes == char_class for char_class in (_LOWER, _UPPER, _DIGIT)
        )
        punct_classes = np.where(is_lower | is_upper | is_digit, 1, classes)
        positions = np.arange(len(classes)) - self._firsts.take(self._owners)
        multipliers = _POSITION_HASHES.take(positions, mode="clip")
        word, full_shape = (
            self._sums(values * multipliers) for values in (self._lowered, classes)
        )
        (shape, runs), (punct_shape, _) = self._without_repeats(
            classes
        ), self._without_repeats(punct_classes)
        flags = is_lower | is_upper.view(np.uint8) << 1 | is_digit.view(np.uint8) << 2
        class_mask = np.bitwise_or.reduceat(flags, self._firsts)
        space_before = self.starts != np.roll(self.ends, 1)
        size_bucket = np.minimum(sizes // 4, 8)
        run_bucket = np.minimum(runs // 2, 4)
        prefix4 = self._edge(self._firsts, 1, 4)
        suffix3, suffix5 = (
            self._edge(self._firsts + sizes - 1, -1, num_chars) for num_chars in (3, 5)
        )

        # The cue is the last word before a segment, e.g. `password` in `"password": "...`.
        cue_index = np.maximum(np.arange(len(sizes)) - 1, 0)
        delimiter = np.zeros(len(sizes), np.uint64)
        line_breaks = classes[self._firsts] == ord("\n")
        spaced_shape = _key(shape, space_before)
        for _ in range(3):
            is_delimiter = ((class_mask == 0) & ~line_breaks)[cue_index]
            delimiter = np.where(
                is_delimiter, _key(delimiter, spaced_shape[cue_index]), delimiter
            )
            cue_index = np.maximum(cue_index - is_delimiter, 0)
        cue_suffix = suffix3[cue_index]
        cue_word = suffix5[cue_index]
        lowercase_shape = punct_shape * (class_mask == _ONLY_LOWER)
        prev_shape = np.roll(shape, 1)
        next_shape = np.roll(spaced_shape, -1)

        first = [
            (0 * size_bucket,),
            (shape, next_shape),
            (prev_shape, space_before),
            (word,),
            (cue_word,),
            (cue_word, np.roll(word, 1)[cue_index]),
            (cue_suffix, delimiter != 0),
            (cue_suffix, delimiter, lowercase_shape),
            (delimiter, np.roll(shape, 1)[cue_index]),
            (cue_suffix, delimiter, np.roll(shape, 1)[cue_index]),
        ]
        last = [
            (prev_shape, spaced_shape),
            (next_shape,),
            (word,),
            (suffix3,),
            (np.roll(word, -1),),
        ]
        single = [
            (prefix4,),
            (class_mask, size_bucket),
            (run_bucket, size_bucket),
            (cue_word, delimiter != 0),
            (cue_word, np.roll(word, 1)[cue_index], lowercase_shape),
            (prev_shape, next_shape),
            (delimiter, next_shape),
            (np.minimum(self._count(":"), 4),),
        ]
        whole = self._whole(space_before, class_mask, (shape, punct_shape, full_shape))
        return RawFeatures(first, last, single, whole, line_breaks)

    def _whole(
        self,
        space_before: np.ndarray,
        class_mask: np.ndarray,
        shapes: tuple[np.ndarray, ...],
    ) -> Iterator[list[tuple]]:
        """Yield the shape, content and validation features of the segments of each length."""
        digit_counts = self._count("0")
        digit_offsets = np.append(0, np.cumsum(digit_counts))
        luhn_sums = self._luhn_sums(self._lowered[self._classes == _DIGIT] - _DIGIT)
        validators = self._checked_starts(digit_counts)
        digit_counts = np.minimum(digit_counts, 20).astype(np.int16)
        is_prose = (class_mask > 0) & (class_mask < _ONLY_DIGITS) & space_before
        spaced_shapes = [_key(shape, space_before) for shape in shapes]
        digits, mask, (spaces, prose_words) = (
            digit_counts,
            class_mask,
            np.zeros((2, len(class_mask)), np.uint8),
        )
        for length in range(1, MAX_TOKENS + 1):
            check_ids = np.zeros(len(digits), np.uint8)
            card_starts = np.flatnonzero(
                (mask == _ONLY_DIGITS) & (digits >= 12) & (digits <= 19)
            )
            low = digit_offsets[card_starts]
            high = digit_offsets[card_starts + length]
            check_ids[card_starts] = (
                luhn_sums[high & 1, high] == luhn_sums[high & 1, low]
            )
            for check_id, (is_valid, starts, max_tokens) in enumerate(validators, 2):
                for start in (
                    starts[starts < len(digits)].tolist()
                    if length <= max_tokens
                    else ()
                ):
                    if is_valid(
                        self.text[self.starts[start] : self.ends[start + length - 1]]
                    ):
                        check_ids[start] = check_id
            contents = (
                np.minimum(digits, 20) << 8
                | mask << 4
                | check_ids << 2
                | np.minimum(spaces, 3)
            )
            yield [
                *((shape,) for shape in shapes),
                (contents,),
                (np.minimum(prose_words, 3) << 2 | check_ids,),
            ]
            shapes = [
                _key(shape[:-1], appended[length:])
                for shape, appended in zip(shapes, spaced_shapes)
            ]
            mask = mask[:-1] | class_mask[length:]
            spaces = spaces[:-1] + space_before[length:]
            digits = digits[:-1] + digit_counts[length:]
            prose_words = prose_words[:-1] + is_prose[length:]

    def _checked_starts(self, digit_counts: np.ndarray) -> list[tuple]:
        """Return each validator with its candidate start tokens and maximum length in tokens."""
        prefix = self._classes.take(self._firsts[:, None] + np.arange(3), mode="clip")
        iban_like = (
            (prefix[:, 0] == _UPPER)
            & (prefix[:, 1] == _UPPER)
            & (prefix[:, 2] == _DIGIT)
        )
        ipv4_like = (self._count(".") == 3) & (digit_counts == self._sizes - 3)
        return [
            (is_ip, np.flatnonzero(ipv4_like), 1),
            (is_iban, np.flatnonzero(iban_like), MAX_TOKENS),
        ]

    @staticmethod
    def _luhn_sums(digits: np.ndarray) -> np.ndarray:
        """Return Luhn prefix sums modulo 10: row 0 doubles even positions and row 1 odd positions."""
        doubled = 2 * digits - 9 * (digits > 4)
        is_even = np.arange(len(digits)) % 2 == 0
        terms = np.stack(
            [np.where(is_even, doubled, digits), np.where(is_even, digits, doubled)]
        )
        return np.pad(np.cumsum(terms, axis=1) % 10, ((0, 0), (1, 0)))

    def _sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._firsts)

    def _count(self, char_class: str) -> np.ndarray:
        return np.bincount(
            self._owners[self._classes == ord(char_class)], minlength=len(self._sizes)
        )

    def _without_repeats(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per token, a hash of its character classes with runs collapsed, and the run count."""
        is_run_start = classes != np.roll(classes, 1)
        is_run_start[self._firsts] = True
        offsets = np.cumsum(is_run_start)[self._firsts] - 1
        collapsed = classes[is_run_start]
        runs = np.diff(offsets, append=len(collapsed))
        multipliers = _POSITION_HASHES.take(
            np.arange(len(collapsed)) - np.repeat(offsets, runs), mode="clip"
        )
        return np.add.reduceat(collapsed * multipliers, offsets), runs

    def _edge(self, offsets: np.ndarray, direction: int, num_chars: int) -> np.ndarray:
        """Hash each token's prefix or suffix of up to `num_chars` characters."""
        return sum(
            self._lowered.take(offsets + direction * step, mode="clip")
            * (step < self._sizes)
            * multiplier
            for step, multiplier in enumerate(_POSITION_HASHES[:num_chars])
        )


def hash_segment_features(features: list[tuple], num_skipped: int = 0) -> np.ndarray:
    """Hash segment-level `features`, from which the first `num_skipped` templates were omitted."""
    return _keys(200 + num_skipped, features)


def _classify_char(char: str) -> tuple[int, int, int]:
    """Return a character's tokenisation role, shape class and lower-case code point."""
    if char.isalnum():
        char_class = (
            _DIGIT if "0" <= char <= "9" else _UPPER if char.isupper() else _LOWER
        )
        return _WORD, char_class, ord(char.lower()[0])
    if char == "\n" or char in _SEPARATORS:
        return _SEPARATOR, ord(char), ord(char)
    return (
        _SPACE if char.isspace() else _WORD if char == "_" else _INNER_SIGN,
        ord(char),
        ord(char),
    )


def _key(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine several arrays into one element-wise hash."""
    key = first
    for other in others:
        key = ((key ^ key >> np.uint64(29)) * _HASH_MULTIPLIER) ^ other.astype(
            np.uint64, copy=False
        )
    return key


def _keys(first_template_id: int, features: list[tuple]) -> np.ndarray:
    """Return one row of hash keys per feature template, salted by id to keep templates distinct."""
    keys = np.empty((len(features), len(features[0][0])), np.uint64)
    for template_id, (row, parts) in enumerate(zip(keys, features), first_template_id):
        np.multiply(
            _key(np.array([template_id], np.uint64), *parts), _HASH_MULTIPLIER, out=row
        )
    return keys
