"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) with bounded segment length.

A labelling splits a token sequence into typed entities and single non-entity tokens. An entity's
score is the sum of its feature weights for its entity type; a non-entity token scores 0.
Scoring is vectorised, and dynamic programming selects boundaries and types jointly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

MIN_FEATURE_COUNT = 3
LEARNING_RATE = 0.3
# Oversize the hash table to keep collisions rare. On a collision, the more frequent feature wins.
SLOTS_PER_FEATURE = 32


class Features(NamedTuple):
    """64-bit feature keys, with one row per feature template and one column per token.

    An entity of n tokens takes its `first` and `whole[n - 1]` features from its first token, and
    its `last` features from its last token. Entities never contain a token flagged in `breaks`,
    and the sequence must start and end with a break token.
    """

    first: np.ndarray
    last: np.ndarray
    whole: list[np.ndarray]
    breaks: np.ndarray

    def tables(self) -> list[np.ndarray]:
        return [self.first, self.last, *self.whole]


class Segment(NamedTuple):
    """An entity spanning `begin` (inclusive) to `end` (exclusive)."""

    begin: int
    end: int
    kind: int
    score: float = 0.0


class Example(NamedTuple):
    """A training example: the features of some lines of text and their gold entity token spans."""

    features: Features
    entities: list[Segment]


@dataclass(frozen=True)
class SemiCrf:
    """Model parameters. `weights` has one row per key in `keys` and one column per type in `kinds`.

    `slots` is a hash table from a key's leading bits to its row. Row 0 is reserved for unknown
    features and has zero weight. `ceilings[n - 1]` holds the weight upper bound for entities of n
    tokens, by `whole` feature template (row) and entity type (column).
    """

    kinds: tuple[str, ...]
    keys: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    ceilings: tuple[np.ndarray, ...] = ()

    def rows(self, features: Features) -> Features:
        """Replace each feature key with its row index in `weights`."""
        first, last, *whole = map(self._looked_up, features.tables())
        return Features(first, last, whole, features.breaks)

    def weigh(self, keys: np.ndarray) -> np.ndarray:
        """Sum the weights of each column of `keys`, giving one row of per-type scores for each."""
        return self._summed(self._looked_up(keys))

    def scores(self, rows: Features) -> Iterator[np.ndarray]:
        """Yield a score matrix per segment length, by start token (row) and type (column)."""
        first_scores = self._summed(rows.first)
        last_scores = self._summed(rows.last)
        break_indices = np.flatnonzero(rows.breaks)
        for offset, whole_rows in enumerate(rows.whole):
            first_scores[break_indices[break_indices >= offset] - offset] = -np.inf
            total = self._summed(whole_rows)
            total += first_scores[: len(total)]
            total += last_scores[offset:]
            yield total

    def _looked_up(self, keys: np.ndarray) -> np.ndarray:
        rows = self.slots.take(_get_slot_indices(keys, len(self.slots))).astype(np.intp)
        rows *= self.keys.take(rows) == keys
        return rows

    def _summed(self, rows: np.ndarray) -> np.ndarray:
        total = self.weights.take(rows[0], axis=0)
        for template_rows in rows[1:]:
            total += self.weights.take(template_rows, axis=0)
        return total


def find_best_labelling(candidates: Iterable[Segment]) -> list[Segment]:
    """Return the non-overlapping segments with the highest total score, ordered by position."""
    # For each end position, ascending: the best score so far and its entities as a linked list.
    ends, best = [0], [(0.0, None)]
    for segment in sorted(candidates, key=lambda candidate: (candidate.end, candidate)):
        prev_score, prev_node = best[bisect_right(ends, segment.begin) - 1]
        if prev_score + segment.score > best[-1][0]:
            ends.append(segment.end)
            best.append((prev_score + segment.score, (prev_node, segment)))
    entities, node = [], best[-1][1]
    while node:
        node, entity = node
        entities.append(entity)
    return entities[::-1]


def fit(examples: Sequence[Example], kinds: Sequence[str], epochs: int = 4) -> SemiCrf:
    """Maximise the conditional likelihood of the labellings with AdaGrad, one step per example."""
    model = _init_model(examples, tuple(kinds))
    indexed_examples = [
        (model.rows(example.features), example.entities) for example in examples
    ]
    squared_grad_sums = np.full_like(model.weights, 0.1)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for index in rng.permutation(len(indexed_examples)):
            active_rows, gradient = _compute_gradient(model, *indexed_examples[index])
            squared_grad_sums[active_rows] += gradient**2
            model.weights[active_rows] -= (
                LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_rows])
            )
            model.weights[0] = 0
    tables_by_length = zip(*(rows.whole for rows, _ in indexed_examples))
    return replace(
        model,
        ceilings=tuple(
            _compute_weight_upper_bounds(model.weights, tables)
            for tables in tables_by_length
        ),
    )


def compute_marginals(
    scores: Sequence[np.ndarray], breaks: np.ndarray
) -> list[np.ndarray]:
    """Compute marginal segment probabilities from `SemiCrf.scores` using forward-backward."""
    num_tokens = len(breaks)
    scores_by_first, scores_by_last = np.full((2, num_tokens, len(scores)), -np.inf)
    for offset, segment_scores in enumerate(scores):
        max_score = segment_scores.max(initial=0)
        with np.errstate(divide="ignore"):
            log_sum = max_score + np.log(
                np.exp(segment_scores - max_score, dtype=float)
                @ np.ones(segment_scores.shape[1])
            )
        scores_by_first[: len(segment_scores), offset] = scores_by_last[
            offset:, offset
        ] = log_sum
    forward = _compute_log_path_sums(scores_by_last, breaks)
    backward = _compute_log_path_sums(scores_by_first[::-1], breaks[::-1])[::-1]
    line_start = np.maximum.accumulate(np.arange(num_tokens) * breaks) + 1
    normalised_forward = forward[:-1] - backward[line_start]
    return [
        np.exp(
            segment_scores
            + (normalised_forward[: len(segment_scores)] + backward[length:]).astype(
                segment_scores.dtype
            )[:, None]
        )
        for length, segment_scores in enumerate(scores, 1)
    ]


def _compute_log_path_sums(
    scores_by_last: np.ndarray, breaks: np.ndarray
) -> np.ndarray:
    """Return, per token boundary, the log-sum-exp score of all labellings since the last break.

    Vectorised across lines: each step advances every line by one token.
    """
    token_indices = np.arange(len(breaks))
    log_sums = np.zeros(len(breaks) + 1)
    line_offsets = token_indices - np.maximum.accumulate(token_indices * breaks)
    steps = np.split(
        np.argsort(line_offsets, kind="stable"), np.cumsum(np.bincount(line_offsets))
    )
    for positions in steps[1:-1]:
        begins = np.maximum(positions[:, None] - np.arange(scores_by_last.shape[1]), 0)
        path_scores = np.column_stack(
            [log_sums[positions], log_sums[begins] + scores_by_last[positions]]
        )
        log_sums[positions + 1] = np.logaddexp.reduce(path_scores, axis=1)
    return log_sums


def _compute_gradient(
    model: SemiCrf, rows: Features, gold_entities: list[Segment]
) -> tuple[np.ndarray, ...]:
    """Return an example's sparse loss gradient as weight row indices and their gradients."""
    errors = compute_marginals(list(model.scores(rows)), rows.breaks)
    for begin, end, kind, _ in gold_entities:
        errors[end - begin - 1][begin, kind] -= 1
    first_errors, last_errors = np.zeros((2, *errors[0].shape), np.float32)
    for offset, error in enumerate(errors):
        first_errors[: len(error)] += error
        last_errors[offset:] += error

    row_indices, contributions = [], []
    for table, error in zip(rows.tables(), [first_errors, last_errors, *errors]):
        active_tokens = np.flatnonzero(
            np.abs(error) @ np.ones(error.shape[1], error.dtype) > 1e-4
        )
        row_indices.append(table[:, active_tokens].ravel())
        contributions += [error[active_tokens]] * len(table)
    active_rows, inverse = np.unique(np.concatenate(row_indices), return_inverse=True)
    return active_rows, np.column_stack(
        [np.bincount(inverse, column) for column in np.concatenate(contributions).T]
    )


def _compute_weight_upper_bounds(
    weights: np.ndarray, tables: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the maximum weights of each feature template in the training examples' `tables`.

    The bounds hold for any text because features unseen in training have zero weight.
    """
    seen = np.zeros((len(tables[0]), len(weights)), bool)
    for table in tables:
        np.put_along_axis(seen, table, True, axis=1)
    return np.array([weights[mask].max(axis=0, initial=0) for mask in seen])


def _init_model(examples: Sequence[Example], kinds: tuple[str, ...]) -> SemiCrf:
    """Create a zero-weight model over the frequent features.

    Features are kept if they occur in at least MIN_FEATURE_COUNT gold entities or in half the
    examples. The former characterise entities, and the latter ordinary text.
    """
    entity_keys = [
        table[:, token]
        for (first, last, whole, _), entities in examples
        for begin, end, *_ in entities
        for table, token in (
            (first, begin),
            (last, end - 1),
            (whole[end - begin - 1], begin),
        )
    ]
    example_keys = [
        np.unique(np.concatenate([table.ravel() for table in features.tables()]))
        for features, _ in examples
    ]
    common_keys = _select_frequent_keys(
        example_keys, max(MIN_FEATURE_COUNT, len(examples) // 2)
    )
    key_groups = [common_keys, _select_frequent_keys(entity_keys, MIN_FEATURE_COUNT)]
    keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *key_groups]))
    slots = np.zeros(1 << (len(keys) * SLOTS_PER_FEATURE).bit_length(), np.int32)
    for group in key_groups:
        slots[_get_slot_indices(group, len(slots))] = np.searchsorted(keys, group)
    return SemiCrf(kinds, keys, slots, np.zeros((len(keys), len(kinds)), np.float32))


def _select_frequent_keys(keys: list[np.ndarray], min_count: int) -> np.ndarray:
    """Return the keys that occur at least `min_count` times, sorted by ascending frequency."""
    all_keys = np.concatenate([np.zeros(0, np.uint64), *keys])
    unique_keys, counts = np.unique(all_keys, return_counts=True)
    return unique_keys[counts >= min_count][
        np.argsort(counts[counts >= min_count], kind="stable")
    ]


def _get_slot_indices(keys: np.ndarray, num_slots: int) -> np.ndarray:
    return (keys >> np.uint64(65 - num_slots.bit_length())).view(np.int64)
