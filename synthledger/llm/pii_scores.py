"""Find segments with a positive score. No others can outscore labelling their tokens as non-entities.

Most features are segment-level, and nearly all segments are non-PII, so segments are pruned with an
upper bound: the weights of the first token, last token and contents, plus the maximum contribution
of the form features for that segment length. Only segments whose bound reaches 0 are fully scored.
The result is identical to exhaustive scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np

from synthledger.llm.pii_segments import (
    CONTENTS_LIMIT,
    FORMS,
    PROSE_LIMIT,
    RawFeatures,
    hash_segment_features,
)
from synthledger.llm.semi_crf import Segment, SemiCrf

# Bounds and scores sum weights in different orders. This far exceeds the resulting floating-point error.
_ROUNDING_TOLERANCE = 0.01


class Scorer:
    """Prunes and scores segments using the weights of `model`."""

    def __init__(self, model: SemiCrf) -> None:
        self._model = model
        content_scores = model.weigh(
            hash_segment_features([(np.arange(CONTENTS_LIMIT),)], FORMS)
        )
        self._by_contents = [
            _row_max(content_scores + max_weights[:FORMS].sum(axis=0))
            for max_weights in model.ceilings
        ]
        self._by_prose = _row_max(
            model.weigh(hash_segment_features([(np.arange(PROSE_LIMIT),)], FORMS + 1))
        )

    def candidates(self, raw_features: RawFeatures) -> Iterator[Segment]:
        """Yield the segments with a positive score, using token offsets."""
        start_scores, end_scores = map(self._model.weigh, raw_features.edge_keys())
        start_bounds = _row_max(start_scores)
        end_bounds = _row_max(end_scores)
        breaks = np.flatnonzero(raw_features.breaks)
        for end_offset, segment_features in enumerate(raw_features.whole):
            start_bounds[breaks[breaks >= end_offset] - end_offset] = -np.inf
            (contents,), (prose,) = segment_features[FORMS:]
            bounds = self._by_contents[end_offset].take(contents) + self._by_prose.take(
                prose
            )
            bounds += start_bounds[: len(bounds)] + end_bounds[end_offset:]
            if end_offset == 0:
                bounds += _row_max(
                    self._model.weigh(
                        hash_segment_features(
                            raw_features.single, len(segment_features)
                        )
                    )
                )
                segment_features = segment_features + raw_features.single
            starts = np.flatnonzero(bounds > -_ROUNDING_TOLERANCE)
            if len(starts):
                keys = hash_segment_features(
                    [
                        tuple(values[starts] for values in feature)
                        for feature in segment_features
                    ]
                )
                scores = (
                    self._model.weigh(keys)
                    + start_scores[starts]
                    + end_scores[starts + end_offset]
                )
                for row, kind_idx in np.argwhere(scores > 0).tolist():
                    start = starts.item(row)
                    yield Segment(
                        start,
                        start + end_offset + 1,
                        kind_idx,
                        scores.item(row, kind_idx),
                    )


def _row_max(scores: np.ndarray) -> np.ndarray:
    """Return the row-wise maximum. With so few columns, this is much faster than `max(axis=1)`."""
    return reduce(np.maximum, scores.T)
