"""Detect and redact PII using regular expressions and a semi-Markov conditional random field.

Regexes match email addresses, IPv4 addresses, card numbers and international phone numbers. The
model covers PII with no fixed format: obfuscated email addresses, national phone numbers, IPv6,
social security and bank account numbers, keys and passwords. It processes every token of every
text and can learn additional entity types, such as names, from annotated texts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

from synthledger.llm import semi_crf
from synthledger.llm.batches import apply_text_udf, valid_utf8_text, with_struct_fields
from synthledger.llm.corpus import fraction, sample_by_hash, stored
from synthledger.llm.pii_examples import generate_synthetic_examples
from synthledger.llm.pii_patterns import KINDS, Span, in_order, find_pattern_spans
from synthledger.llm.pii_scores import Scorer
from synthledger.llm.pii_segments import CONTEXT_TOKENS, MAX_TOKENS, PADDING, Tokens
from synthledger.llm.semi_crf import Example, Segment, SemiCrf

AnnotatedText = tuple[str, list[Span]]

# Text is scored in overlapping blocks that fit in the CPU cache. This does not affect the results.
BLOCK_CHARS = 1 << 15
TEXTS_PER_STEP = 40

_WORD_RUN_PATTERN = r"(?:\S++\s*+){1,8}"
_SPANS_DDL = "array<struct<kind: string, start: int, end: int>>"
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def train(
    docs: DataFrame,
    annotated_texts: Iterable[AnnotatedText] = (),
    num_examples: int = 8_000,
    num_context_docs: int = 1_000,
) -> SemiCrf:
    """Fit the model on any `annotated_texts` plus `num_examples` synthetic examples.

    Synthetic values are embedded in snippets sampled uniformly from the full text of about
    `num_context_docs` rows of `docs`, so the model learns this corpus's non-PII words and numbers.
    Snippets with a regex match are excluded, and empty input yields no snippets. An annotated span
    is used only if it covers at most MAX_TOKENS whole tokens on a single line.
    """
    sample = docs.filter(
        fraction(xxhash64("doc_id", "text")) * docs.count() < num_context_docs
    )
    snippet_col = explode(
        regexp_extract_all(valid_utf8_text(), lit(_WORD_RUN_PATTERN), 0)
    )
    snippets_df = stored(sample.select(snippet_col.alias("run")).distinct())
    snippets = (
        row.run
        for row in sample_by_hash(snippets_df, num_examples, xxhash64("run")).collect()
    )
    context_words = [
        word
        for snippet in snippets
        if not find_pattern_spans(snippet)
        for word in snippet.split()
    ]

    texts = [
        *annotated_texts,
        *generate_synthetic_examples(context_words, num_examples),
    ]
    kinds = [
        *KINDS,
        *sorted({kind for _, spans in texts for kind, _, _ in spans} - {*KINDS}),
    ]
    num_steps = len(texts) // TEXTS_PER_STEP + 1
    return semi_crf.fit(
        [_build_example(texts[step::num_steps], kinds) for step in range(num_steps)],
        kinds,
    )


def detect(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add `base_spans` (regex matches over the full `text`) and `spans` (all detections) to each row.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Spans are sorted by start,
    then kind. `spans` contains all base spans plus each predicted entity they do not fully cover.
    A null text has no spans. Existing columns with either name are overwritten, other columns and
    duplicate rows are preserved, and empty input yields empty output. Runtime is linear in text
    length, and a task needs about ten times the text's size in memory.
    """
    return_type = f"struct<base_spans: {_SPANS_DDL}, spans: {_SPANS_DDL}>"
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_find_span_lists, model), valid_utf8_text(), return_type
        ),
    )


def redact(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Replace the `spans` that `detect` finds in each `text` with tags such as `[EMAIL]`.

    Overlapping spans are merged into one tag. Null texts stay null, and other columns are unchanged.
    """
    redacted = apply_text_udf(
        partial(_redact_texts, model), make_valid_utf8("text"), "string"
    )
    return docs.withColumn("text", redacted)


def find_spans(
    model: SemiCrf, texts: Sequence[str]
) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield the regex spans and the combined regex and model spans for each text."""
    for text, entities in zip(texts, predict_spans(model, texts)):
        base_spans, covered = find_pattern_spans(text), bytearray(len(text))
        for _, start, end in base_spans:
            covered[start:end] = b"\1" * (end - start)
        model_spans = [span for span in entities if 0 in covered[span.start : span.end]]
        yield base_spans, in_order(base_spans + model_spans)


def predict_spans(model: SemiCrf, texts: Sequence[str]) -> list[list[Span]]:
    """Return the entity spans from the highest-scoring labelling of each text."""
    joined_text, offsets = _joined(texts)
    spans = [[] for _ in texts]
    for begin, end, kind_idx, _ in semi_crf.find_best_labelling(
        _generate_candidates(model, joined_text)
    ):
        text_idx = bisect_right(offsets, begin) - 1
        spans[text_idx].append(
            Span(
                model.kinds[kind_idx],
                begin - offsets[text_idx],
                end - offsets[text_idx],
            )
        )
    return spans


def _joined(texts: Sequence[str]) -> tuple[str, list[int]]:
    """Concatenate the texts with padding and return the result with each text's start offset."""
    offsets = accumulate(
        (len(text) + len(PADDING) for text in texts), initial=len(PADDING)
    )
    return PADDING.join(["", *texts, ""]), list(offsets)


def _generate_candidates(model: SemiCrf, text: str) -> Iterator[Segment]:
    """Yield candidate segments in code points, each scored in a block containing its full context."""
    scorer = Scorer(model)
    offset = 0
    block_size = BLOCK_CHARS
    is_last = False
    while not is_last:
        tokens = Tokens(text[offset : offset + block_size])
        is_last = offset + block_size >= len(text)
        stop = len(tokens.starts) - (0 if is_last else MAX_TOKENS + CONTEXT_TOKENS)
        if stop <= CONTEXT_TOKENS:
            block_size *= 2
            continue
        for begin, end, *kind_and_score in scorer.candidates(tokens.traits()):
            if CONTEXT_TOKENS <= begin < stop:
                char_start = tokens.starts.item(begin)
                char_end = tokens.ends.item(end - 1)
                yield Segment(offset + char_start, offset + char_end, *kind_and_score)
        offset = offset + tokens.starts.item(stop - CONTEXT_TOKENS)
        block_size = BLOCK_CHARS


def _build_example(texts: Sequence[AnnotatedText], kinds: list[str]) -> Example:
    joined_text, offsets = _joined([text for text, _ in texts])
    tokens, entities = Tokens(joined_text), []
    start_to_token = {
        start: token_idx for token_idx, start in enumerate(tokens.starts.tolist())
    }
    end_to_token = {
        end: token_idx for token_idx, end in enumerate(tokens.ends.tolist(), 1)
    }
    for offset, (text, spans) in zip(offsets, texts):
        for kind, char_start, char_end in spans:
            begin, end = start_to_token.get(offset + char_start), end_to_token.get(
                offset + char_end
            )
            if (
                begin
                and end
                and 0 < end - begin <= MAX_TOKENS
                and "\n" not in text[char_start:char_end]
            ):
                entities.append(Segment(begin, end, kinds.index(kind)))
    return Example(tokens.features(), entities)


def _find_span_lists(model: SemiCrf, texts: pa.Array) -> pa.Array:
    span_lists = list(find_spans(model, texts.to_pylist()))
    return pa.array(
        span_lists, pa.struct({"base_spans": _SPANS_TYPE, "spans": _SPANS_TYPE})
    )


def _redact_texts(model: SemiCrf, texts: pa.Array) -> pa.Array:
    filled_texts = texts.fill_null("").to_pylist()
    redacted = []
    for text, (_, spans) in zip(filled_texts, find_spans(model, filled_texts)):
        parts, cursor = [], 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        redacted.append("".join(parts) + text[cursor:])
    return pa.array(
        redacted, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
