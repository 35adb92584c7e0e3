"""Word-based language identification with backoff to character n-grams.

In-vocabulary words are scored by their log frequency in each language. Out-of-vocabulary words are
scored by their longest character n-grams known to the model (Jauhiainen et al., "HeLI, a
Word-Based Backoff Method for Language Identification", 2016).

The model stores every word and n-gram seen in training as DataFrames. These are broadcast if small
enough, and otherwise joined to the documents' distinct words. Both paths give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    get,
    isnotnull,
    length,
    lit,
    ln,
    max_by,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from synthledger.functions.columns import column, evaluate_once
from synthledger.llm.batches import (
    apply_text_udf,
    batch_slices,
    use_small_batches,
    valid_utf8_text,
)
from synthledger.llm.corpus import fraction, stored
from synthledger.operators.joins import skew_aware_join

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_BROADCAST_BYTES = 64 * 2**20

_LETTER_PATTERN = r"\p{L}"
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]+"
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram tables mapping each `item` to `scores`, its log frequency per language."""

    languages: list[str]
    words: DataFrame
    grams: DataFrame
    longest_gram: int


def train(
    docs: DataFrame, docs_per_language: int = 5_000, max_ngram_size: int = 4
) -> LanguageModel:
    """Train a model from word and n-gram counts per `lang`, skipping null `text` or `lang` values.

    Languages with more than `docs_per_language` documents are downsampled to about that many.
    Duplicate rows are counted separately. Words are case-insensitive letter sequences of any length.
    """
    labelled = docs.where(col("lang").isNotNull()).select("doc_id", "lang", "text")
    sample_rates = labelled.groupBy("lang").agg(
        (docs_per_language / count("*")).alias("share")
    )
    sample = skew_aware_join(labelled, stored(sample_rates), ["lang"], "inner").where(
        fraction(xxhash64("doc_id", "text")) < col("share")
    )
    total_count = F.sum("count").alias("count")
    word_counts = stored(
        _count_words(sample, "lang").groupBy("lang", "item").agg(total_count)
    )
    languages = sorted(
        row.lang
        for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang names more than {MAX_LANGUAGES} languages")
    ngrams = word_counts.select(
        "lang", "count", _explode_ngrams("item", max_ngram_size).alias("item")
    )
    ngram_counts = stored(ngrams.groupBy("lang", "item").agg(total_count))
    return LanguageModel(
        languages,
        _log_frequencies(word_counts, lit(0), languages),
        _log_frequencies(ngram_counts, length("item"), languages),
        max_ngram_size,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a `score` in [0, 1] to each row, based only on its full `text`.

    The score is the language's probability times the fraction of words the model could score, so an
    unknown script scores 0. Ties are broken alphabetically. Null text, text without letters and any
    text scored by an empty model return `und` and 0. Existing `lang_pred` and `score` columns are
    replaced; other columns and duplicate rows are preserved, and empty input returns no rows. A task
    needs memory of about twenty times the size of a text.
    """
    passthrough_cols = (
        col("row")[name].alias(name) for name in docs.drop("lang_pred", "score").columns
    )
    return _with_predictions(docs, model).select(
        *passthrough_cols, "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Return the unmodified rows predicted to be in a `wanted` language with at least `min_score`.

    `wanted` defaults to all of the model's languages. An empty model raises ValueError on non-empty
    input, since it would drop the whole corpus.
    """
    if not model.languages and not docs.isEmpty():
        raise ValueError(
            "the model knows no language; train it on documents that have a lang"
        )
    is_wanted = col("lang_pred").isin(model.languages if wanted is None else wanted)
    return (
        _with_predictions(docs, model)
        .where(is_wanted & (col("score") >= min_score))
        .select("row.*")
    )


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a `row` struct, with the prediction derived from its `sums`.

    `sums` holds the text's total score per language, then its scored and total word counts.
    """
    row = struct(*map(column, docs.columns)).alias("row")
    num_languages = len(model.languages)
    texts = docs.select(row, valid_utf8_text().alias("text"))
    model_bytes = F.sum(octet_length("item") + 4 * num_languages + 16)
    if (
        model.words.union(model.grams).agg(model_bytes).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _InMemoryModel.arrays(model)
        )
        sums = apply_text_udf(
            lambda batch: _InMemoryModel(*broadcast_model.value).sums(batch),
            "text",
            "array<double>",
        )
        with_sums = texts.withColumn("sums", sums)
    else:
        with_sums = _with_joined_sums(texts, model)

    totals = F.slice("sums", 1, num_languages)
    num_scored = get("sums", num_languages)
    max_total = array_max(totals)
    num_words = get("sums", num_languages + 1)
    best_language = get(
        lit(model.languages), array_position(totals, max_total).cast("int") - 1
    )
    # Words are not independent, so the evidence grows only with the square root of the word count.
    normalizer = aggregate(
        totals, lit(0.0), lambda acc, x: acc + exp((x - max_total) / num_words**0.5)
    )
    is_identifiable = (
        max_total.isNotNull() & (num_words > 0) & col("text").rlike(_LETTER_PATTERN)
    )
    return with_sums.select(
        "row",
        when(is_identifiable, best_language).otherwise(UNDETERMINED).alias("lang_pred"),
        when(is_identifiable, num_scored / num_words / normalizer)
        .otherwise(0.0)
        .alias("score"),
    )


def _with_joined_sums(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `sums` using joins. Each distinct word is scored once, and frequent words are salted."""
    scores = [col("scores")[i].cast("double") for i in range(len(model.languages))]
    texts = stored(texts.withColumn("number", monotonically_increasing_id()))
    word_counts = stored(_count_words(texts, "number"))
    oov_words = (
        word_counts.select("item")
        .distinct()
        .join(model.words, "item", "anti")
        .toDF("word")
    )
    ngrams = oov_words.withColumn("item", _explode_ngrams("word", model.longest_gram))
    backoff_scores = (
        skew_aware_join(ngrams, model.grams, ["item"], "inner")
        .groupBy("word", length("item").alias("size"))
        .agg(array(*map(avg, scores)).alias("scores"))
        .groupBy(col("word").alias("item"))
        .agg(max_by("scores", "size").alias("scores"))
    )
    scored = skew_aware_join(
        word_counts, stored(model.words.unionByName(backoff_scores)), ["item"], "left"
    )
    terms = [*map(zeroifnull, scores), isnotnull("scores").cast("double"), lit(1.0)]
    sums = array(*(F.sum(term * col("count")) for term in terms)).alias("sums")
    return texts.join(scored.groupBy("number").agg(sums), "number", "left")


@dataclass(frozen=True)
class _InMemoryModel:
    """In-memory model used within a task. Each score matrix has one row per item."""

    words: pd.Index
    word_scores: np.ndarray
    grams: pd.Index
    gram_scores: np.ndarray
    longest_gram: int

    @staticmethod
    def arrays(model: LanguageModel) -> tuple:
        """Collect `model` to the driver as a tuple of constructor arguments."""

        def collect_scores(rows: DataFrame) -> tuple[list[str], np.ndarray]:
            table = rows.toArrow()
            scores = pc.list_flatten(table["scores"]).to_numpy()
            return table["item"].to_pylist(), scores.reshape(
                len(table), len(model.languages)
            )

        (words, word_scores), (ngrams, ngram_scores) = collect_scores(
            model.words
        ), collect_scores(model.grams)
        hashes = [_hash_ngrams(_code_points(ngram), len(ngram))[0] for ngram in ngrams]
        indexes = pd.Index(words, dtype=object), pd.Index(hashes, dtype=np.uint64)
        return indexes[0], word_scores, indexes[1], ngram_scores, model.longest_gram

    def sums(self, texts: pa.Array) -> pa.Array:
        """Compute each text's total score per language, then its scored and total word counts."""
        text_indices, words = _split_words(texts)
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        vocab_indices = self.words.get_indexer(unique_words)
        word_stats = np.ones((len(unique_words), self.word_scores.shape[1] + 2))
        in_vocab = vocab_indices >= 0
        word_stats[in_vocab, :-2] = self.word_scores[vocab_indices[in_vocab]]
        word_stats[~in_vocab, :-2], word_stats[~in_vocab, -2] = self._backed_off(
            unique_words[~in_vocab]
        )
        sums = _sums(text_indices, len(texts), word_stats, words.indices.to_numpy())
        return pa.array(list(sums), pa.list_(pa.float64()))

    def _backed_off(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean score over its longest known n-grams, and whether any matched."""
        code_points = _code_points("".join(f" {word} " for word in words))
        word_ids = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
        scores = np.zeros((len(words), self.gram_scores.shape[1]))
        match_counts = np.zeros(len(words), np.int64)
        for size in range(self.longest_gram, 0, -1):
            hashes = _hash_ngrams(code_points, size)
            vocab_indices = self.grams.get_indexer(hashes)
            start_word_ids = word_ids[: len(hashes)]
            is_match = (vocab_indices >= 0) & (start_word_ids == word_ids[size - 1 :])
            scores += _sums(
                start_word_ids[is_match],
                len(words),
                self.gram_scores,
                vocab_indices[is_match],
            )
            match_counts += np.bincount(start_word_ids[is_match], minlength=len(words))
            is_unmatched = match_counts[word_ids] == 0
            code_points = code_points[is_unmatched]
            word_ids = word_ids[is_unmatched]
        return scores / np.maximum(match_counts, 1)[:, None], match_counts > 0


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Tokenize texts into parallel (text index, word) arrays. Used in training and prediction."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    # Uppercasing first also normalizes the two lowercase sigmas and the Turkish forms of i.
    parts = pc.split_pattern_regex(
        pc.utf8_lower(pc.utf8_upper(encoded.dictionary)), _WORD_SEPARATOR_PATTERN
    )
    words_by_unique_token = pa.ListArray.from_arrays(
        parts.offsets, parts.flatten().dictionary_encode()
    )
    words_by_token = words_by_unique_token.take(encoded.indices)
    text_indices = pc.list_parent_indices(tokens).take(
        pc.list_parent_indices(words_by_token)
    )
    words = words_by_token.flatten()
    non_empty = pc.not_equal(words.dictionary, "").take(words.indices)
    return text_indices.filter(non_empty).to_numpy(), words.filter(non_empty)


def _count_words(rows: DataFrame, key: str) -> DataFrame:
    """Compute a partial (per-batch) `count` of each word (`item`), grouped by the `key` column."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[bounds] for batch in batches for bounds in batch_slices(batch["text"])
        ):
            keys, (text_indices, words) = chunk[key].dictionary_encode(), _split_words(
                chunk["text"]
            )
            grouped = pa.table({key: keys.take(text_indices), "item": words}).group_by(
                [key, "item"], False
            )
            output_types = {
                key: chunk[key].type,
                "item": pa.string(),
                "count_all": pa.int64(),
            }
            yield from grouped.aggregate([([], "count_all")]).cast(
                pa.schema(output_types)
            ).to_batches()

    use_small_batches()
    schema = (
        f"{key} {rows.schema[key].dataType.simpleString()}, item string, count_all long"
    )
    word_counts = rows.select(key, valid_utf8_text().alias("text")).mapInArrow(
        count_batches, schema
    )
    return word_counts.withColumnRenamed("count_all", "count")


def _explode_ngrams(word_col: str, max_size: int) -> Column:
    """Explode a space-padded word into character n-grams, excluding the padding unigrams."""

    def build_ngrams(chars: Column) -> Column:
        ngrams_by_size = [chars]
        for offset in range(1, max_size):
            shifted = F.slice(chars, offset + 1, F.size(chars))
            ngrams_by_size.append(
                zip_with(
                    ngrams_by_size[-1], shifted, lambda head, tail: concat(head, tail)
                )
            )
        return F.filter(concat(*ngrams_by_size), lambda ngram: ngram != " ")

    return explode(
        evaluate_once(split(concat(lit(" "), word_col, lit(" ")), ""), build_ngrams)
    )


def _log_frequencies(
    counts: DataFrame, kind: Column, languages: list[str]
) -> DataFrame:
    """Compute each item's log relative frequency within its `kind`, per language.

    Missing items get the same penalty in every language, so low-resource languages are not favoured.
    """
    counts = counts.withColumn("kind", kind)
    totals = stored(counts.groupBy("lang", "kind").agg(F.sum("count").alias("total")))
    penalty = 0.1 / (totals.agg(F.max("total")).first()[0] or 1)
    frequency = col("count") / col("total")
    per_language = (F.max(when(col("lang") == lang, frequency)) for lang in languages)
    scores = array(*(ln(coalesce(freq, lit(penalty))) for freq in per_language))
    per_item = skew_aware_join(counts, totals, ["lang", "kind"], "inner").groupBy(
        "item"
    )
    return stored(per_item.agg(scores.cast("array<float>").alias("scores")))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(code_points: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each sliding window of `size` code points."""
    hashes = np.zeros(max(len(code_points) - size + 1, 0), np.uint64)
    for offset in range(size):
        hashes = hashes * _NGRAM_HASH_BASE + code_points[offset : offset + len(hashes)]
    return hashes


def _sums(
    group_ids: np.ndarray, size: int, table: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Sum `table[rows]` by `group_ids`, returning one row for each of `size` groups."""
    columns = [np.bincount(group_ids, values[rows], size) for values in table.T]
    return np.array(columns, float).reshape(table.shape[1], size).T
