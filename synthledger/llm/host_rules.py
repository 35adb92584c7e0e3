"""Evaluate documents against text quality rules and block hosts with high failure rates.

Each host's failure rate is shrunk towards a beta prior fitted to all hosts, so a few failing pages
do not block a small host. The implementation uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    when,
)

from synthledger.functions.columns import evaluate_once
from synthledger.llm.corpus import stored
from synthledger.operators.joins import skew_aware_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The word count and repeated word thresholds are the *base* rules: failing either drops the
    document. The symbol (per word) and duplicate line thresholds only affect the host's failure
    rate. A host is blocked if its smoothed failure rate exceeds `max_host_rate`. The prior's weight,
    measured in documents, is clamped between `min_prior_weight` and `max_prior_weight`.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_rate: float = 0.5
    min_prior_weight: float = 2.0
    max_prior_weight: float = 1000.0


def judge(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, `host`, the `text_counts` fields, rule failure flags and `kept` for each row.

    `host_rate` is the host's smoothed failure rate. A document is kept unless `base_failed` or
    `host_blocked` is true. Null text has no words, so it fails. Documents with a null host have no
    rate and are never blocked. Duplicate rows and null ids are counted normally, other columns are
    ignored, and empty input returns no rows. Each text is processed in full in one task's memory.
    """
    text_stats = stored(
        docs.select("doc_id", host.alias("host"), text_counts("text").alias("counts"))
    )
    flagged = text_stats.select("doc_id", "host", "counts.*").withColumns(
        _rule_failure_flags(rules)
    )
    verdicts = compute_host_verdicts(flagged, rules).select(
        struct("host").alias("key"), "host_rate", "host_blocked"
    )
    return (
        skew_aware_join(
            flagged.withColumn("key", struct("host")), verdicts, ["key"], "left"
        )
        .drop("key")
        .fillna(False, "host_blocked")
        .withColumn("kept", ~col("base_failed") & ~col("host_blocked"))
    )


def compute_host_verdicts(
    flagged: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `judge` rows by host: document and failure counts, smoothed rate and block flag."""
    any_failed = col("base_failed") | col("symbols_failed") | col("lines_failed")
    host_stats = stored(
        flagged.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(any_failed).alias("failures"),
            *(count_if(rule).alias(rule) for rule in _rule_failure_flags(rules)),
        )
    )
    mean, weight = fit_beta_prior(host_stats, rules)
    rate = (col("failures") + mean * weight) / (col("documents") + weight)
    return host_stats.withColumns(
        {"host_rate": rate, "host_blocked": rate > rules.max_host_rate}
    )


def fit_beta_prior(
    host_stats: DataFrame, rules: QualityRules = QualityRules()
) -> tuple[float, float]:
    """Estimate the prior's mean and weight (alpha plus beta) by the method of moments.

    Under a beta-binomial model, Pearson's statistic exceeds its degrees of freedom in proportion to
    1 / (weight + 1). If host failure rates show no overdispersion, the maximum weight is used.
    """
    documents = col("documents").cast("double")
    failures = col("failures").cast("double")
    num_hosts, total_docs, total_failures, doc_squares, failure_squares = (
        host_stats.agg(
            count("*"),
            F.sum(documents),
            F.sum(failures),
            F.sum(documents * documents),
            F.sum(failures * failures / documents),
        ).first()
    )
    mean = total_failures / total_docs if num_hosts else 0.0
    if num_hosts < 2 or mean in (0, 1):
        return mean, rules.max_prior_weight
    excess = (failure_squares - mean * total_failures) / (mean * (1 - mean)) - (
        num_hosts - 1
    )
    max_excess = total_docs - doc_squares / total_docs - (num_hosts - 1)
    weight = (
        max_excess / excess - 1
        if min(excess, max_excess) > 1e-9
        else rules.max_prior_weight
    )
    # Round away floating-point noise that depends on summation order.
    return mean, round(
        min(max(weight, rules.min_prior_weight), rules.max_prior_weight), 6
    )


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host of a URL without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.|\.$", "")


def text_counts(text: Column | str) -> Column:
    """Compute a struct of statistics over the full text.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (lines
    containing a word), `n_dup_lines` (those that duplicate an earlier line) and `n_repeat_words`
    (words covered by a 5-gram that occurs more than once).
    """
    text = coalesce(text, lit(""))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                _word_windows(words), _count_repeated_words
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        struct(words.alias("words"), lines.alias("lines")), compute_counts
    )


def _rule_failure_flags(rules: QualityRules) -> dict[str, Column]:
    def exceeds(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    too_short = col("n_words") < rules.min_words
    return {
        "base_failed": too_short
        | exceeds("n_repeat_words", rules.max_repeat_percent, "n_words"),
        "symbols_failed": exceeds("n_symbols", rules.max_symbol_percent, "n_words"),
        "lines_failed": exceeds("n_dup_lines", rules.max_dup_line_percent, "n_lines"),
    }


def _word_windows(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    ngrams = transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(WINDOW_WORDS))),
    )
    return when(size(words) >= WINDOW_WORDS, ngrams).otherwise(array())


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            previous, following = (
                get(sorted_windows, index + offset)["words"] for offset in (-1, 1)
            )
            return (entry["words"] == previous) | (entry["words"] == following)

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        positions = transform(
            starts, lambda start: sequence(start, start + (WINDOW_WORDS - 1))
        )
        return size(array_distinct(flatten(positions)))

    indexed = transform(
        windows, lambda ngram, i: struct(ngram.alias("words"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        evaluate_once(sort_array(indexed), count_covered_words)
    )
