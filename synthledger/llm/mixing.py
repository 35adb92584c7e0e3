"""Mix sources by temperature sampling, weighting each by its token share raised to an exponent.

An exponent of 1 keeps the natural proportions and 0 weights all sources equally. The exponent is
found by bisection. The weights are then converted to token budgets, which are filled from seeded
permutations of document blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from synthledger.llm.corpus import document_key, select_documents_by_key, stored
from synthledger.operators.joins import skew_aware_join
from synthledger.operators.ranking import running_total

BISECTION_STEPS = 60


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    `budget` is the mixture size as a multiple of the corpus token count. Weights are flattened until
    their normalized entropy reaches `target_entropy`, as long as no source is read more than
    `max_epochs` times. With a target of 1 only the epoch limit applies; with an infinite limit only
    the entropy target applies. Each block holds about `block_tokens` tokens.
    """

    budget: float = 1.0
    target_entropy: float = 0.95
    max_epochs: float = 4.0
    block_tokens: int = 1 << 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive and at most max_epochs times the corpus"
            )
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "target_entropy must be from 0 to 1, and block_tokens positive"
            )


def mix(docs: DataFrame, token_count: Column, recipe: Recipe = Recipe()) -> DataFrame:
    """Resample `docs`, emitting each document once per read in `schedule`."""
    reads = stored(_schedule_reads(docs, token_count, recipe).select("doc"))
    return select_documents_by_key(docs, document_key("source"), reads)


def schedule(
    docs: DataFrame, token_count: Column, recipe: Recipe = Recipe()
) -> DataFrame:
    """Build the sampling schedule, with one row per document read.

    Returns `doc_id`, `source`, `n_tokens`, `epoch` (zero-based), `block`, the source's `weight`, the
    `exponent` and a `position` from 0 to 1. When sorted by `position`, every contiguous range of the
    mixture has the target weights. Each source is within half a document of its budget, and repeats
    a document only after using all its other documents.

    A null source is treated as a separate source. Rows are deduplicated by id (including null),
    source and text. Documents with a null or non-positive `token_count` are excluded. Other columns
    are ignored, and empty input returns no rows.
    """
    return _schedule_reads(docs, token_count, recipe).select(
        "doc.doc_id",
        col("source.name").alias("source"),
        *("n_tokens", "epoch", "block", "weight", "exponent", "position"),
    )


def solve_exponent(sizes: np.ndarray, counts: np.ndarray, recipe: Recipe) -> float:
    """Find the exponent that satisfies `recipe`, given `counts[i]` sources of `sizes[i]` tokens."""
    if len(sizes) < 2:
        return 1.0
    target_entropy = recipe.target_entropy * math.log(counts.sum())
    budget = recipe.budget * (counts @ sizes)

    def can_flatten(exponent: float) -> bool:
        weights = sizes**exponent / (counts @ sizes**exponent)
        entropy = -counts @ (weights * np.log(weights))
        return (
            entropy < target_entropy
            and (budget * weights / sizes).max() < recipe.max_epochs
        )

    return _bisect_threshold(can_flatten)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the lowest value in [0, 1] above which `predicate` is true, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _schedule_reads(docs: DataFrame, token_count: Column, recipe: Recipe) -> DataFrame:
    doc_sizes = stored(
        docs.select(
            document_key("source").alias("doc"),
            struct(col("source").alias("name")).alias("source"),
            token_count.cast("long").alias("n_tokens"),
        )
        .groupBy("doc", "source")
        .agg(F.max("n_tokens").alias("n_tokens"))
        .filter(col("n_tokens") > 0)
    )
    seed = lit(recipe.seed)
    doc_blocks = stored(
        skew_aware_join(
            doc_sizes, _compute_source_budgets(doc_sizes, recipe), ["source"], "inner"
        ).withColumn("block", pmod(xxhash64(seed, "doc"), col("blocks")))
    )
    block_window = Window.partitionBy("source", "block", "epoch")
    ordered_window = block_window.orderBy(xxhash64(seed, "epoch", "doc"), "doc")
    midpoint = (
        col("spent") + F.sum("n_tokens").over(ordered_window) - col("n_tokens") / 2
    )
    return (
        doc_blocks.join(_schedule_block_visits(doc_blocks, seed), ["source", "block"])
        .withColumn("position", midpoint / col("budget"))
        .filter(col("position") < 1)
    )


def _compute_source_budgets(doc_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each source's `exponent`, `weight`, token `budget`, and `epochs` and `blocks` counts."""
    source_sizes = stored(
        doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("size"))
    )
    # Safe to collect for any corpus: n distinct source sizes require over n * n / 2 tokens.
    histogram = source_sizes.groupBy("size").count().toArrow().sort_by("size")
    sizes, counts = (values.to_numpy().astype(float) for values in histogram.columns)
    exponent = solve_exponent(sizes, counts, recipe)
    weight = F.pow("size", exponent) / float(counts @ sizes**exponent or 1)
    budget = weight * recipe.budget * float(counts @ sizes)
    return source_sizes.select(
        "source",
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        budget.alias("budget"),
        ceil(budget / col("size")).cast("int").alias("epochs"),
        ceil(col("size") / recipe.block_tokens).alias("blocks"),
    )


def _schedule_block_visits(doc_blocks: DataFrame, seed: Column) -> DataFrame:
    """Return each (block, epoch) that starts within budget, with the tokens `spent` before it."""
    block_epochs = (
        doc_blocks.groupBy("source", "block", "budget", "epochs")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .withColumn("draw", xxhash64(seed, "source", "epoch", "block"))
    )
    return (
        running_total(block_epochs, col("size"), ["epoch", "draw", "block"], ["source"])
        .withColumn("spent", col("running_total") - col("size"))
        .filter(col("spent") < col("budget"))
        .select("source", "block", "epoch", "spent")
    )
