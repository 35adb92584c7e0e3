"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the schema of `docs`. For the handling of nulls, duplicate rows, empty tables
and extra columns, see the operator that each stage calls.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from synthledger.llm import language, mixing, packing, pii, simhash
from synthledger.llm.corpus import materialize_and_clean_up
from synthledger.llm.jobs import read_table, tokenizer_path, training_token_count

# Sample 80% of the tokens, balanced across sources as evenly as possible without oversampling.
MIXTURE_RECIPE = mixing.Recipe(budget=0.8, target_entropy=1.0, max_epochs=1.0)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: language.LanguageModel | None = None,
) -> DataFrame:
    """Filter out documents that clearly match none of the model's languages.

    If no model is given, one is trained on the `lang` column. If the model has no languages, as
    with an unlabeled raw crawl, emit a warning and return all documents unfiltered.
    """
    model = model or language.train(docs)
    if not model.languages and not docs.isEmpty():
        warnings.warn(
            "no language can be learnt from lang, so none is filtered", stacklevel=2
        )
        return docs
    return language.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest id in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` if the column exists."""
    length_cols = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return pii.redact(docs, pii.train(docs)).withColumns(length_cols)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources according to MIXTURE_RECIPE."""
    return mixing.mix(docs, training_token_count(), MIXTURE_RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of up to 1,024 tokens, with its token ids and their checksum."""
    return packing.pack(docs, tokenizer_path()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents` in `sf_dir`, materializing each stage in shared storage.

    A stage's input and intermediate tables are deleted once its output is written, so at most two
    stage outputs exist at a time and only the sequences remain. `sf_dir` is never modified.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir)
        *upstream, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
