"""Job entry points that run each corpus operator with its production parameters.

Most jobs take `(spark, data_dir)`, where `data_dir` contains the `documents`, `labels`, `pages` and
`embeddings` Parquet tables. Jobs report counts and digests; call the operators directly to get the
cleaned texts, spans, ids and files.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from synthledger.llm import (
    chat,
    host_rules,
    language,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
    simhash,
    vocabularies,
    warc,
    whitening,
)
from synthledger.llm.alignment import Aligner
from synthledger.llm.batches import text_bytes, valid_utf8_text
from synthledger.llm.chat_templates import INSTRUCT
from synthledger.llm.corpus import sample_by_hash, stored, materialize_and_clean_up
from synthledger.llm.tokens import count_tokens
from synthledger.session import discarding_intermediates, new_scratch_dir
from synthledger.sources.inputs import get_input_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
# Near-uniform weights, unless that would require repeating more than a quarter of a source.
EVEN_MIXTURE = mixing.Recipe(target_entropy=0.9999, max_epochs=1.25)
QUALITY_EXAMPLES = 20_000
REPORTED_COMPONENTS = 16
# Fixed timestamp, since the pages table has no capture time.
CAPTURED_AT = dt.datetime(2024, 7, 1)


def _with_temp_table_cleanup(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Delete a job's intermediate tables on completion. Use when they are larger than the corpus."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        return materialize_and_clean_up(spark, lambda: job(spark, *args, **kwargs))

    return wrapper


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(get_input_path(data_dir, name))


def tokenizer_path(tokenizer_dir: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def training_token_count(tokenizer_dir: str | None = None) -> Column:
    """Count a document's training tokens, including the end-of-document token."""
    return count_tokens(valid_utf8_text(), tokenizer_path(tokenizer_dir)) + 1


def source_mixture(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Schedule a corpus-sized mixture with source weights as uniform as EVEN_MIXTURE allows."""
    docs = read_table(spark, data_dir)
    return mixing.schedule(docs, training_token_count(tokenizer_dir), EVEN_MIXTURE)


@_with_temp_table_cleanup
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what substring deduplication removes from each document.

    Only the first occurrence of each 100-byte substring is kept. The last two columns give the size
    and the source of the document's largest duplicate group.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    n_bytes = length(text_bytes()).cast("long")
    return repeats.remove_repeats(docs, with_groups=True).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "occurrences",
        "first_doc_id",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component (Hamming distance <= 4)."""
    clustered = simhash.find_near_duplicates(
        read_table(spark, data_dir), shingle_words=4, radius=4
    )
    return clustered.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` quarter."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(2, folds=4)
    model = language.train(docs.filter(~held_out))
    predictions = language.identify(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document rule counts and verdicts. Documents have no URL, so `source` is the host."""
    return host_rules.judge(read_table(spark, data_dir), col("source")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "host", "host_rate", "host_blocked"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of up to 1,024 tokens, replacing ids with a checksum."""
    chunks = packing.decompose(
        read_table(spark, data_dir), tokenizer_path(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.bucket(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` third.

    Documents labelled 1 are the trusted positives. Label 0 is never used.
    """
    docs = read_table(spark, data_dir).select("doc_id", "text")
    held_out = _in_fold(1, folds=3)
    positive_labels = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & ~held_out
    )
    positive_ids = stored(positive_labels.select("doc_id").distinct())
    sampled_ids = sample_by_hash(positive_ids, QUALITY_EXAMPLES, xxhash64("doc_id"))
    positives = docs.join(
        broadcast(sampled_ids), "doc_id", "semi"
    )  # At most QUALITY_EXAMPLES ids.
    model = quality.train_quality_model(
        positives, docs.filter(~held_out), QUALITY_EXAMPLES
    )
    return quality.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and digest of each document's PII pattern matches, plus all its spans."""

    def count_matches(kind: str) -> Column:
        matches = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        parts = transform(
            spans_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    docs = read_table(spark, data_dir).select("doc_id", "text")
    return pii.detect(docs, pii.train(docs)).select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    index = warc.write_archives(
        pages, archive_dir or new_scratch_dir(spark), CAPTURED_AT
    )
    return warc.read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = neighbours.filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return neighbours.search(vectors, queries, neighbours.tune(vectors))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Render each conversation in the instruct format and digest its parsed text and loss mask."""
    return chat.compute_digests(
        chat.format_conversations(turns, chat.Formatter(INSTRUCT)), INSTRUCT
    )


@_with_temp_table_cleanup
def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the alignment between each document's byte-level and SentencePiece tokens."""
    aligner = Aligner(
        vocabularies.byte_level(tokenizer_path(tokenizer_dir)),
        vocabularies.load_sentencepiece_vocabulary(
            tokenizer_path(tokenizer_dir, SECOND_TOKENIZER_FILE)
        ),
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligner.scored_groups(aligner.encode(read_table(spark, data_dir))).select(
        *("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"),
        digest.alias("groups_sha256"),
    )


def whitening_report(vectors: DataFrame) -> DataFrame:
    """Report the whitened value and fit statistics per integer `embedding` and leading component.

    The model is fitted on deduplicated vectors. Vectors that cannot be whitened are omitted.
    """
    with discarding_intermediates(vectors.sparkSession):
        deduplicated = whitening.deduplicate_vectors(vectors)
        model = whitening.fit(deduplicated, REPORTED_COMPONENTS)
        deviation = whitening.exact_squared_deviation(deduplicated)
        error = whitening.identity_error(deduplicated, model)
    with_deviation = vectors.select("vec_id", "embedding", deviation.alias("gap"))
    exploded = whitening.whiten(with_deviation, model).select(
        "vec_id", "gap", posexplode("whitened")
    )
    return exploded.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        col("gap").alias("deviation"),
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(error).alias("identity_error"),
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` as a string falls in `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
