"""Copy a table into another layout in key-range pages, committing each page as it completes."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from synthledger.functions.columns import column
from synthledger.session import WIDE_ROW_CONF, default_settings, temporary_dir
from synthledger.sources.folders import HadoopFolder
from synthledger.sources.store import Store, progress_key
from synthledger.sources.tables import BATCH_COL, Change, TableDefinition

log = logging.getLogger(__name__)

DEFAULT_PAGES = 8
_SAMPLED_KEYS_PER_PAGE = 200


def copy_in_pages(
    store: Store,
    source_df: DataFrame,
    target: TableDefinition,
    key: str,
    run_id: str,
    num_pages: int = DEFAULT_PAGES,
) -> Iterator[int]:
    """Copy `source_df` into `target` in ascending `key` ranges, yielding each committed page number.

    The first call for a `run_id` saves the page boundaries and truncates the target. Pages are key
    ranges rather than row counts, so rows with the same key stay together; rows with a null key go
    in the last page.

    The source may not be clustered by key, so filtering per page would rescan it for every page.
    Instead, a single shuffle-free scan stages the remaining pages in a temporary directory. Each
    page is then repartitioned, written and committed before the next one starts. A failed scan is
    retried with half as many pages, so the pages before a bad row are still committed. A later call
    resumes after the last committed page; the source rows of committed pages must not have changed.
    """
    if num_pages < 1:
        raise ValueError("a copy needs at least one page")
    store.create(target)
    spark = store.spark
    run_key = progress_key(target.name, f"copy {run_id}")
    if store.progress(run_key) is None:
        truncation = Change(target.name, retired=store.table(target.name).paths)
        store.commit(
            [truncation],
            {
                f"{run_key} borders": _sample_page_boundaries(
                    source_df, key, num_pages
                ),
                run_key: 0,
            },
        )
    key_type = source_df.schema[key].dataType
    boundaries = [
        lit(boundary).cast(key_type)
        for boundary in store.progress(f"{run_key} borders")
    ]
    remaining_pages = scan_pages = range(store.progress(run_key), len(boundaries) + 1)
    while remaining_pages:
        with temporary_dir(spark) as staging_dir:
            try:
                staged_dfs = _stage_pages(
                    source_df, column(key), boundaries, scan_pages, staging_dir
                )
            except (PySparkException, Py4JJavaError):
                if len(scan_pages) == 1:
                    raise
                scan_pages = scan_pages[: len(scan_pages) // 2]
                continue
            for page, page_df in zip(scan_pages, staged_dfs):
                changes = (
                    []
                    if page_df is None
                    else [store.table(target.name).append(page_df)]
                )
                store.commit(changes, {run_key: page + 1})
                log.info(
                    "%s: page %d of %d committed",
                    target.name,
                    page + 1,
                    remaining_pages.stop,
                )
                yield page + 1
        remaining_pages = remaining_pages[len(scan_pages) :]
        scan_pages = remaining_pages[: len(scan_pages)]


def _stage_pages(
    source_df: DataFrame,
    key_col: Column,
    boundaries: list[Column],
    pages: range,
    staging_dir: str,
) -> Iterator[DataFrame | None]:
    """Write `pages` to `staging_dir` and return a DataFrame per page, or None for an empty page."""
    df, spark = source_df, source_df.sparkSession
    if pages.start:
        df = df.filter((key_col > boundaries[pages.start - 1]) | key_col.isNull())
    if pages.stop <= len(boundaries):
        df = df.filter(key_col <= boundaries[pages[-1]])
    with default_settings(spark, WIDE_ROW_CONF):
        df.withColumn(
            BATCH_COL, _assign_page(key_col, boundaries, pages)
        ).write.parquet(staging_dir, None, BATCH_COL)
    written_dirs = HadoopFolder(spark, staging_dir).names_in(".")
    reader = spark.read.schema(source_df.schema)
    partition_dirs = (f"{BATCH_COL}={page}" for page in pages)
    return (
        reader.parquet(f"{staging_dir}/{name}") if name in written_dirs else None
        for name in partition_dirs
    )


def _sample_page_boundaries(
    source_df: DataFrame, key: str, num_pages: int
) -> list[str]:
    """Return sampled key values, as strings, that split the source into roughly equal pages."""
    fraction = min(1.0, num_pages * _SAMPLED_KEYS_PER_PAGE / max(source_df.count(), 1))
    sample_df = (
        source_df.select(column(key).alias("key")).sample(fraction, seed=0).dropna()
    )
    keys = sorted(sample_df.select("key", col("key").cast("string")).collect())
    boundaries = (
        keys[page * len(keys) // num_pages][1] for page in range(1, num_pages) if keys
    )
    return list(dict.fromkeys(boundaries))


def _assign_page(key_col: Column, boundaries: list[Column], pages: range) -> Column:
    """Binary-search for the first page whose upper bound is >= the key, defaulting to the last."""
    if len(pages) == 1:
        return lit(pages.start)
    lower_half = pages[: len(pages) // 2]
    upper_half = pages[len(pages) // 2 :]
    lower_branch = when(
        key_col <= boundaries[lower_half[-1]],
        _assign_page(key_col, boundaries, lower_half),
    )
    return lower_branch.otherwise(_assign_page(key_col, boundaries, upper_half))
