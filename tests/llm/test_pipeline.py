import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from synthledger.llm import language
from synthledger.llm.corpus import stored
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_dicts


def collect_stage_results(spark, docs):
    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, ""))
        results.append(collect_dicts(docs))
    return results


def test_each_stage_takes_effect(spark, token_ids):
    # The email address is fictitious.
    injected_texts = {
        100: "12 34 !!",
        101: generate_text(0, 200).upper(),
        102: generate_text(-1, 99) + " ann@example.com",
    }
    rows = [
        (doc_id, generate_text(doc_id, 200), "en", "large" if doc_id < 50 else "small")
        for doc_id in range(60)
    ]
    rows += [(doc_id, text, "en", "small") for doc_id, text in injected_texts.items()]
    *stage_outputs, chunks = collect_stage_results(spark, documents(spark, rows))
    identified, deduplicated, redacted, mixed = (
        {row["doc_id"]: row for row in output} for output in stage_outputs
    )

    assert set(identified) == {*range(60), 101, 102}
    assert set(deduplicated) == set(redacted) == {*range(60), 102}
    assert redacted[102]["text"] == generate_text(-1, 99) + " [EMAIL]"
    assert all(
        redacted[doc_id]["text"] == generate_text(doc_id, 200) for doc_id in range(60)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())
    source_counts = Counter(row["source"] for row in stage_outputs[-1])
    assert source_counts == {"small": 11, "large": pytest.approx(38, abs=1)}
    token_counts = Counter()
    for chunk in chunks:
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {
        doc_id: len(token_ids(row["text"])) for doc_id, row in mixed.items()
    }


def test_handles_edge_case_rows(spark, odd_docs, token_ids):
    *stage_outputs, chunks = collect_stage_results(spark, odd_docs.drop("n_chars"))
    identified, deduplicated, redacted, mixed = (
        Counter((row["doc_id"], row["text"]) for row in output)
        for output in stage_outputs
    )
    assert identified == Counter(row[:2] for row in EDGE_CASE_ROWS[3:-1])
    assert deduplicated == redacted == Counter(set(identified))
    assert mixed and mixed <= redacted
    assert sum(chunk["length"] for chunk in chunks) == sum(
        len(token_ids(text)) for _, text in mixed
    )


def test_unlabelled_corpus_is_not_dropped(spark):
    unlabelled_df = documents(spark, [generate_text(1, 50), "12 34"])
    with pytest.warns(UserWarning, match="no language"):
        assert (
            corpus_pipeline.keep_known_languages(spark, unlabelled_df, "").count() == 2
        )
    model = language.train(documents(spark, [(0, generate_text(2, 500), "en")]))
    assert (
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, "", model).count()
        == 1
    )


def test_run_cleans_up_only_its_own_intermediate_tables(spark, own_shared_dir):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 200), "en", "a") for doc_id in range(20)]
    )
    docs.write.parquet(str(own_shared_dir / "documents.parquet"))
    existing_df = stored(docs)
    paths_before = set(own_shared_dir.iterdir())
    sequences_df = corpus_pipeline.run(spark, str(own_shared_dir))
    paths_after = set(own_shared_dir.iterdir())
    assert paths_before < paths_after and len(paths_after - paths_before) == 1
    assert existing_df.count() == 20
    assert len({row["doc_id"] for row in collect_dicts(sequences_df)}) == 16


def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert not collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))


def test_executors_do_not_need_package_installed(small_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from synthledger.llm.jobs import archived_pages
from synthledger.session import build_session
assert archived_pages(build_session("local[1]"), {small_dir!r}).count()
"""
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=clean_env, check=True, timeout=300)
