import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from synthledger.llm import host_rules, jobs
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import (
    create_df,
    read_input_records,
    get_physical_plan,
    collect_dicts,
    collect_multiset,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_counts_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        " ",
        "#",
        "🙂 ",
        "\xa0",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    result_df = host_rules.judge(documents(spark, texts), col("source"))
    expected = Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )
    assert collect_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == expected


def test_blocks_low_quality_host_only_with_enough_documents(spark, as_if_large):
    hosts = {"spam": (80, 20), "unlucky": (2, 1), None: (50, 1)}
    hosts |= {f"site {i}": (i % 4, 30) for i in range(40)}
    pages = [
        (text, host)
        for host, (n_bad, n_good) in hosts.items()
        for text in ["buy now"] * n_bad + [generate_text(1, 30)] * n_good
    ]
    docs = documents(
        spark, [(doc_id, text, "en", host) for doc_id, (text, host) in enumerate(pages)]
    )
    rows = collect_dicts(host_rules.judge(docs, docs.source))
    kept_counts = Counter(row["host"] for row in rows if row["kept"])
    assert kept_counts == {
        host: n_good for host, (_, n_good) in hosts.items() if host != "spam"
    }


def test_host_rate_equals_posterior_mean(spark):
    hosts = {f"site {i}": (i % 7 + 1, 12 - i % 5) for i in range(20)}
    texts = {
        host: ["buy now"] * n_bad + [generate_text(1, 30)] * n_good
        for host, (n_bad, n_good) in hosts.items()
    }
    docs = documents(
        spark, [(0, text, "en", host) for host in texts for text in texts[host]]
    )
    counts = [(n_bad + n_good, n_bad) for n_bad, n_good in hosts.values()]
    mean, concentration = host_rules.fit_beta_prior(
        create_df(spark, "documents long, failures long", counts)
    )
    rates = np.linspace(0, 1, 20_001)
    for row in collect_dicts(host_rules.judge(docs, docs.source)):
        n_bad, n_good = hosts[row["host"]]
        prior = rates ** (mean * concentration - 1) * (1 - rates) ** (
            (1 - mean) * concentration - 1
        )
        posterior = prior * rates**n_bad * (1 - rates) ** n_good
        assert row["host_rate"] == pytest.approx(np.average(rates, weights=posterior))


def test_fit_beta_prior_recovers_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 200) for _ in range(3000)]
    hosts = [(size, rng.betavariate(3, 12)) for size in sizes]
    rows = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in hosts
    ]
    mean, concentration = host_rules.fit_beta_prior(
        create_df(spark, "documents long, failures long", rows)
    )
    assert (mean, concentration) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(15, rel=0.15),
    )


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.com:8080/a?b",
        "http://blog.example.org./",
        "no url",
        None,
    ]
    result_df = create_df(spark, "url string", [(url,) for url in urls]).select(
        host_rules.extract_host("url")
    )
    assert collect_multiset(result_df) == Counter(
        [("example.com",), ("blog.example.org",), (None,), (None,)]
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = host_rules.judge(odd_docs, col("source"))
    counts = [(doc_id, *reference_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert collect_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == Counter(
        counts
    )
    assert all(row["kept"] is not None for row in collect_dicts(result_df))
    assert not collect_dicts(host_rules.judge(no_docs, col("source")))


def test_text_counts_uses_no_python_udfs(odd_docs):
    plan = get_physical_plan(odd_docs.select(host_rules.text_counts("text")))
    assert not re.search("Python|Arrow", plan)


def test_job_matches_reference(spark, small_dir):
    docs = read_input_records(small_dir, "documents")
    counts_by_doc = {doc["doc_id"]: reference_counts(doc["text"]) for doc in docs}
    result_df = jobs.host_quality(spark, small_dir).select(
        "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert collect_multiset(result_df) == Counter(
        (doc_id, *counts, not counts[-1]) for doc_id, counts in counts_by_doc.items()
    )
