import math
import re
import zlib
from collections import Counter

import pytest

from synthledger.llm import jobs, language
from tests.llm.support import documents
from tests.support import read_input_records, collect_dicts, collect_multiset

LONG_WORD = "kalama" * 20
TRAINING_ROWS = [
    (0, "kala kalama lamaka zuzu both", "ka"),
    (1, f"zuzo zozu {LONG_WORD} uzuz both", "zu"),
    (2, "never learnt", None),
    (3, None, "xx"),
    *[(4, "ΟΔΟΣ, İSTANBUL; ırmak-οδός", "el")] * 2,
]
TEXTS = [
    "ZUZU!",
    "zuzuzo makala",
    "qzoq",
    "qhq",
    "οδος",
    "istanbul IRMAK",
    LONG_WORD,
    "kala 中文",
]


@pytest.fixture(scope="module")
def trained(spark):
    return language.train(documents(spark, TRAINING_ROWS))


@pytest.fixture(params=[language.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"])
def model(request, trained, monkeypatch):
    monkeypatch.setattr(language, "MAX_BROADCAST_BYTES", request.param)
    return trained


def predict_languages(model, texts):
    predictions_df = language.identify(
        documents(model.words.sparkSession, texts), model
    ).orderBy("doc_id")
    return [
        (row.lang_pred, row.score)
        for row in predictions_df.select("lang_pred", "score").collect()
    ]


def reference_words(text):
    return re.findall(
        r"[^\W\d_]+", text.translate(str.maketrans("İıςΣ", "iiσσ")).lower()
    )


def reference_features(word, n):
    """Return the word's character n-grams, or the word itself if `n` is 0."""
    ngrams = (f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    return [ngram for ngram in ngrams if ngram != " "] if n else [word]


def reference_prediction(text, languages):
    counts = {n: {lang: Counter() for lang in languages} for n in (0, 4, 3, 2, 1)}
    for n, counts_by_lang in counts.items():
        for _, training_text, lang in (row for row in TRAINING_ROWS if all(row[1:])):
            counts_by_lang[lang].update(
                f
                for word in reference_words(training_text)
                for f in reference_features(word, n)
            )
    log_scores = Counter(dict.fromkeys(languages, 0))
    n_scored = 0
    words = reference_words(text)
    for word in words:
        for n, counts_by_lang in counts.items():
            if features := [
                f
                for f in reference_features(word, n)
                if any(c[f] for c in counts_by_lang.values())
            ]:
                unseen_prob = 0.1 / max(
                    counter.total() for counter in counts[n and 2].values()
                )
                for lang, counter in counts_by_lang.items():
                    log_probs = [
                        math.log(counter[f] / counter.total() or unseen_prob)
                        for f in features
                    ]
                    log_scores[lang] += sum(log_probs) / len(log_probs)
                n_scored += 1
                break
    ((lang, best_score),) = log_scores.most_common(1)
    normaliser = sum(
        math.exp((score - best_score) / math.sqrt(len(words)))
        for score in log_scores.values()
    )
    return lang, pytest.approx(n_scored / len(words) / normaliser, abs=1e-6)


def test_scores_match_reference_backoff_model(model):
    assert model.languages == ["el", "ka", "zu"]
    actual = predict_languages(model, TEXTS)
    assert actual == [reference_prediction(text, model.languages) for text in TEXTS]
    assert [lang for lang, _ in actual[2:]] == ["zu", "ka", "el", "el", "zu", "ka"]


def test_handles_ties_unknown_scripts_and_long_texts(model):
    tie, unknown, long = predict_languages(
        model, ["both", "中文", "kala " * 100_000 + "zozu " * 200_000]
    )
    assert (tie, unknown, long) == (
        ("ka", pytest.approx(0.5, abs=0.05)),
        ("el", 0.0),
        ("zu", 1.0),
    )


def test_training_keeps_words_of_any_length(spark):
    long_word = "é" * 50_000
    words = language.train(documents(spark, [(0, f"{long_word} once", "fr")])).words
    assert set(collect_multiset(words.select("item"))) == {(long_word,), ("once",)}


def test_handles_edge_case_rows(model, odd_docs, no_docs):
    rows = collect_dicts(language.identify(odd_docs, model))
    assert Counter(
        row["doc_id"] for row in rows if row["lang_pred"] == "und"
    ) == Counter([1, 2, 3, -(2**63)])
    assert len(rows) == odd_docs.count()
    assert all(0 <= row["score"] <= 1 and row["row"] == "row" for row in rows)
    filtered_df = language.filter_by_language(odd_docs, model, min_score=0)
    assert collect_multiset(filtered_df) == collect_multiset(
        odd_docs.filter("doc_id > 3 OR doc_id IS NULL")
    )
    assert not collect_dicts(language.identify(no_docs, model))


def test_empty_model_raises_instead_of_dropping_all_documents(odd_docs, no_docs):
    empty_model = language.train(no_docs)
    assert predict_languages(empty_model, ["words"]) == [("und", 0.0)]
    assert not collect_dicts(language.filter_by_language(no_docs, empty_model))
    with pytest.raises(ValueError, match="knows no language"):
        language.filter_by_language(odd_docs, empty_model)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_input_records(data_dir, "documents")
    }
    rows = collect_dicts(jobs.document_languages(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98
