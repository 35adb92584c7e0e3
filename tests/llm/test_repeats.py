import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from synthledger.llm import jobs
from synthledger.llm.anchors import (
    choose_anchors,
    find_shared_segments,
    split_skewed_contexts,
)
from synthledger.llm.repeat_groups import find_repeat_groups
from synthledger.llm.repeats import drop_repeats, remove_repeats
from synthledger.llm.suffix_array import find_maximal_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_input_records, collect_dicts, collect_multiset


def brute_force_deduplicate(texts, length=100):
    """Yield the removed spans and retained bytes of each text by tracking every window seen."""
    seen = set()
    for text in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def reference_largest_groups(texts, length=100):
    """Yield the count and first document ID of each text's most frequent window, in ID order.

    Yields (None, None) for a text with no repeated window.
    """
    doc_ids_by_window = defaultdict(list)
    windows_by_doc = {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows_by_doc[doc_id] = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        for window in windows_by_doc[doc_id]:
            doc_ids_by_window[window].append(doc_id)
    for windows in windows_by_doc.values():
        neg_count, first_doc_id = min(
            ((-len(doc_ids_by_window[w]), doc_ids_by_window[w][0]) for w in windows),
            default=(0, None),
        )
        yield (-neg_count, first_doc_id) if neg_count < -1 else (None, None)


def generate_overlapping_texts(seed):
    """Generate near-duplicates, borderline-length overlaps, periodic text and shared boilerplate."""
    rng = random.Random(seed)
    base = generate_text(seed, 150)
    boilerplate = generate_text(-1, 40)[:90]
    texts = [
        base,
        base,
        "é" * 400,
        "ab" * 300,
        "xy" + "ab" * 90,
        "z" * 100,
        "z" * 101,
        "z" * 99,
    ]
    for i in range(40):
        offset = rng.randrange(len(base))
        size = rng.choice((98, 99, 100, 101, 170))
        texts.append(base[:offset] + "#" + base[offset + rng.randrange(3) :])
        texts.append(
            f"{generate_text(100 + i, 20)}|{base[offset : offset + size]}|{generate_text(200 + i, 9)}"
        )
        texts.append(
            generate_text(300 + i, 15) + boilerplate + generate_text(400 + i, 15)
        )
    rng.shuffle(texts)
    return texts


def collect_results(rows):
    return [
        (row["removed"], row["kept"]) for row in collect_dicts(rows.orderBy("doc_id"))
    ]


@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)), min_size=1
    )
)
def test_finds_each_maximal_repeat_once_with_all_occurrences(contexts):
    def match_lengths(i, j):
        lefts, rights = zip(contexts[i], contexts[j])
        return len(commonprefix([left[::-1] for left in lefts])), len(
            commonprefix(rights)
        )

    expected = set()
    for i, j in combinations(range(len(contexts)), 2):
        left, right = match_lengths(i, j)
        matches = (match_lengths(i, k) for k in range(len(contexts)))
        members = tuple(
            k
            for k, lengths in enumerate(matches)
            if lengths[0] >= left and lengths[1] >= right
        )
        if left + right >= 3:
            expected.add((members, left, right))
    actual = find_maximal_repeats(
        [((left + right).encode(), len(left)) for left, right in contexts], 3
    )
    assert sorted((tuple(sorted(group)), *sizes) for group, *sizes in actual) == sorted(
        expected
    )


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    text = (generate_text(1, 6_000) * 3).encode()
    anchors_by_window = defaultdict(set)
    window_starts = []
    for segments in choose_anchors(text, 100):
        for anchor, position, start, end in segments.tolist():
            for window_start in range(start, end - 99):
                window_starts.append(window_start)
                anchors_by_window[text[window_start : window_start + 100]].add(
                    (anchor, position - window_start)
                )
    assert window_starts == list(range(len(text) - 99))
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(("length", "max_contexts"), [(100, 500), (100, 3), (40, 10)])
def test_remove_repeats_matches_brute_force(spark, as_if_large, length, max_contexts):
    texts = generate_overlapping_texts(length + max_contexts)
    result_df = remove_repeats(
        documents(spark, texts), length, max_contexts, with_groups=True
    )
    assert collect_results(result_df) == list(brute_force_deduplicate(texts, length))
    groups = result_df.orderBy("doc_id").select("occurrences", "first_doc_id").collect()
    assert groups == list(reference_largest_groups(dict(enumerate(texts)), length))


def test_skew_split_caps_contexts_per_key_and_splits_duplicates_once(spark):
    texts = [
        f"{i:03} {generate_text(-1, 40)[:90]} {generate_text(i, 9)}" for i in range(20)
    ]
    contexts_df = split_skewed_contexts(
        find_shared_segments(documents(spark, texts * 5), 100), 100, 3
    )
    counts_df = contexts_df.groupBy("key").agg(
        count_distinct("context", "lead").alias("contexts")
    )
    assert counts_df.agg(F.max("contexts")).first()[0] <= 3
    assert contexts_df.filter("key != origin.key").agg(F.min("copies")).first()[0] == 5


def test_groups_are_maximal_and_list_all_occurrences_of_every_repeat(spark):
    texts = [text.encode() for text in generate_overlapping_texts(1)[:40]]
    groups = defaultdict(set)
    for row in collect_dicts(
        find_repeat_groups(documents(spark, map(bytes.decode, texts)), max_contexts=4)
    ):
        groups[row["group_id"], row["length"]].add((row["doc_id"], row["start"]))
    occurrences_by_window = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 99):
            occurrences_by_window[text[start : start + 100]].add((doc_id, start))

    covered = set()
    for (_, length), occurrences in groups.items():
        (passage,) = {
            texts[doc_id][start : start + length] for doc_id, start in occurrences
        }
        prefix_matches = occurrences_by_window[passage[:100]]
        assert occurrences == {
            (d, pos) for d, pos in prefix_matches if texts[d].startswith(passage, pos)
        }
        for offset in (-1, length):
            adjacent_bytes = [
                texts[d][pos + offset : pos + offset + 1] for d, pos in occurrences
            ]
            assert b"" in adjacent_bytes or len(set(adjacent_bytes)) > 1
        covered |= {
            frozenset((d, pos + shift) for d, pos in occurrences)
            for shift in range(length - 99)
        }
    assert len(set(map(frozenset, groups.values()))) == len(groups)
    assert {
        frozenset(occurrences)
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    } <= covered


def test_passage_and_more_frequent_substring_form_separate_groups(spark):
    passage = generate_text(1, 1500)
    texts = [f"A{passage}B", f"CC{passage}D", generate_text(2, 50), passage[300:]]
    rows = collect_dicts(find_repeat_groups(documents(spark, texts)))
    assert len({row["group_id"] for row in rows}) == 2
    assert sorted(
        (len(passage) - row["length"], row["doc_id"], row["start"]) for row in rows
    ) == [
        *((0, 0, 1), (0, 1, 2)),
        *((300, 0, 301), (300, 1, 302), (300, 3, 0)),
    ]


def test_drop_repeats_leaves_no_partial_utf8_characters(spark):
    passage = generate_text(1, 40)
    docs = with_conflicting_columns(
        documents(spark, [f"{passage}é", f"ok {passage}è end", None])
    )
    cleaned_df = drop_repeats(docs)
    assert cleaned_df.columns == docs.columns
    assert collect_multiset(cleaned_df.drop("text")) == collect_multiset(
        docs.drop("text")
    )
    texts = [row["text"] for row in collect_dicts(cleaned_df.orderBy("doc_id"))]
    assert texts == [f"{passage}é", "ok  end", None]


def test_handles_edge_case_rows(odd_docs, no_docs):
    duplicate_df = odd_docs.filter("doc_id = 6").withColumn("doc_id", lit(99))
    rows = collect_dicts(remove_repeats(odd_docs.union(duplicate_df)))
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        assert row["kept"] == (
            b"" if row["doc_id"] == 99 else (row["text"] or "").encode()
        )
        assert (row["doc"], row["_row"], row["a.b"]) == ("doc", "_row", "a.b")
    assert not collect_dicts(remove_repeats(no_docs))


def test_repeated_passages_job_matches_reference(spark, small_dir):
    docs = sorted(
        read_input_records(small_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_removed": len(doc["text"].encode()) - len(retained_bytes),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
        }
        for doc, (spans, retained_bytes) in zip(
            docs, brute_force_deduplicate(doc["text"] for doc in docs)
        )
    ]
    for row, group in zip(
        expected, reference_largest_groups({doc["doc_id"]: doc["text"] for doc in docs})
    ):
        row["occurrences"], row["first_doc_id"] = group
    assert any(row["n_removed"] for row in expected)
    assert (
        collect_dicts(jobs.repeated_passages(spark, small_dir).orderBy("doc_id"))
        == expected
    )
