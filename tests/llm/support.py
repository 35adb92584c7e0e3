"""Small test corpora. All text is synthetic."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    "doc key row _row choice place new guess owner anchors fingerprint count share item draw "
    "weight block epoch position length start ids label piece counts host page content original "
    "score lang_pred spans base_spans removed kept _salt a.b"
).split()


def generate_text(
    seed,
    num_words,
    syllables=("ta", "ro", "mi", "sen", "ul", "ka", "ve", "lo", "ni", "por"),
):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + "." * (i % 11 == 10)
        for i in range(num_words)
    )


# Covers nulls in each column, empty texts, texts without words, unusual characters, a very long
# text, a duplicate row, and an id shared by two different texts.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n\r\x0b\x0c ", "en", None),
    (4, "one", "en", "b"),
    (5, "Ünïcödé ÉCOLE 中文 🙂 é \x00 \x1c   \x85 end", "fr", "b"),
    (6, generate_text(6, 30_000), "en", "a"),
    (7, generate_text(7, 60), "en", "c"),
    (7, generate_text(7, 60), "en", "c"),
    (8, generate_text(8, 60), "en", "c"),
    (8, generate_text(9, 60), "en", "c"),
    (None, generate_text(10, 60), "en", None),
    (-(2**63), "12345 !!! ...", None, "a"),
]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples or plain strings."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows_with_ids)


def with_conflicting_columns(rows):
    """Add each missing column in CONFLICTING_COLUMNS, with its own name as the value."""
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in rows.columns]
    return rows.selectExpr("*", *(f"'{name}' AS `{name}`" for name in missing_columns))
