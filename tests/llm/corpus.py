"""Helpers for building small synthetic test corpora."""

from onefold.functions.frames import create_literal_df

LONG_TEXT = " ".join(f"w{i * i % 9973}" for i in range(250_000))
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "Één ÉÉN 中文 😀\x00 a b"),
    (905, "said twice"),
    (905, "said twice"),
    (905, "the same id with another text"),
    (None, "no id"),
    (None, None),
]


def make_docs_df(spark, rows, *conflicting_cols):
    """Build a ``(doc_id, text)`` DataFrame with a dotted column name and optional columns that collide with an operator's."""
    extra_fields = ", ".join(
        f"`{name}` string" for name in ("odd.name", *conflicting_cols)
    )
    padded_rows = [(*row, *["kept"] * (1 + len(conflicting_cols))) for row in rows]
    return create_literal_df(
        spark, padded_rows, f"doc_id bigint, text string, {extra_fields}"
    ).coalesce(2)


def random_text(rng, n_words, vocabulary=500):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    """Apply up to ``n_edits`` random word substitutions, deletions or insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(50)}"] * rng.randrange(
            len(words) < 2, 2
        )
    return " ".join(words)
