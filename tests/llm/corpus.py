"""Small test corpora. All texts are synthetic, and some are intentionally malformed."""

import random

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "It's 12:30, isn't it?  We'll see\n\n\ttomorrow ",
    "naïve İstanbul ǅ ß 数据 🙂🙂 é    \n\nend\u0085 \x1c \x00",
    "12345 67890 !!! ... <|endoftext|>",
    "a" * 3_000,
    "again and " * 300,
]


def documents(spark, texts, n_partitions=3):
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ren", "tos", "vel", "un", "sha")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def column(df, name):
    """Collect the values of one column, sorted by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]
