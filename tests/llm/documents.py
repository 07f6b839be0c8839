"""Synthetic test documents, including edge cases that every operator must handle."""

import random
import re

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ran sel vo ne pa dri".split(),
    "bb": "sch ber ung keit ü ei ach pf tz en".split(),
    "cc": "да но ми ру ска ля ве то жи пра".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string"


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, non-alphabetic and very long text, duplicate rows and IDs, and a null ID."""
    rng = random.Random(9)
    duplicate_row = (first_id + 6, generate_text(rng, 70), "aa", "web")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "aa", "web"),
        (first_id + 2, " \t\r\n\x0b\x0c", "aa", None),
        (first_id + 3, "12 ## \x00 🙂   \x1f", None, "web"),
        (first_id + 4, generate_text(rng, 40_000), "aa", "books"),
        (first_id + 5, "É" * 30_000, None, "books"),
        duplicate_row,
        duplicate_row,
        (first_id + 7, generate_text(rng, 60), "aa", "web"),
        (first_id + 7, generate_text(rng, 80, "bb"), "bb", "web"),
        (None, generate_text(rng, 55), "aa", "web"),
    ]


def documents(spark, rows, *extra_columns: str):
    """Build a three-partition documents DataFrame, with string ``extra_columns`` for testing name collisions."""
    padded_rows = [
        (*row, None, None)[:4] + ("other",) * len(extra_columns) for row in rows
    ]
    schema = ", ".join([SCHEMA, *(f"`{name}` string" for name in extra_columns)])
    return spark.createDataFrame(padded_rows, schema).repartition(3)
