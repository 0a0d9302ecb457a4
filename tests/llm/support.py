"""Helpers for building small test corpora and computing expected results. All text is synthetic."""

import random
import re
import string

import duckdb

from tillhouse.sources.frames import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Each synthetic language builds its words from its own syllable list.
SYLLABLES = {
    "aa": ["th", "er", "ing", "ou", "wh", "ea", "st"],
    "bb": ["sch", "ung", "ei", "keit", "pf", "ü", "ch"],
    "cc": ["eau", "é", "oi", "que", "ç", "ment", "ou"],
    "dd": ["ción", "ñ", "os", "ll", "ado", "que", "rr"],
    "ee": ["ни", "ко", "ст", "ра", "ов", "ть", "же"],
}


def documents(spark, texts, first_id=0):
    return create_small_dataframe(
        spark,
        [(first_id + i, text, "aa", "web") for i, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def random_text(rng: random.Random, word_count, lang="aa"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(word_count)
    )


def random_words(rng: random.Random, count):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 12)))
        for _ in range(count)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def run_sql(statement, **tables):
    """Run a DuckDB statement over the given DataFrames and return the sorted rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return sorted(connection.sql(statement).fetchall())
