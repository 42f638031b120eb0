"""Helpers for building small test corpora. All languages, insults and low-quality texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "ka": "ka to mi ra su ne ho yu shi ga".split(),
    "lo": "lö vän sty äk ber und eim osk rut jä".split(),
    "zh": "же ни ко ва ст ый про до ль ми".split(),
}

LONG_TEXT_WORDS = 150_000


def generate_prose(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    """Generate random text with eight words per sentence and five sentences per line."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    separators = (
        ".\n" if i % 40 == 0 else ". " if i % 8 == 0 else " "
        for i in range(1, n_words + 1)
    )
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_df(
        DOCUMENT_SCHEMA,
        [(doc_id, text, "ka", "web") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column; empty, blank, tiny and very long texts; and duplicate texts, rows and ids."""
    rng = random.Random(9)
    ka_text = generate_prose(rng, 90)
    lo_text = generate_prose(rng, 70, "lo")
    return [
        (1, None, "ka", "web"),
        (2, "", "ka", "web"),
        (3, " \t\r\n\x0b\x0c", None, None),
        (4, "7 ... 42", "ka", "web"),
        (5, "𝔸\0é", "lo", ""),
        (6, generate_prose(rng, LONG_TEXT_WORDS), "ka", "web"),
        (7, ka_text, "ka", "web"),
        (7, ka_text, "ka", "web"),
        (7, lo_text, "lo", "web"),
        (-8, ka_text, None, "books"),
        (None, generate_prose(rng, 80, "zh"), "zh", None),
        (None, None, None, None),
    ]


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns with the given names, a map column, and a column whose name needs quoting."""
    extra_columns = dict.fromkeys([*names, "given", "row", "salt", "a.b"], lit("extra"))
    return df.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by `df.explain()`."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
