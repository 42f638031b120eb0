"""Tests that the fast tokenizer produces the same token IDs as the `tokenizers` library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import make_df, rows
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_rows
from ticklake.llm.tokens import DEFAULT_TOKENIZER_FILE, Tokenizer

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x1c",
    "\0",
    "'s",
    "'",
    "word",
    "é",
    "12",
    "!",
    "語",
    "<|endoftext|>",
]


def load_tokenizer_pair(filename: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def pair(request):
    return load_tokenizer_pair(request.param)


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=6,
    )
)
@example(texts=["a", " ", "b", " b", "", " ", " ", "c "])
@example(texts=["", ""])
def test_token_ids_match_reference_tokenizer(pair, texts):
    tokenizer, reference = pair
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_edge_case_token_counts_match_reference_tokenizer(spark):
    tokenizer, reference = load_tokenizer_pair(DEFAULT_TOKENIZER_FILE)
    expected = sorted(
        (len(reference.encode(row[1] or "", add_special_tokens=False)),)
        for row in make_edge_case_rows()
    )
    assert (
        rows(
            make_df(DOCUMENT_SCHEMA, make_edge_case_rows()).select(
                tokenizer.count("text")
            )
        )
        == expected
    )
