"""Tokenization from a `tokenizers` JSON file, which is read once on the driver and serialized to the executors."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import Column

from ticklake.llm.texts import map_text_batches, to_utf8_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
RUN_BYTES = 8 << 20

# Printable bytes, which byte-level vocabularies map to themselves. The rest map, in order, to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Tokenizer:
    """Produces the same ids as `tokenizers` without adding special tokens. Loads from `TOKENIZER_DIR` by default.

    Plain byte-level BPE never merges across the space before a word, so each distinct word in a batch is
    encoded only once, using `tiktoken` with the file's vocabulary. This is over ten times as fast.
    Other tokenizer types fall back to encoding full texts with `tokenizers`.
    """

    def __init__(self, path: str | None = None):
        self._source = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        config = json.loads(self._source)
        self._ranks = _get_byte_ranks(config)
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    def count(self, text: Column | str) -> Column:
        """Count the tokens in a text. Null text counts as 0."""
        return map_text_batches(
            text,
            lambda texts: pc.list_value_length(self.encode(texts)),
            "long",
            RUN_BYTES,
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode each text as a list of uint32 token ids."""
        if self._ranks is None:
            encodings = (
                self._general.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
        data, text_offsets = to_utf8_bytes(texts)
        is_boundary = _is_word_start(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, *map(pa.py_buffer, (word_offsets, data))],
        )
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode consecutive space-prefixed words together, then split the ids by word using token byte lengths."""
        data, offsets = to_utf8_bytes(words)
        joins_previous = (
            _is_word_start(data)[offsets]
            & (np.diff(offsets, append=len(data)) > 1)
            & (offsets > 0)
        )
        chunks = (
            str(data[start:end], "utf-8")
            for start, end in pairwise(offsets[~joins_previous])
        )
        encoded = [
            self._merger.encode_to_numpy(chunk, allowed_special="all")
            for chunk in chunks
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._sizes[ids]), offsets, "right"), ids
        )

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._specials,
        )

    @cached_property
    def _sizes(self) -> np.ndarray:
        token_to_id = self._ranks | {
            text.encode(): rank for text, rank in self._specials.items()
        }
        byte_lengths = np.zeros(max(token_to_id.values()) + 1, np.int64)
        byte_lengths[list(token_to_id.values())] = list(map(len, token_to_id))
        return byte_lengths


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, of spaces definitely followed by non-whitespace."""
    is_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_start[space_offsets] = ~_MAY_BE_SPACE[data[space_offsets + 1]]
    return is_start


def _get_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids increase in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            x["lstrip"] or x["rstrip"] or x["single_word"] or " " in x["content"]
            for x in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    non_printable = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    byte_decoder = {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(non_printable, 0x100)
    )
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    vocabulary = model["vocab"]
    tokens = [*map(chr, byte_decoder), *merged]
    if not vocabulary.keys() >= set(tokens) or any(
        vocabulary[a] >= vocabulary[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
