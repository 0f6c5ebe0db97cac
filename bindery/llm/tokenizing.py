"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Token, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from bindery.llm.arrays import take_rows, unpack
from bindery.llm.texts import split_on_whitespace

# Normalizer and pre-tokenizer steps that lowercase text, drop whitespace and split letters from
# punctuation. With exactly these steps, a word's token ids do not depend on its context.
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_BYTE_LEVEL = ByteLevel(add_prefix_space=False, use_regex=False)
_TRAILING_PUNCTUATION = ".,;:!?"
_MAX_CACHED_WORDS = 750_000


class TextEncoder:
    """Encodes whole texts without adding special tokens, truncating or padding.

    The tokenizer file is read on the driver and serialized with the tasks. For a word-level
    tokenizer, each task caches token ids per word, which is several times faster.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._by_word = _is_word_level(json.loads(self._definition))
        self._remembered: dict[str, bytes] = {}
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if not self._by_word:
            return _flatten_token_ids([self._ask(text) for text in texts.to_pylist()])
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        words = split_on_whitespace(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        ids, offsets = take_rows(
            *_flatten_token_ids(list(map(self._word_ids, vocabulary))), words.codes
        )
        return ids, offsets[words.offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merge(self) -> Callable[[str], list[Token]]:
        return self._tokenizer.model.tokenize

    def _ask(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word_ids(self, word: str) -> bytes:
        ids = self._remembered.get(word)
        if ids is None:
            ids = self._remembered[word] = self._new_word_ids(word)
        return ids

    def _new_word_ids(self, word: str) -> bytes:
        """Encode an uncached word. Latin-1 letters are already NFC, so they go straight to BPE."""
        letters = word.rstrip(_TRAILING_PUNCTUATION)
        if not letters.isalpha() or not (letters.isascii() or max(letters) <= "\xff"):
            return self._ask(word)
        if word != letters.lower():
            return self._word_ids(letters.lower()) + self._word_ids(
                word[len(letters) :]
            )
        pretokenized = (
            word if word.isascii() else _BYTE_LEVEL.pre_tokenize_str(word)[0][0]
        )
        return array("I", [token.id for token in self._merge(pretokenized)]).tobytes()


def _is_word_level(definition: dict) -> bool:
    steps = [
        *(definition["normalizer"] or {}).get("normalizers", ()),
        *(definition["pre_tokenizer"] or {}).get("pretokenizers", ()),
    ]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return steps == _WORD_LEVEL_STEPS and all(
        re.fullmatch(r"<\S+>", token) for token in added_tokens
    )


def _flatten_token_ids(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return unpack(pa.array(rows, pa.large_binary()), np.uint32)
