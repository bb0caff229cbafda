"""Whole texts to token ids of a `tokenizers` vocabulary file.

The file's merges are compiled to rank tables, which encode several times
faster than the library's own pipeline and give the same ids. Lower-casing
vocabularies mark the end of a word; here a NUL does, put behind each piece of
the text. Texts for which that is not certain to be the same (letters beyond
Latin, which normalisation may compose, a NUL in the text, or a very long gap)
go through the library itself.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

CASED = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The lower-casing vocabularies' split pattern for texts of characters before U+0250.
LETTER = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ɏ"
DIGIT = "0-9\xb2\xb3\xb9\xbc-\xbe"
SPACE = "\\t-\\r \x85\xa0"
UNCASED_LATIN = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^{SPACE}{LETTER}{DIGIT}]+")
_OTHER = re.compile("[\0ɐ-\U0010ffff]")
_LONG_GAP = re.compile(r"\s{500}")  # more would exhaust the stack of the compiled pattern
_WORD_END = "</w>"


def byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Encodes texts with the vocabulary file at `path`."""

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.lower = self.tokenizer.normalizer is not None
        model = json.loads(self.tokenizer.to_str())["model"]
        ranks, self.ids = self._ranks(model)
        split = r"[^\x00]*\x00" if self.lower else CASED
        self.encode = Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_ordinary

    def _ranks(self, model: dict) -> tuple[dict[bytes, int], np.ndarray]:
        """Rank of each token's bytes, and the id that belongs to each rank."""
        letters, vocab = byte_letters(), model["vocab"]

        def raw(token: str) -> bytes:
            if self.lower and token.endswith(_WORD_END):
                return bytes(letters[c] for c in token[: -len(_WORD_END)]) + b"\0"
            return bytes(letters[c] for c in token)

        tokens = [c + _WORD_END for c in letters] if self.lower else []  # a last byte takes its end first
        tokens += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokens += list(letters)
        ranks: dict[bytes, int] = {}
        ids = np.zeros(len(tokens), "<u4")
        for rank, token in enumerate(tokens):
            if ranks.setdefault(raw(token), rank) == rank:
                ids[rank] = vocab[token]
        return ranks, ids

    def __call__(self, text: str) -> np.ndarray:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        if (_OTHER if self.lower else _LONG_GAP).search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        if self.lower:
            text = "\0".join([*UNCASED_LATIN.findall(text), ""]).lower()
        return self.ids[self.encode(text)] if text else np.zeros(0, "<u4")


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The encoder of this process for a vocabulary file, loaded once."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
