"""Token ids of whole texts under a public byte-level BPE vocabulary, at the speed of a word lookup."""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CACHED_WORDS = 250_000


def default_folder() -> str:
    """The tokenizer folder that the environment names in TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def encoding(folder: str) -> tiktoken.Encoding:
    """The rank file of the vocabulary in ``folder``; one per process."""
    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Words(dict):
    """Ids of words as they stand after a single blank; None for words that white space touches."""

    def __init__(self, plain: tiktoken.Encoding) -> None:
        super().__init__()
        self.plain = plain

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= CACHED_WORDS:
            self.clear()
        touched = not word or word[0].isspace() or word[-1].isspace()
        self[word] = ids = None if touched else _packed(self.plain.encode_ordinary(" " + word))
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids.

    The vocabulary never joins a word with the single blank before it and the word before that, so a
    text is cut at such blanks and every word's ids are looked up; only new words are encoded. The
    cache starts again after ``CACHED_WORDS`` words. Texts in which blanks meet other white space are
    encoded whole, and texts that spell out a special token go through the full tokenizer.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.plain = encoding(folder)
        self.full: Tokenizer | None = None
        self.known = _Words(self.plain)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if END_OF_TEXT in text:
            self.full = self.full or Tokenizer.from_file(os.path.join(self.folder, f"{VOCABULARY}.json"))
            return _packed(self.full.encode(text, add_special_tokens=False).ids)
        first, *words = text.split(" ")
        ids = [*map(self.known.__getitem__, words)]
        if None in ids or first[-1:].isspace():
            return _packed(self.plain.encode_ordinary(text))
        return _packed(self.plain.encode_ordinary(first)) + b"".join(ids)


@lru_cache(maxsize=2)
def encoder(folder: str) -> TextEncoder:
    """The text encoder of this process for ``folder``, with the words it has met so far."""
    return TextEncoder(folder)
