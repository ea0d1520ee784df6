"""Token lengths of texts under a public byte-level vocabulary, with repeated words looked up.

The vocabulary never joins a blank to the word before it, so a text can be cut
before every blank that a visible character follows, without changing its
tokens. Most pieces have been seen before and come from a bounded cache.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LOOSE_BLANK = re.compile(r" (?!\S)")
_CUT = re.compile(r"(?= \S)")
_CACHED_PIECES = 1 << 18
_LONGEST_CACHED = 64


class TokenLengths(dict):
    """Byte lengths of the tokens of a piece of text, one byte each; filled on demand."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encode = tiktoken.Encoding(
            os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        length_of = [0] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            length_of[rank] = len(token)
        self._length_of = length_of.__getitem__

    def __missing__(self, piece: str) -> bytes:
        lengths = bytes(map(self._length_of, self._encode(piece)))
        if len(piece) <= _LONGEST_CACHED and len(self) < _CACHED_PIECES:
            self[piece] = lengths
        return lengths

    def of(self, text: str) -> bytes:
        """Length in bytes of each token of `text`, in order; they add up to its UTF-8 length."""
        if _LOOSE_BLANK.search(text):
            pieces = _CUT.split(text)
        else:
            pieces = text.replace(" ", "\0 ").split("\0") if "\0" not in text else _CUT.split(text)
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=2)
def token_lengths(folder: str) -> TokenLengths:
    """The vocabulary in `folder`, loaded once per worker process."""
    return TokenLengths(os.path.join(folder, VOCABULARY))


def default_folder() -> str:
    """The folder of vocabularies that the environment names."""
    return os.environ["TOKENIZER_DIR"]
