"""Token ids of texts by a word-level BPE tokenizer, with a cache of words.

The tokenizer lower-cases a text, cuts it into words, digits and runs of other signs, and
encodes each piece alone. Common pieces are therefore encoded once per task. Texts with
characters whose normalisation depends on their neighbours, or with special tokens, go
through the tokenizer as a whole.
"""

from __future__ import annotations

import os
import re
import unicodedata

from tokenizers import Tokenizer

# Tab, line ends, printable ASCII, Latin letters and common dashes and quotes: characters
# that lower-case one by one and never compose.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-įı-ňŊ-ž‐-‧]*")


def _letters_and_numbers() -> tuple[str, str]:
    """Character classes of the letters and of the numbers among the plain characters."""
    of = lambda kind: "".join(re.escape(c) for c in _CHARACTERS if unicodedata.category(c)[0] == kind)
    return of("L"), of("N")


_CHARACTERS = [chr(c) for c in range(0x21, 0x2028) if _PLAIN.fullmatch(chr(c))]
_LETTER, _NUMBER = _letters_and_numbers()
_PIECE = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_NUMBER}]|[^\s{_LETTER}{_NUMBER}]+")


class _Pieces(dict):
    """Piece -> its ids as little-endian 32-bit numbers. Full caches stop growing."""

    def __init__(self, tokenizer: Tokenizer, most: int = 1_000_000):
        super().__init__()
        # How the model spells each character.
        self.spelling = {ord(c): tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _CHARACTERS}
        self.tokenize = tokenizer.model.tokenize
        self.most = most

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(piece.translate(self.spelling))])
        if len(self) < self.most:
            self[piece] = ids
        return ids


class CachedTokenizer:
    """Encodes texts to the same ids as the tokenizer of ``definition`` (its JSON text)."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.pieces = _Pieces(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """The text's ids, without special tokens added, as little-endian 32-bit numbers."""
        if "<|" in text or not _PLAIN.fullmatch(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return b"".join(i.to_bytes(4, "little") for i in ids)
        return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text.lower())))


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON text of a tokenizer file; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    It is a few megabytes at most and goes to the executors with the task.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()
