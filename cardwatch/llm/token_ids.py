"""Token ids of text from a tokenizer file, faster by remembering words.

For a byte-pair tokenizer that ends words at white space, a text's ids are its
words' ids in a row, so each different word is tokenized once per Python process.
"""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
REMEMBERED = 600_000  # words and pieces kept at once; then remembering starts anew

# Characters for which lower(), and these splitting rules, agree with the tokenizer's own; other words go to the tokenizer.
_PLAIN = re.compile(r"[!-~À-ÿ]*")
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w]|_)+")
_CONTROL_SPACE = re.compile(r"[\x1c-\x1f]")  # white space to str.split, not to the tokenizer


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def read_tokenizer(path: str | None) -> str:
    """The tokenizer file's content, to be sent to the tasks; it's a few megabytes."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class _Words(dict):
    """Word -> its ids as little-endian 32-bit numbers, filled on demand."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.vocabulary = tokenizer.get_vocab()
        self.symbols = _byte_symbols()
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) + len(self.pieces) > REMEMBERED:
            self.clear()
            self.pieces.clear()
        if _PLAIN.fullmatch(word) and "<|" not in word:
            pieces, known = _PIECES.findall(word.lower()), self.pieces.get
            ids = b"".join([known(p) or self._piece(p) for p in pieces])
        else:
            ids = packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.symbols)
        whole = self.vocabulary.get(symbols + "</w>")
        ids = packed([whole] if whole is not None else [t.id for t in self.model.tokenize(symbols)])
        self.pieces[piece] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


_ready: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts as the tokenizer does without special tokens, as bytes of little-endian 32-bit ids."""

    def __init__(self, content: str) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        self.words = _Words(self.tokenizer)

    @classmethod
    def shared(cls, content: str) -> WordEncoder:
        """One encoder per Python process, so that later tasks find the words of earlier ones."""
        key = hash(content)
        if key not in _ready:
            _ready.clear()
            _ready[key] = cls(content)
        return _ready[key]

    def encode(self, text: str) -> bytes:
        if _CONTROL_SPACE.search(text):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.words.__getitem__, text.split()))
