"""Token ids of whole texts, with a memory of pieces already encoded.

Byte-pair encoding never merges across pre-tokens, so a text can be cut wherever a
pre-token surely ends: at a single blank or line feed between two visible characters.
Most pieces recur, and a worker encodes each of them once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import islice

#: White space other than the blank and the line feed.
OTHER_SPACE = re.compile("[\t\r\x0b\x0c\x1c-\x1f\x85\xa0  -     　]")
#: A word of Latin letters and what may follow it: surely one pre-token each.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,;:!?#*$%&|<>]*)")
SURE_CUT = re.compile(r"(?<=\S) (?=\S)")
LONGEST_KEPT = 64


class Memory(dict):
    """Computes missing values and remembers ``room`` to twice as many, the lately used ones, besides ``fixed``."""

    def __init__(self, compute, fixed: dict | None = None, room: int = 300_000):
        super().__init__(fixed or {})
        self.compute, self.fixed, self.room, self.older = compute, fixed or {}, room, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= self.room + len(self.fixed):
                self.older = dict(self)
                self.clear()
                self.update(self.fixed)
            self[key] = value
        return value


class ByteLetters(dict):
    """For ``str.translate``: each character as the byte-level alphabet of ``pre_tokenizer`` writes its bytes."""

    def __init__(self, pre_tokenizer):
        super().__init__()
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = letters = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(code)))
        return letters


def split_text(text: str) -> tuple[str, list[str]]:
    """The text's first piece, and the others.

    A blank stands before each of the others, except before those that start with a line feed.
    """
    even = not ("  " in text or "\n\n" in text or " \n" in text or "\n " in text
                or text[:1] in " \n" or text[-1:] in " \n" or OTHER_SPACE.search(text))
    first, *others = text.replace("\n", " \n").split(" ") if even else SURE_CUT.split(text)
    return first, others


class TextEncoder:
    """A tokenizer file (``.json`` or SentencePiece ``.model``) with its library's default results.

    Ids are packed as little-endian unsigned 32-bit numbers. No begin, end or other
    special tokens are added; special strings inside a text count as the library has them.
    """

    def __init__(self, path: str):
        self.special: list[str] = []
        self.in_pieces = False
        if path.endswith(".model"):
            import sentencepiece

            self._encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        made = json.loads(tokenizer.to_str())
        split = made["pre_tokenizer"] or {}
        self.in_pieces = (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
                          and made["model"]["type"] == "BPE" and not made["normalizer"])
        pre, model = tokenizer.pre_tokenizer, tokenizer.model
        self.letters = ByteLetters(pre)
        self.words = Memory(lambda word: array("I", [t.id for t in model.tokenize(word)]).tobytes())
        self._split = lambda text: b"".join([self.words[word] for word, _ in pre.pre_tokenize_str(text)])
        self.ids_of = Memory(self.piece_ids)
        self._vocabulary = tokenizer.get_vocab

    def frequent_words(self, most: int) -> list[str]:
        """The first plain words of the vocabulary that follow a blank; none if texts aren't cut into pieces."""
        if not self.in_pieces:
            return []
        blank, vocabulary = " ".translate(self.letters), self._vocabulary()
        words = (token[1:] for token in sorted(vocabulary, key=vocabulary.get) if token.startswith(blank))
        return list(islice((word for word in words if word.isascii() and word.isalpha()), most))

    def piece_ids(self, piece: str) -> bytes:
        if plain := PLAIN.fullmatch(piece):
            word, rest = plain.groups()
            ids = self.words[" ".translate(self.letters) + (word if word.isascii() else word.translate(self.letters))]
            return ids + self.words[rest] if rest else ids
        return self._split(piece if piece[0] == "\n" else " " + piece)

    def pieces(self, text: str) -> tuple[str, list[str]] | None:
        """See ``split_text``; None if this text must be encoded as a whole."""
        if not self.in_pieces or not text or any(s in text for s in self.special):
            return None
        return split_text(text)

    def ids(self, text: str) -> bytes:
        if (pieces := self.pieces(text)) is None:
            return array("I", self._encode(text)).tobytes() if text else b""
        return self._split(pieces[0]) + b"".join(map(self.ids_of.__getitem__, pieces[1]))


class TokenCounter:
    """Counts tokens: first in a table of frequent pieces, then in what this worker remembers."""

    def __init__(self, encoder: TextEncoder, frequent: dict[str, int]):
        self.encoder = encoder
        self.length_of = Memory(lambda piece: len(encoder.piece_ids(piece)) // 4, frequent)

    def count(self, text: str) -> int:
        if (pieces := self.encoder.pieces(text)) is None:
            return len(self.encoder.ids(text)) // 4
        return len(self.encoder._split(pieces[0])) // 4 + sum(map(self.length_of.__getitem__, pieces[1]))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file; Spark reuses worker processes across tasks."""
    return TextEncoder(path)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
