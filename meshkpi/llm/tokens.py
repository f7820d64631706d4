"""Token ids of whole text columns, by the tokenizers library.

A tokenizer that splits a text into words before it merges bytes gives a word the
same ids wherever it stands.  Each distinct word is therefore encoded once and
remembered; a text's ids are its words' ids in a row.  A word goes straight to the
library's merge model, since it needs no more cleaning or splitting.  The shortcut applies
to texts of common Latin characters, for which the word split is restated below;
any other text, and any with an added token of the vocabulary, such as an end mark,
goes to the library whole.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa

#: Remembered words; the memory starts afresh when it is full.
MOST_WORDS = 300_000
#: Texts encoded together.
GROUP = 128

_LETTER, _NUMBER = "A-Za-zªµºÀ-ÖØ-öø-įı-ſ", "0-9²³¹¼-¾"
_COMMON = re.compile("[\\t\\n\\r\\x20-\\x7e\\xa0-įı-ſ‐-‧‰-⁞€]*")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: Words with a leading space, as byte-level vocabularies have them.
_SPACED = f"{_ENDINGS}| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^\\s{_LETTER}{_NUMBER}]+|\\s+(?!\\S)|\\s+"
#: Lower-case words without white space, single digits.
_PLAIN = f"{_ENDINGS}|[{_LETTER}]+|[{_NUMBER}]|[^\\s{_LETTER}{_NUMBER}]+"


def _byte_characters() -> str:
    """The character for each byte in byte-level vocabularies; a new line stays, to separate words."""
    shown, other = {*range(33, 127), *range(161, 173), *range(174, 256)}, iter(range(256, 512))
    characters = [chr(b if b in shown else next(other)) for b in range(256)]
    characters[ord("\n")] = "\n"
    return "".join(characters)


_BYTES = _byte_characters()


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; no special tokens are put around them."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            setup = json.load(f)
        split, shape = setup["pre_tokenizer"] or {}, setup["normalizer"]
        self.lower = False
        self.words = None
        if split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and shape is None:
            self.words = re.compile(_SPACED)
        elif shape and [n["type"] for n in shape.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in split.get("pretokenizers", [])] == ["Split", "ByteLevel"]:
            self.words, self.lower = re.compile(_PLAIN), True
        added = [re.escape(t["content"]) for t in setup.get("added_tokens") or []]
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE if self.lower else 0)
        self.known: dict[str, bytes] = {}
        self.merged = self.tokenizer.model.tokenize

    def _library(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words without a new line."""
        spelled = codecs.charmap_decode("\n".join(words).encode(), "strict", _BYTES)[0]
        return [array("I", [t.id for t in self.merged(w)]).tobytes() for w in spelled.split("\n")]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.words is None:
            return self._library(texts)
        split = [self.words.findall(t.lower() if self.lower else t) if _COMMON.fullmatch(t) and not self.added.search(t) else None for t in texts]
        new = set().union(*filter(None, split)).difference(self.known)
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = set().union(*filter(None, split))
        lines = [w for w in new if "\n" in w]
        self.known.update(zip(lines, self._library(lines), strict=True))
        words = list(new.difference(lines))
        if words:
            self.known.update(zip(words, self._word_ids(words), strict=True))
        known = self.known.__getitem__
        return [self._library([t])[0] if own is None else b"".join(map(known, own)) for t, own in zip(texts, split, strict=True)]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per process and vocabulary file."""
    return Encoder(path)


def encoded(column: pa.Array, path: str) -> Iterator[bytes]:
    """Ids of every text of a column, in order; null is an empty text."""
    own = encoder(path)
    for k in range(0, len(column), GROUP):
        yield from own.encode([t or "" for t in column[k : k + GROUP].to_pylist()])
    own.known.clear()  # the process lives on, and what it runs next needs the memory
