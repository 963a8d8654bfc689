"""Cutting texts into words that a byte-level BPE tokenizer treats on their own.

Such tokenizers begin a new piece before every space that a visible character
follows, so the tokens of a text are those of its words one after the other. Words
recur, and their tokens can be remembered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

_SPACE = re.compile(r" (?=\S)")
#: Letters that every version of Unicode knows, so that all tokenizers agree on them.
_LATIN = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+[.,]?")


def read_vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """How a byte-level vocabulary writes each byte: visible Latin-1 as it is, the others as characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


def special_strings(vocabulary: str) -> dict[str, int]:
    """The strings, with their ids, that are one token each wherever a text has them."""
    return {x["content"]: x["id"] for x in json.loads(vocabulary)["added_tokens"]}


def word_keys(text: str, special: re.Pattern | None) -> list[str]:
    """The words of ``text`` as keys of a :class:`WordCache`.

    A key lacks the space in front of its word. A word without one, at the start of
    a text, has a key that begins with a space. A special string is its own key.
    """
    if special and special.search(text):
        return [key for n, part in enumerate(special.split(text)) if part for key in ([part] if n % 2 else word_keys(part, None))]
    first, *rest = _SPACE.split(text)
    return [" " + first, *rest] if first else rest


def is_latin(word: str) -> bool:
    """Whether a word has Latin letters only, but for a space before and a full stop or comma behind them."""
    return _LATIN.fullmatch(word) is not None


class WordCache:
    """What ``compute`` returns for each word, kept for up to ``most`` words and one batch more."""

    def __init__(self, compute: Callable[[list[str]], Iterable], special: dict, most: int = 400_000):
        self.compute, self.special, self.most = compute, special, most
        self.pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.known = dict(special)

    def look_up(self, texts: list[str]) -> list[list]:
        """For each text the values of its words, in order."""
        if len(self.known) > self.most:
            self.known = dict(self.special)
        keys = [word_keys(text, self.pattern) for text in texts]
        missing = [key for key in set().union(*keys) if key not in self.known]
        if missing:
            words = [key[1:] if key[0] == " " else " " + key for key in missing]
            self.known.update(zip(missing, self.compute(words), strict=True))
        return [list(map(self.known.__getitem__, own)) for own in keys]
