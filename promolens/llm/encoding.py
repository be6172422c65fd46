"""Token ids of whole texts, with the ids of words met before kept at hand.

Byte-pair encoders split a text at blanks before anything else, so a text's
ids are those of its blank-separated units in order.  Looking up units that
were met before gives the library's own ids several times faster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

import numpy as np

# Characters that Python counts as blanks and the tokenizers do not.
UNSAFE = re.compile("[\x1c-\x1f]")
# Blanks other than space and newline, and runs of blanks that encoders cut in their own way.
UNUSUAL = re.compile("[\0\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
LONG_BLANK = re.compile(r"\s\s(?:\s|\Z)")
UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# A word of Latin letters or digits with ASCII symbols at its end, which encoders cut there.
WITH_SYMBOLS = re.compile(r"(.*[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff])([!-/:-@\[-`{-~]+)", re.DOTALL)
# Latin words, alone or after a space: one piece to any encoder, however it splits text.
LATIN_WORD = re.compile(r" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
# Byte-level vocabularies spell bytes without a visible character by those from U+0100 on.
SPELLING = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary file, without special tokens.

    ``spaces`` tells whether the vocabulary keeps blanks (byte-level, a word
    takes the space before it) or drops them.  At most ``max_known`` units are
    remembered; others are encoded again when they come back.
    """

    def __init__(self, path: str, spaces: bool, max_known: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.known, self.max_known = Tokenizer.from_file(path), {}, max_known
        self.spaces = spaces
        # One symbol that is a single token wherever it stands between blanks.
        self.between = "\n" if spaces else " ~ "
        self.between_id, = self._encode([self.between])[0]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _units(self, text: str) -> list[str]:
        """Units that are encoded each by itself; they make up the text, but for blanks the vocabulary drops.

        A text that may hold a special token's name is one unit.
        """
        if "<|" in text:
            return [text]
        if self.spaces and not (UNUSUAL.search(text) or LONG_BLANK.search(text)):
            return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        if UNSAFE.search(text):
            return [text]
        return UNITS.findall(text) if self.spaces else text.split()

    def _learn(self, new: set[str]) -> dict[str, bytes]:
        """Ids of new units.  Symbols at the end of a word are looked up by themselves."""
        cut = {u: m.groups() for u in new if "<|" not in u and (m := WITH_SYMBOLS.fullmatch(u))}
        parts = (new - cut.keys()).union(*cut.values())
        found = self._encode_units([u for u in parts if u not in self.known])
        for unit, (word, symbols) in cut.items():
            found[unit] = b"".join([self.known[x] if x in self.known else found[x] for x in (word, symbols)])
        return found

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of Latin words, straight from the vocabulary's merges."""
        tokenize, ids, ends = self.tokenizer.model.tokenize, [], []
        for word in words:
            word = word if self.spaces else word.lower()
            ids += [t.id for t in tokenize(word.replace(" ", "\u0120") if word.isascii()
                                           else word.encode().decode("latin-1").translate(SPELLING))]
            ends.append(4 * len(ids))
        raw = np.array(ids, dtype="<u4").tobytes()
        return {word: raw[a:b] for word, a, b in zip(words, [0, *ends], ends)}

    def _encode_units(self, units: list[str]) -> dict[str, bytes]:
        """Ids of units.  Other than words are encoded some dozens to a text
        and cut at the symbol between them."""
        found = self._encode_words([u for u in units if LATIN_WORD(u)])
        units = [u for u in units if u not in found]
        mark = self.between.strip(" ")
        alone = [u for u in units if mark in u or u.isspace() or not u or "<|" in u or UNSAFE.search(u)]
        found.update((u, e.tobytes()) for u, e in zip(alone, self._encode(alone)))
        rest = [u for u in units if u not in found]
        groups = [rest[i:i + 40] for i in range(0, len(rest), 40)]
        for group, ids in zip(groups, self._encode([self.between.join(g) for g in groups])):
            cuts = np.flatnonzero(ids == self.between_id)
            raw, start = ids.tobytes(), 0
            for unit, end in zip(group, [*cuts.tolist(), len(ids)]):
                found[unit] = raw[4 * start:4 * end]
                start = end + 1
        return found

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [self._units(t) for t in texts]
        ids = [list(map(self.known.get, units)) for units in cut]
        found = self._learn({u for units, own in zip(cut, ids) for u, x in zip(units, own) if x is None})
        if len(self.known) < self.max_known:
            self.known.update((u, x) for u, x in found.items() if len(u) < 100)
        return [b"".join([found[u] if x is None else x for u, x in zip(units, own)]) for units, own in zip(cut, ids)]


_ENCODERS: dict[tuple, TextEncoder] = {}


def encoder(path: str, spaces: bool) -> TextEncoder:
    """The worker process's encoder for a file, kept from task to task."""
    if (path, spaces) not in _ENCODERS:
        _ENCODERS[path, spaces] = TextEncoder(path, spaces)
    return _ENCODERS[path, spaces]
