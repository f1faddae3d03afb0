"""Token ids of whole texts, with words that come up again encoded only once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from tracerlake.llm.bpe import UNUSUAL

REMEMBERED_CHARACTERS = 6_000_000
JOINED = 1000
MARKS = ".,;:!?"


class IdEncoder:
    """Encodes texts with a vocabulary that never joins characters across white space.

    New words are encoded by the tokenizers library, many at a time. When too many
    are remembered, only those of the texts at hand stay.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.whole = regex.compile("|".join([UNUSUAL.pattern, *map(regex.escape, special)]))
        self.known: dict[str, bytes] = {}
        self.size = 0

    def learn(self, words: list[str]) -> None:
        """Encode new words and remember them."""
        # Marks after letters are tokens of their own, so such a word is put together from the two.
        marked = {w: s for w in words if (s := w.rstrip(MARKS)) != w and s.isalpha()}
        new = {w for w in words if w not in marked}
        new.update(s for s in marked.values() if s not in self.known)
        new.update({w[len(s):] for w, s in marked.items()}.difference(self.known))
        ordered = list(new)
        for first in range(0, len(ordered), JOINED):
            group = ordered[first:first + JOINED]
            # One group at a time: what the library returns is many times larger than the ids.
            found = self.library.encode(" ".join(group), add_special_tokens=False)
            ends = np.cumsum([len(w) + 1 for w in group])
            starts = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            cuts = [0, *(4 * np.searchsorted(starts, ends)).tolist()]
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update(zip(group, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))
        for word, stem in marked.items():
            self.known[word] = self.known[stem] + self.known[word[len(stem):]]
        self.size += sum(map(len, new)) + sum(map(len, marked))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, little-endian, 32 bits each."""
        cut = [None if self.whole.search(t) else t.split() for t in texts]
        words = set().union(*filter(None, cut))
        if self.size > REMEMBERED_CHARACTERS:
            self.known = {w: self.known[w] for w in words if w in self.known}
            self.size = sum(map(len, self.known))
        self.learn(list(words.difference(self.known)))
        for text, parts in zip(texts, cut):
            if parts is None:
                yield np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(map(self.known.__getitem__, parts))


@lru_cache(maxsize=1)
def id_encoder(path: str) -> IdEncoder:
    """One encoder per Python worker and file."""
    return IdEncoder(path)
