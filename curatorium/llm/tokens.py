"""Token ids of whole texts, as the `tokenizers` library gives them, at a cost that follows distinct words.

Byte-level BPE splits a text before it merges, and no split piece holds a non-space character
followed by white space.  So a text may be cut before each space or line feed, every distinct cut
encoded once per worker, and the ids put together again.  A text in which white space stands next to
other white space could be split differently there and is encoded as a whole, and so is a text that
spells out one of the tokenizer's added tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

# A space or line feed followed by more white space, or by the end of the text.
_UNSAFE = re.compile(r"[ \n](?:[\s\x1c-\x1f\x85]|\Z)")
_TOGETHER = 64  # texts whose new words are encoded in one call
# Letters, then signs: byte-level BPE always splits between them.
_LETTERS_AND_SIGNS = re.compile(r"([^\W\d_]+)([^\w\s']*)")
_ENDS = frozenset(".,;:!?")
# Entries a worker remembers, about 200 bytes each; when full, it starts anew.
_REMEMBERED = 500_000


class WordCachingEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; remembers the ids of short words."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(added) or r"(?!)")
        self._words: dict[str, bytes] = {}  # ids of a space and the word
        self._signs: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text; null and empty texts have none."""
        for k in range(0, len(texts), _TOGETHER):
            yield from self._encode_some(texts[k:k + _TOGETHER])

    def encode(self, text: str | None) -> bytes:
        return next(self._encode_some([text]))

    def _encode_some(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        cuts: list[str] = []
        edges: list[int | None] = []  # where a text's cuts end; None if it is encoded as a whole
        firsts: list[str] = []
        for text in texts:
            if text and (_UNSAFE.search(text) or self._added.search(text)):
                edges.append(None)
                firsts.append(text)
            else:
                first, *rest = (text or "").replace("\n", " \n").split(" ")
                cuts += rest
                edges.append(len(cuts))
                firsts.append(first)
        ids = list(map(self._words.get, cuts))
        if None in ids:
            new = [k for k, x in enumerate(ids) if x is None]
            found = self._learn({cuts[k] for k in new})
            for k in new:
                ids[k] = found[cuts[k]]
            if len(self._words) + len(found) > _REMEMBERED:
                self._words.clear()
            self._words.update(found)
        at = 0
        for start, edge in zip(self._ids(firsts), edges):
            yield start if edge is None else start + b"".join(ids[at:edge])
            at = at if edge is None else edge

    def _learn(self, cuts: set[str]) -> dict[str, bytes]:
        """The ids of each cut: a word with the space before it, or one that begins with its line feed."""
        letters, parts, whole = set(), [], []
        for w in cuts:
            if w.isalpha():
                letters.add(w)
            elif w[-1:] in _ENDS and w[:-1].isalpha():
                parts.append((w, w[:-1], w[-1]))
            elif m := _LETTERS_AND_SIGNS.fullmatch(w):
                parts.append((w, *m.groups()))
            else:
                whole.append(w)
        known, signs = self._words, self._signs
        letters.update([x for _, x, _ in parts if x not in known])
        found = self._encode_letters(list(letters))
        if new := list({y for _, _, y in parts if y not in signs}):
            signs.update(zip(new, self._ids(new)))
        for w, x, y in parts:
            found[w] = (found[x] if x in found else known[x]) + signs[y]
        if whole:
            found.update(zip(whole, self._ids([w if w[0] == "\n" else " " + w for w in whole])))
        return found

    def _encode_letters(self, words: list[str]) -> dict[str, bytes]:
        """Encode words as one text and cut the ids where the tokenizer saw a new word."""
        if not words:
            return {}
        encoded = self._tokenizer.encode(" " + " ".join(words), add_special_tokens=False)
        ids, of = np.array(encoded.ids, dtype="<u4"), np.array(encoded.word_ids)
        if of[-1] + 1 != len(words):  # some character counts as a letter here but not there
            return dict(zip(words, self._ids([" " + w for w in words])))
        data, edges = ids.tobytes(), (4 * np.searchsorted(of, np.arange(len(words) + 1))).tolist()
        return {w: data[a:b] for w, a, b in zip(words, edges, edges[1:])}


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordCachingEncoder:
    """The worker process's encoder for a tokenizer file, which every executor must be able to read."""
    return WordCachingEncoder(tokenizer_file)


def default_tokenizer_file() -> str:
    """`byte_bpe_50k.json` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
