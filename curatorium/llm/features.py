"""Fast features of whole texts: word hashes and measures of style, from bytes and without word objects."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

_CHUNK = 1 << 20  # bytes taken at once, or one text if that is longer
_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)

# Byte classes: space, lower case, upper case, digits, non-ASCII, then signs by use.
STYLE_CLASSES = ("space", "lower", "upper", "digit", "beyond_ascii", "sentence", "emphasis", "bar", "symbol", "other")
_SIGNS = {"sentence": b".,;:'\"()-", "emphasis": b"!?", "bar": b"|", "symbol": b"#*%&$<>@=+~^_"}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    kind = np.full(256, STYLE_CLASSES.index("other"), dtype=np.int64)
    kind[0x80:] = STYLE_CLASSES.index("beyond_ascii")
    kind[[32, *range(9, 14)]] = STYLE_CLASSES.index("space")
    for name, (a, b) in {"lower": "az", "upper": "AZ", "digit": "09"}.items():
        kind[ord(a):ord(b) + 1] = STYLE_CLASSES.index(name)
    for name, signs in _SIGNS.items():
        kind[list(signs)] = STYLE_CLASSES.index(name)
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A"):ord("Z") + 1] += 32
    return kind, lower


_KIND, _LOWER = _tables()
_WORD = (_KIND >= 1) & (_KIND <= 4)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, f, np.uint64)])) for f in (_FACTOR, _INVERSE))


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts as UTF-8 in chunks of bounded size: the bytes and each text's start, with the end appended.

    A line feed follows every text, so that words never run on.
    """
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode() + b"\n")
        size += len(held[-1])
        if size >= _CHUNK:
            yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])
            held, size = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), np.cumsum([0, *map(len, held)])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs of letters and digits, A-Z lower-cased) and the number of the text each is in."""
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    inside = np.concatenate([[False], _WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[data] + np.uint64(1)) * power[:len(data)], dtype=np.uint64)])
        hashes = (sums[last] - sums[first]) * inverse[first]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32)), np.searchsorted(starts, first, side="right") - 1


def word_and_stem_hashes(data: np.ndarray, starts: np.ndarray, stems: Sequence[int] = (4, 5, 6)) -> tuple[np.ndarray, np.ndarray]:
    """`word_hashes`, and the hashes of the first bytes of longer words, which inflected forms share."""
    hashes, text = word_hashes(data, starts)
    inside = _WORD[data]
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    all_hashes, all_texts = [hashes], [text]
    packed = np.concatenate([_LOWER[data], np.zeros(8, np.uint64)])
    for size in stems:
        long = np.flatnonzero(np.concatenate([inside, np.zeros(8, bool)])[first + size])
        long = long[_whole(inside, first[long], size)]
        value = np.full(len(long), size, np.uint64)
        for k in range(size):
            value = (value << np.uint64(8)) | packed[first[long] + k]
        with np.errstate(over="ignore"):
            value *= np.uint64(_FACTOR)
        all_hashes.append(value ^ (value >> np.uint64(32)))
        all_texts.append(text[long])
    return np.concatenate(all_hashes), np.concatenate(all_texts)


def _whole(inside: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Whether all of the `size` bytes from each of `first` on belong to the word."""
    there = np.ones(len(first), dtype=bool)
    for k in range(1, size):
        there &= inside[first + k]
    return there


def hash_word(word: str) -> int:
    """The hash that `word_hashes` gives a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]))[0][0])


def style(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of style measures per text: shares of byte classes, word length, length, and repetition."""
    number = len(starts) - 1
    of = np.repeat(np.arange(number), np.diff(starts))
    kinds = np.bincount(of * len(STYLE_CLASSES) + _KIND[data], minlength=number * len(STYLE_CLASSES)).reshape(number, -1).astype(float)
    filled = np.maximum(kinds[:, 1:].sum(axis=1), 1)
    hashes, text = word_hashes(data, starts)
    words = np.bincount(text, minlength=number)
    with np.errstate(over="ignore"):
        grams = hashes[:-2] * np.uint64(3) + hashes[1:-1] * np.uint64(5) + hashes[2:] * np.uint64(7) + text[2:].astype(np.uint64) * np.uint64(_FACTOR)
    whole = text[:-2] == text[2:]
    order = np.argsort(grams[whole])
    sorted_grams, gram_text = grams[whole][order], text[2:][whole][order]
    again = np.bincount(gram_text[1:][sorted_grams[1:] == sorted_grams[:-1]], minlength=number) if len(order) else np.zeros(number)
    return np.column_stack([np.sqrt(kinds[:, 1:] / filled[:, None]), np.log1p(filled) / 10, np.log1p(filled / np.maximum(words, 1)),
                            np.sqrt(again / np.maximum(words, 1))])
