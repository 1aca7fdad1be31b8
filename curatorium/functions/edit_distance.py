"""Edit distances of many texts to many others at once, with numpy."""

from __future__ import annotations

import numpy as np

WORD = 64  # characters of a text that fit the bits of one number
CELLS = 2 ** 17  # pairs compared at once, so that their numbers stay in the processor's cache


def _characters(texts: list[str], width: int) -> np.ndarray:
    """One row of code points per text, filled up with zeros."""
    return np.array(texts, dtype=f"U{max(width, 1)}").view("u4").reshape(len(texts), -1)[:, :width]


def edit_distances(texts: list[str], others: list[str]) -> np.ndarray:
    """Levenshtein distance of each of `others` (rows, all of one length) to each of `texts` (columns).

    Myers' bit-parallel method: two numbers hold, as bits, where a column of the distance table rises and falls from
    one character of a text to the next, and each character of the other text takes a few operations.  Python's own
    integers stand in where a text has more than `WORD` characters.
    """
    lengths = np.array([len(t) for t in texts])
    kind = np.uint64 if lengths.max() <= WORD else object
    one = kind(1) if kind is np.uint64 else 1
    whole = np.array([(1 << int(n)) - 1 for n in lengths], dtype=kind)
    letters = _characters(texts, int(lengths.max()))
    places = np.array([1 << k for k in range(letters.shape[1])], dtype=kind)
    alphabet, codes = np.unique(_characters(others, len(others[0])), return_inverse=True)
    holds = np.array([((letters == c) * places).sum(axis=1, dtype=kind) for c in alphabet], dtype=kind).reshape(-1, len(texts))
    rises = np.tile(whole, (len(others), 1))
    falls = np.zeros_like(rises)
    for code in codes.reshape(len(others), -1).T:
        equal = holds[code]
        across = (((equal & rises) + rises) ^ rises) | equal
        up = (falls | ~(across | rises)) << one | one
        down = (rises & across) << one
        same = equal | falls
        rises = (down | ~(same | up)) & whole
        falls = up & same & whole
    return len(others[0]) + np.bitwise_count(rises).astype(int) - np.bitwise_count(falls).astype(int)


def nearest(texts: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text the least distance to `others`, all of one length, and the place of the first that has it."""
    distance, place = np.full(len(texts), np.iinfo(int).max), np.zeros(len(texts), dtype=int)
    lengths = np.array([len(t) for t in texts])
    for chosen in (np.flatnonzero(lengths <= WORD), np.flatnonzero(lengths > WORD)):
        if not len(chosen):
            continue
        some = [texts[k] for k in chosen]
        step = max(CELLS // len(some), 1)
        for start in range(0, len(others), step):
            table = edit_distances(some, others[start:start + step])
            first = table.argmin(axis=0)
            least = table[first, np.arange(len(some))]
            better = least < distance[chosen]
            distance[chosen[better]], place[chosen[better]] = least[better], start + first[better]
    return distance, place
