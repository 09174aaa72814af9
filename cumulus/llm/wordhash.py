"""Vectorised 64-bit hashes of words and word shingles for batches of texts.

Words are the maximal runs of bytes other than ASCII white space in the UTF-8
text, by default with A-Z lower-cased.  The hashes depend on the text alone, so every
executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Bytes hashed at a time; a chunk ends at white space, so only a longer word exceeds it.
CHUNK = 1 << 21

_random = np.random.RandomState(20240229)
_BYTE = _random.randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(4) + np.uint64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_WHITE] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACES = (_random.randint(0, 1 << 62, 64, dtype=np.int64).astype(np.uint64) << np.uint64(1)) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that nearby inputs land far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _chunks(data: bytes) -> Iterator[bytes]:
    at = 0
    while len(data) - at > CHUNK:
        cut = data.rfind(b"\n", at, at + CHUNK) + 1 or data.rfind(b" ", at, at + CHUNK) + 1
        if cut <= at:  # a word longer than the chunk: go on to its end
            ends = [p for p in (data.find(c, at + CHUNK) for c in (b"\n", b" ")) if p >= 0]
            cut = min(ends) + 1 if ends else len(data)
        yield data[at:cut]
        at = cut
    if at < len(data):
        yield data[at:]


def _chunk_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of every word of one chunk."""
    raw = np.frombuffer(data, np.uint8)
    inside = ~_WHITE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(raw))
    powers = np.empty(int(lengths.max()), np.uint64)
    powers[0], powers[1:] = 1, _STEP
    powers = np.multiply.accumulate(powers)
    lead = starts[0]
    place = np.arange(lead, len(raw)) - np.repeat(starts, lengths)
    return starts, mix(np.add.reduceat(_BYTE[raw[lead:]] * powers[place], starts - lead))


def slices(texts: Iterable[str | None], limit: int = 4 << 20) -> Iterator[list[bytes]]:
    """The texts in UTF-8, null as empty, in lists of about ``limit`` bytes, so that arrays over one stay small."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode())
        size += len(part[-1])
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def word_hashes(texts: list[bytes], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and the number of words of each text."""
    if not texts:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    data = b"\n".join(texts) + b"\n"
    if lower:
        data = data.lower()
    ends = np.cumsum([len(t) + 1 for t in texts])
    found, hashes, at = [], [], 0
    for chunk in _chunks(data):
        starts, values = _chunk_hashes(chunk)
        found.append(starts + at)
        hashes.append(values)
        at += len(chunk)
    starts = np.concatenate(found)
    return np.concatenate(hashes), np.diff(np.searchsorted(starts, ends), prepend=0)


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on, as far as whole windows go."""
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * _PLACES[k]
    return mix(rolled)


def shingle_sets(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    words, counts = word_hashes(texts)
    rolled = rolling(words, width)
    at = 0
    for n in counts.tolist():
        if n >= width:
            own = np.sort(rolled[at : at + n - width + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif n:
            yield mix((words[at : at + n] * _PLACES[:n]).sum(dtype=np.uint64, keepdims=True) + _PLACES[width + n])
        else:
            yield np.empty(0, np.uint64)
        at += n


def tally(parts: Iterable[np.ndarray], most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashes and how often each occurs, given out whenever more than ``most`` are held and at the end."""
    held, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for part in parts:
        new, n = np.unique(part, return_counts=True)
        held, place = np.unique(np.concatenate([held, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), minlength=len(held)).astype(np.int64)
        if len(held) > most:
            yield held, counts
            held, counts = held[:0], counts[:0]
    yield held, counts
