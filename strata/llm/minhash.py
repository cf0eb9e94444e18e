"""MinHash signatures of word shingles, computed for whole batches of texts in numpy.

A text is the set of its runs of ``SHINGLE_WORDS`` consecutive words, words being what ASCII white
space separates. A text with fewer words is one shingle of all of them; a text without words has
no shingle. A permutation is a multiply-add hash over 64 bits, and a signature keeps the smallest
value per permutation, so two signatures agree in a share of places close to the Jaccard
similarity of the two sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
#: Texts without shingles carry this value everywhere and so agree only with each other.
EMPTY = np.uint64(2**64 - 1)

_CHUNK_BYTES = 1 << 20
_CHUNK_SHINGLES = 1 << 16
_draw = np.random.default_rng(20)
_BYTE_VALUES = _draw.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE_FACTORS = _draw.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Shingler:
    """Hashes every shingle of a batch of texts without touching single words in Python."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self._powers):
            for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Per text, one 64-bit hash for each shingle position (repeats included)."""
        out: list[np.ndarray] = []
        for chunk in _chunks(texts):
            out.extend(self._hash(chunk))
        return out

    def _hash(self, chunk: list[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b"\n".join([b"", *chunk, b""]), dtype=np.uint8)
        self._grow(len(data))
        edges = np.flatnonzero(np.diff(_IS_SPACE[data])) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(_BYTE_VALUES[data] * self._powers[:len(data)], dtype=np.uint64)
        words = (sums[ends - 1] - sums[starts - 1]) * self._inverses[starts]
        words ^= words >> np.uint64(31)
        bounds = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in chunk]))
        whole = _mix(words, SHINGLE_WORDS) if len(words) >= SHINGLE_WORDS else None
        out = []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                out.append(whole[first:last - SHINGLE_WORDS + 1])
            else:
                out.append(_mix(words[first:last], last - first) if last > first else np.empty(0, dtype=np.uint64))
        return out


def _mix(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` word hashes."""
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        mixed += words[place:len(words) - width + 1 + place] * _PLACE_FACTORS[place]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def _chunks(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class MinHasher:
    """``permutations`` seeded universal hash functions applied to batches of shingle arrays."""

    def __init__(self, permutations: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.factors = draw.integers(0, 2**63, permutations, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = draw.integers(0, 2**64, permutations, dtype=np.uint64)

    def signatures(self, shingles: Sequence[np.ndarray]) -> np.ndarray:
        """One row of smallest hash values per text; memory beyond it stays at a fixed size."""
        out = np.full((len(shingles), len(self.factors)), EMPTY, dtype=np.uint64)
        run: list[tuple[int, np.ndarray]] = []
        held = 0
        for row, values in enumerate(shingles):
            for start in range(0, len(values), _CHUNK_SHINGLES):
                piece = values[start:start + _CHUNK_SHINGLES]
                run.append((row, piece))
                held += len(piece)
                if held >= _CHUNK_SHINGLES:
                    self._lower(out, run)
                    run, held = [], 0
        if run:
            self._lower(out, run)
        return out

    def _lower(self, out: np.ndarray, run: list[tuple[int, np.ndarray]]) -> None:
        rows = np.array([row for row, _ in run])
        starts = np.cumsum([0] + [len(piece) for _, piece in run[:-1]])
        flat = np.concatenate([piece for _, piece in run])
        hashed = np.empty_like(flat)
        least = np.empty((len(self.factors), len(rows)), dtype=np.uint64)
        for k, (factor, offset) in enumerate(zip(self.factors, self.offsets)):
            np.multiply(flat, factor, out=hashed)
            np.add(hashed, offset, out=hashed)
            np.minimum.reduceat(hashed, starts, out=least[k])
        np.minimum.at(out, rows, least.T)
