"""Word and n-gram hashes of many texts at once, in flat numpy arrays."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from fleetlens.llm.tables import running

BASE = 0x9E3779B97F4A7C15
STEP = 1 << 20


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE modulo 2**64, and their inverses."""
    grow = lambda base: np.multiply.accumulate(np.full(length, base, np.uint64))
    return grow(BASE), grow(pow(BASE, -1, 1 << 64))


def mixed(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashes whose bits all depend on all bits of the input."""
    h = hashes + np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array, and where each text starts, with the end."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (run of bytes other than ASCII white space), and the number of words per text."""
    raw, ends = raw_bytes(texts)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[True], space[:-1]]) if len(raw) else space
    starts = np.flatnonzero(~space & (before | edge[:-1]))
    stops = np.flatnonzero(~space & (np.append(space[1:], True) | edge[1:])) + 1 if len(raw) else starts
    powers, inverses = _powers(-(-max(1, len(raw)) // STEP) * STEP)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers[: len(raw)] * (raw + np.uint64(1)))])
    hashes = mixed((sums[stops] - sums[starts]) * inverses[starts] if len(starts) else np.zeros(0, np.uint64))
    return hashes, np.diff(np.searchsorted(starts, ends))


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words, and their number per text; a shorter text is one run."""
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    heads = np.repeat(running(counts)[:-1], counts)
    begins = at[(at + width <= ends) | (at == heads)]
    total = np.zeros(len(begins), np.uint64)
    for k in range(width):
        inside = begins + k < ends[begins]
        total[inside] += mixed(words[begins[inside] + k], seed=k + 1)
    return mixed(total), np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))


def text_keys(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each text's whole sequence of words."""
    place = (np.arange(len(words)) - np.repeat(running(counts)[:-1], counts)).astype(np.uint64)
    keys = []
    for seed in (11, 12):
        sums = running(mixed(words ^ mixed(place, seed), seed).view(np.int64))[running(counts)]
        keys.append(mixed(np.diff(sums).view(np.uint64) + counts.astype(np.uint64)).view(np.int64))
    return keys[0], keys[1]
