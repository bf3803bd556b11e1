"""XXH64 of many short byte strings at once."""

from __future__ import annotations

import numpy as np

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(lane: np.ndarray, value: np.ndarray) -> np.ndarray:
    return _turn(lane + value * P2, 31) * P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """The XXH64 digest, as an unsigned integer, of each ``data[start:end]``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    longs = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from each position on
    lengths = (ends - starts).astype(np.int64)
    at, s = starts.astype(np.int64).copy(), np.uint64(seed)
    with np.errstate(over="ignore"):
        out = np.full(len(starts), s + P5, np.uint64)
        large = np.flatnonzero(lengths >= 32)
        if len(large):
            lanes = [np.full(len(large), first, np.uint64) for first in (s + P1 + P2, s + P2, s, s - P1)]
            stripes, active = lengths[large] // 32, np.arange(len(large))
            for k in range(int(stripes.max())):
                active = active[stripes[active] > k]
                for j in range(4):
                    lanes[j][active] = _round(lanes[j][active], longs[at[large[active]] + 32 * k + 8 * j])
            mixed = _turn(lanes[0], 1) + _turn(lanes[1], 7) + _turn(lanes[2], 12) + _turn(lanes[3], 18)
            for lane in lanes:
                mixed = (mixed ^ _round(np.zeros_like(lane), lane)) * P1 + P4
            out[large] = mixed
            at[large] += 32 * stripes
        out += lengths.astype(np.uint64)
        for _ in range(3):
            k = np.flatnonzero(ends - at >= 8)
            out[k] = _turn(out[k] ^ _round(np.zeros(len(k), np.uint64), longs[at[k]]), 27) * P1 + P4
            at[k] += 8
        k = np.flatnonzero(ends - at >= 4)
        out[k] = _turn(out[k] ^ (longs[at[k]] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
        at[k] += 4
        for _ in range(3):
            k = np.flatnonzero(ends - at >= 1)
            out[k] = _turn(out[k] ^ padded[at[k]].astype(np.uint64) * P5, 11) * P1
            at[k] += 1
        out = (out ^ (out >> np.uint64(33))) * P2
        out = (out ^ (out >> np.uint64(29))) * P3
        return out ^ (out >> np.uint64(32))
