"""Hashes of runs of consecutive words, for whole batches of texts."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd

from tracerlake.llm.common import WORD

FIND_WORDS = re.compile(WORD)
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def split_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts together, and where each text ends."""
    cut = [FIND_WORDS.findall(t) for t in texts]
    ends = np.cumsum([len(ws) for ws in cut], dtype=np.int64)
    codes, distinct = pd.factorize(np.array([w for ws in cut for w in ws], dtype=object))
    if not len(codes):
        return np.zeros(0, np.uint64), ends
    return pd.util.hash_array(np.asarray(distinct, dtype=object), categorize=False)[codes], ends


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _A + right) * _B
    return mixed ^ (mixed >> np.uint64(31))


def sliding(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every ``width`` neighbours, by doubling."""
    done, offset, size = None, 0, 1
    while True:
        if width & size:
            done = values if done is None else join(done[:max(0, len(values) - offset)], values[offset:][:len(done)])
            offset += size
        size *= 2
        if size > width:
            return done
        half = size // 2
        values = join(values[:max(0, len(values) - half)], values[half:])


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for the run of ``width`` words from each word on."""
    return sliding(words, width, _mix)
