"""The words of whole Arrow text columns as one string array, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def word_array(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of texts, and for each text the index of its first word (one more at the end).

    ``data`` and ``offsets`` are the texts' bytes and bounds; a word is a maximal run of bytes that
    ``inside`` marks, within one text.
    """
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    starts[edges] = inside[edges]
    firsts = np.concatenate([[0], np.cumsum(starts)])[offsets]
    letters = np.cumsum(inside) - 1
    bounds = np.append(letters[starts], np.count_nonzero(inside)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]), firsts
