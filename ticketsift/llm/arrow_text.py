"""Vectorised text helpers for code that runs on Arrow batches inside tasks.

A *word* is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The same definition for Spark SQL's regular expressions.
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def slice_texts(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``max_bytes`` (one text at least).

    Work arrays are several times as large as the text, so this bounds a task's memory
    whatever the length of the texts. What was freed goes back to the system after each run, because a
    worker outlives its task and would hold it through later stages.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text as codes into a dictionary of distinct words.

    Returns ``(codes, offsets, dictionary)``: text ``i`` has the words
    ``dictionary[codes[offsets[i]:offsets[i + 1]]]``.
    """
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty < 0:
        return codes, bounds.astype(np.int64), encoded.dictionary
    real = codes != empty
    offsets = np.concatenate([[0], np.cumsum(real)])[bounds]
    return codes[real], offsets.astype(np.int64), encoded.dictionary


def ragged_take(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[p]:offsets[p + 1]]`` of all ``picks``.

    Returns the values and the offsets of the runs in them.
    """
    lengths = (offsets[1:] - offsets[:-1])[picks]
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    source = np.repeat(offsets[:-1][picks] - ends[:-1], lengths) + np.arange(ends[-1])
    return values[source], ends


def hash_strings(words: pa.Array, seed: int = 42) -> np.ndarray:
    """XXH64 of each string's UTF-8 bytes."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w, seed) for w in words.to_pylist()), np.uint64, len(words))
