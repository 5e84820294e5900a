"""Vectorised word handling for Arrow batches of text.

Words are runs of characters other than the ASCII white-space characters, with
the letters A-Z in lower case.  A null text has no words.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
BYTES_AT_ONCE = 1 << 18


def in_parts(batches: Iterator[pa.RecordBatch], text_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``text_bytes`` of ``text``, or one row.

    Word arrays take many times the room of their text, so this bounds a task's memory.
    """
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(total[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + text_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of a batch in one array, and where each text's words start (n + 1 offsets)."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    # Leading or trailing white space leaves empty strings behind.
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return before[offsets - offsets[0]], words.filter(filled)


def single_spaced(texts: pa.Array) -> np.ndarray:
    """Texts in which no space leads, trails or follows white space, so that each begins a piece of its own."""
    other = pc.match_substring_regex(texts, r"^ | \z|[\s\x0B\x{85}\p{Z}] ")
    return pc.invert(other).to_numpy(zero_copy_only=False)


def encode_pieces(encode: Callable[[list[str]], list[list[int]]], pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in one array, and how many each piece has.

    A tokenizer's results take many times the room of the ids, so only some text is encoded at once.
    """
    ids, lengths = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
    # Each piece takes some room of its own.
    part = np.cumsum(pc.binary_length(pieces).to_numpy(zero_copy_only=False) + 64, dtype=np.int64) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(pieces)]
    for start, stop in itertools.pairwise(cuts):
        encoded = encode(pieces.slice(start, stop - start).to_pylist())
        lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        ids.append(np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, int(lengths[-1].sum())))
    return np.concatenate(ids), np.concatenate(lengths)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit code for each word, the same in every process; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    if len(coded.dictionary) == 0:
        return np.zeros(len(words), dtype=np.uint64)
    codes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return codes[coded.indices.to_numpy()]


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit code for each ordered pair of codes."""
    mixed = left * _ODD + right
    return (mixed ^ (mixed >> _SHIFT)) * _ODD


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i] .. starts[i] + lengths[i] - 1 of all i, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def shingles(offsets: np.ndarray, codes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``k`` words, repeats included, and their n + 1 offsets.

    A text with fewer than ``k`` words, but at least one, has its whole word
    sequence as its only shingle.  The length seeds the code, so a short text
    never meets a shingle of another length.
    """
    starts, lengths = offsets[:-1], np.diff(offsets)
    counts = np.where(lengths >= k, lengths - k + 1, np.minimum(lengths, 1))
    out = np.zeros(int(counts.sum()), dtype=np.uint64)
    out_offsets = np.concatenate([[0], np.cumsum(counts)])
    sizes = np.minimum(lengths, k)
    for size in range(1, k + 1):
        rows = np.flatnonzero(sizes == size)
        if len(rows) == 0:
            continue
        at = ranges(starts[rows], counts[rows])
        code = np.full(len(at), size, dtype=np.uint64)
        for step in range(size):
            code = combine(code, codes[at + step])
        out[ranges(out_offsets[rows], counts[rows])] = code
    return out_offsets, out
