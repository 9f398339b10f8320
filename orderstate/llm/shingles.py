"""Sets of word shingles as sorted 64-bit hashes, computed batch by batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (a common finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hashes of distinct words, eight bytes of all words at a time."""
    size = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    starts = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words)]
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    h = mix(size.astype(np.uint64) + _ODD)
    open_ = np.arange(len(words))
    for at in range(0, int(size.max(initial=0)), 8):
        open_ = open_[size[open_] > at]
        part = padded[(starts[open_] + at)[:, None] + np.arange(8)].copy()
        part[np.arange(8) >= (size[open_] - at)[:, None]] = 0
        h[open_] = mix(h[open_] ^ part.view("<u8").ravel()) + _ODD
    return h


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer
    words than ``words`` has all of them as one shingle; one without words, or
    null, has none.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat = split.flatten()
    coded = flat.dictionary_encode()
    lengths = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) if len(flat) else np.zeros(0, int)
    index = coded.indices.to_numpy()
    h = _hash_words(pc.ascii_lower(coded.dictionary))[index] if len(flat) else np.zeros(0, np.uint64)
    real = lengths[index] > 0 if len(flat) else np.zeros(0, bool)
    offsets = split.offsets.to_numpy()
    offsets = np.concatenate(([0], np.cumsum(real)))[offsets - offsets[0]]
    h = h[real]
    total = np.zeros(max(len(h) - words + 1, 0), np.uint64)
    for k in range(words):
        total = mix(total ^ h[k : k + len(total)]) + _ODD
    found = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= words:
            found.append(np.unique(total[a : b - words + 1]))
        elif b > a:
            one = np.uint64(b - a)
            for x in h[a:b]:
                one = mix(np.array([one ^ x]))[0]
            found.append(np.array([one]))
        else:
            found.append(np.zeros(0, np.uint64))
    return found
