"""Token ids of whole texts with a ``tokenizers`` vocabulary that never merges across white space."""

from __future__ import annotations

import hashlib
import os
import sys
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces whose ids a Python worker remembers.
CACHE_PIECES = 1_000_000


def read_vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's text: ``path``, or ``name`` in the folder of ``TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


class WordTokenizer:
    """Encodes texts piece by piece and remembers the ids of each distinct piece.

    The vocabulary must split text at white space before it merges pieces, so
    the ids of a text are those of its words in turn. A word is also taken
    apart where letters end and dots or commas follow, as the vocabulary does.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._reset()

    def _reset(self) -> None:
        self._place: dict[str, int] = {"": 0}
        self._starts, self._lengths, self._ids = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of each piece are kept; new pieces are encoded first."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [p for p in distinct if p not in self._place]:
            self._learn(new)
        return np.fromiter(map(self._place.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def _learn(self, pieces: list[str]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self._place.update(zip(pieces, range(len(self._place), len(self._place) + len(pieces)), strict=True))
        lengths = np.array([len(ids) for ids in found], np.int64)
        self._starts = np.concatenate((self._starts, len(self._ids) + np.cumsum(lengths) - lengths))
        self._lengths = np.concatenate((self._lengths, lengths))
        self._ids = np.concatenate((self._ids, np.array([i for ids in found for i in ids], np.uint32)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and how many each text has; a null text has none."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        offsets = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        if len(self._place) > CACHE_PIECES:
            self._reset()
        place = np.zeros((len(coded.dictionary), 2), np.int64)
        if len(place):
            distinct = coded.dictionary
            letters = pc.utf8_rtrim(distinct, ".,")
            apart = pc.utf8_is_alpha(letters)
            place[:, 0] = self._places(pc.if_else(apart, pc.ascii_lower(letters), distinct))
            ends = pc.and_(apart, pc.not_equal(pc.binary_length(letters), pc.binary_length(distinct)))
            tails = pc.replace_substring_regex(distinct.filter(ends), pattern=r"^[^.,]*", replacement="")
            place[ends.to_numpy(zero_copy_only=False), 1] = self._places(tails)
        index = place[coded.indices.to_numpy()].ravel()
        per_piece = self._lengths[index]
        ends = np.cumsum(per_piece)
        places = np.repeat(self._starts[index] - (ends - per_piece), per_piece)
        before = np.concatenate(([0], ends))[2 * (offsets - offsets[0])]
        return self._ids[places + np.arange(len(places))], np.diff(before)


def shared_tokenizer(vocabulary: str) -> WordTokenizer:
    """One tokenizer per vocabulary and Python process, so that tasks reuse the words of earlier ones."""
    store = sys.modules.setdefault("_orderstate_tokenizers", ModuleType("_orderstate_tokenizers")).__dict__
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in store:
        store[key] = WordTokenizer(vocabulary)
    return store[key]
