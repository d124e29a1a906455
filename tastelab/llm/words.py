"""Words and word shingles of a batch of texts, as 64-bit hashes, for use inside tasks."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICE_BYTES = 1 << 20
# Words are hashed eight bytes at a time, all at once; the rare longer ones are hashed one by one.
_SHORT_WORD_BYTES = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Odd multipliers with well-spread bits: the golden ratio, and those of the SplitMix64 finalizer.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _make_translation_table(separators: bytes) -> bytes:
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


# Two ways to find words. Both lower-case A-Z and leave all other letters as they are.
WHITESPACE_SPLIT_TABLE = _make_translation_table(b" \t\n\v\f\r")
SYMBOL_SPLIT_TABLE = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of ``column``. A longer text stays whole."""
    for batch in batches:
        ends = pc.binary_length(batch[column]).fill_null(0).to_numpy().cumsum()
        starts = np.flatnonzero(np.diff(ends // _SLICE_BYTES, prepend=-1))
        for start, size in zip(starts, np.diff(starts, append=len(batch)), strict=True):
            yield batch.slice(start, size)


class TokenizedTexts:
    """The words of a binary column of UTF-8 texts, numbered through. A null text has none.

    Text ``i`` has the words from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        texts = [text or b"" for text in texts.to_pylist()]
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(alphabet)
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        self.first = self._starts.searchsorted(
            np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self._hashes = self._hash_words()

    def __len__(self) -> int:
        return len(self._starts)

    def spelled(self, start: int, stop: int) -> bytes:
        """The words from ``start`` up to ``stop``, with one space between them."""
        return b" ".join(self._data[self._starts[start] : self._ends[stop - 1]].split())

    def shingles(
        self, width: int, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """A hash for each run of ``width`` consecutive words from ``start`` up to ``stop``, in order."""
        words = self._hashes[start:stop]
        count = max(len(words) - width + 1, 0)
        hashes = words[:count].copy()
        for offset in range(1, width):
            hashes *= _GOLDEN
            hashes += words[offset : offset + count]
        return hashes

    def _hash_words(self) -> np.ndarray:
        eight_bytes_at = np.ndarray(
            len(self._data) - 7, "<u8", self._data, strides=(1,)
        )
        lengths = self._ends - self._starts
        hashes = lengths.astype(np.uint64) * _GOLDEN
        unfinished = np.arange(len(lengths))
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            left = lengths[unfinished] - offset
            piece = (
                eight_bytes_at[self._starts[unfinished] + offset]
                & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[unfinished] = _mix_hash(hashes[unfinished] ^ piece)
            unfinished = unfinished[left > 8]
        for word in unfinished:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self._data[self._starts[word] : self._ends[word]]
            )
        return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)
