"""Word tokenization, both as Spark expressions and vectorized over batches of text within a task.

Only A-Z are lowercased and only ASCII characters act as separators, so results do not depend on
the locale or Unicode version.
"""

from __future__ import annotations

from dataclasses import dataclass
from io import BytesIO
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    translate,
    when,
)

from tallyhouse.llm.arrays import lengths_to_offsets, byte_lengths, slice_by_weight

_SPACE = ord(" ")
_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in one contiguous buffer.

    Attributes:
        data: All words in order, each followed by one space.
        bounds: The start offset of each word in ``data``, followed by the length of ``data``.
        counts: The number of words in each text.
    """

    data: bytes
    bounds: np.ndarray
    counts: np.ndarray

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary as bytes and each word's index."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)
        encoded = words.dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()


@dataclass(frozen=True)
class WordSplitter:
    """Splits text into words on separators, given as inclusive ranges of ASCII codes."""

    separators: tuple[tuple[int, int], ...]

    @property
    def pattern(self) -> str:
        """The regular expression that matches one word.

        Separators are listed individually because Java matches single characters with one table
        lookup but tests ranges sequentially, which is several times slower.
        """
        codes = (code for low, high in self.separators for code in range(low, high + 1))
        escaped = "".join(rf"\x{code:02X}" for code in codes)
        return f"[^{escaped}]+"

    def count(self, text: Column) -> Column:
        """Count the words in a text, returning 0 for null."""
        return coalesce(regexp_count(text, lit(self.pattern)), lit(0)).cast("long")

    def extract(self, text: Column) -> Column:
        """Return an array of the lowercased words in a text, or an empty array for null."""
        is_ascii = octet_length(text) == length(text)
        translated = translate(text, ascii_uppercase, ascii_lowercase)
        lowercased = coalesce(when(is_ascii, lower(text)), translated, lit(""))
        return regexp_extract_all(lowercased, lit(self.pattern), 0)

    def split(self, texts: pa.Array, batch_bytes: int = _BATCH_BYTES) -> Words:
        """Split texts into the same words as :meth:`extract`, without a Python object per word."""
        translation_table = bytearray(bytes(range(256)).lower())
        for low, high in self.separators:
            translation_table[low : high + 1] = b" " * (high + 1 - low)
        sizes = byte_lengths(texts) + 1

        data = BytesIO()
        offsets = [[0]]
        counts = np.zeros(len(texts), np.int64)
        for row_slice in slice_by_weight(sizes, batch_bytes):
            raw = texts[row_slice].cast(pa.large_binary()).fill_null(b"").to_pylist()
            codes = np.frombuffer(
                b" ".join([*raw, b""]).translate(translation_table), np.uint8
            )
            keep_mask = codes != _SPACE
            word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
            keep_mask[word_ends] = True
            codes = codes[keep_mask]
            offsets.append(np.flatnonzero(codes == _SPACE) + (data.tell() + 1))
            counts[row_slice] = np.diff(
                np.searchsorted(word_ends, lengths_to_offsets(sizes[row_slice]))
            )
            data.write(codes)
        return Words(data.getvalue(), np.concatenate(offsets), counts)


WHITESPACE_SPLITTER = WordSplitter(((0x09, 0x0D), (0x20, 0x20)))
"""Splits on ASCII whitespace."""

ALPHANUMERIC_SPLITTER = WordSplitter(
    ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
)
"""Splits into runs of ASCII letters, digits and non-ASCII characters."""
