"""The blended-spectrum presence kernel between texts, computed as sparse matrix products.

The kernel counts the distinct character n-grams of lengths 1 to ``MAX_NGRAM_LENGTH`` shared by two
texts, normalized by the geometric mean of their individual counts. This equals the cosine
similarity of their binary n-gram presence vectors.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, code_points

MAX_NGRAM_LENGTH = 4

NGRAM_HASH_BITS = 22
"""Number of bits per n-gram hash, which bounds the vector size regardless of text length."""

MAX_TEXTS_PER_BATCH = 2 ** (32 - NGRAM_HASH_BITS) - 1

_BATCH_CHARS = 2**18
_DENSE_COLUMNS = 2**12
_SPACE = ord(" ")


@dataclass(frozen=True)
class PresenceMatrix:
    """A sparse n-gram presence matrix with one L2-normalized row per text.

    ``grams`` holds the n-gram hashes in row-major order, and ``counts`` the number in each row.
    """

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> PresenceMatrix:
        """Build the matrix for up to ``MAX_TEXTS_PER_BATCH`` texts, without truncating them.

        A text with no letters produces an empty row.
        """
        characters, rows = _normalize_texts(texts)
        entries = np.empty(0, np.uint32)
        for start in range(0, len(rows), _BATCH_CHARS):
            chunk = slice(start, start + _BATCH_CHARS + MAX_NGRAM_LENGTH - 1)
            entries = np.sort(
                np.concatenate(
                    [entries, *_encode_ngrams(characters[chunk], rows[chunk])]
                )
            )
            entries = entries[np.append(True, entries[1:] != entries[:-1])]
        row_starts = np.arange(len(texts) + 1, dtype=np.uint32) << NGRAM_HASH_BITS
        return cls(
            entries & (2**NGRAM_HASH_BITS - 1),
            np.diff(np.searchsorted(entries, row_starts)),
        )

    @property
    def scales(self) -> np.ndarray:
        """The L2 normalization factor of each row, which is the value of its non-zero entries."""
        return 1 / np.sqrt(np.maximum(self.counts, 1))

    def times(self, ngram_index: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Multiply by ``weights.T``, using ``ngram_index`` to map n-grams to weight columns."""
        product = np.zeros((len(self.counts), len(weights)))
        nonempty_rows = np.flatnonzero(self.counts)
        columns = ngram_index.take(self.grams).astype(np.intp)
        row_starts = lengths_to_offsets(self.counts)[nonempty_rows]
        for index, weight_row in enumerate(weights):
            product[nonempty_rows, index] = np.add.reduceat(
                weight_row.take(columns), row_starts
            )
        return product * self.scales[:, None]


class Landmarks:
    """Landmark texts for the Nystroem kernel approximation."""

    def __init__(self, texts: list[str]):
        starts = range(0, len(texts), MAX_TEXTS_PER_BATCH)
        matrices = [
            PresenceMatrix.of(texts[start : start + MAX_TEXTS_PER_BATCH])
            for start in starts
        ]
        self.presence = PresenceMatrix(
            np.concatenate([matrix.grams for matrix in matrices]),
            np.concatenate([matrix.counts for matrix in matrices]),
        )
        self.grams = np.unique(self.presence.grams)

    def kernel(self, texts: PresenceMatrix) -> np.ndarray:
        """Compute the text-by-landmark kernel matrix by multiplying dense tiles of n-gram columns."""
        ngram_index = build_ngram_index(self.grams)
        shared_counts = np.zeros((len(texts.counts), len(self.presence.counts)))
        coordinates = [
            (_row_numbers(matrix), ngram_index[matrix.grams])
            for matrix in (texts, self.presence)
        ]
        for start in range(0, len(self.grams), _DENSE_COLUMNS):
            tiles = [
                np.zeros((num_rows, _DENSE_COLUMNS), np.float32)
                for num_rows in shared_counts.shape
            ]
            for tile, (rows, columns) in zip(tiles, coordinates):
                in_tile = (columns >= start) & (columns < start + _DENSE_COLUMNS)
                tile[rows[in_tile], columns[in_tile] - start] = 1
            shared_counts += tiles[0] @ tiles[1].T
        return shared_counts * np.outer(texts.scales, self.presence.scales)

    def folded(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights.

        Passing these weights to :meth:`PresenceMatrix.times` gives ``kernel @ coefficients``.
        """
        rows = _row_numbers(self.presence)
        columns = build_ngram_index(self.grams)[self.presence.grams]
        scaled_coefs = coefficients.T * self.presence.scales
        return np.array(
            [
                np.bincount(columns, coefs[rows], len(self.grams) + 1)
                for coefs in scaled_coefs
            ]
        )


def build_ngram_index(ngrams: np.ndarray) -> np.ndarray:
    """Build a lookup table from n-gram hash to index in ``ngrams``, or ``len(ngrams)`` if absent."""
    ngram_index = np.full(2**NGRAM_HASH_BITS, len(ngrams), np.int32)
    ngram_index[ngrams] = np.arange(len(ngrams))
    return ngram_index


def _row_numbers(matrix: PresenceMatrix) -> np.ndarray:
    return np.repeat(np.arange(len(matrix.counts)), matrix.counts)


def _normalize_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points and the index of the text that each belongs to.

    Texts are lower-cased and padded with spaces. Each run of characters other than Unicode letters
    and marks is collapsed into a single space.
    """
    padded = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else "" for text in texts
    ]
    characters = code_points("".join(padded))
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
    )

    char_counts = np.bincount(characters)
    letters = [
        code
        for code in np.flatnonzero(char_counts)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    translation_table = np.full(len(char_counts), _SPACE, np.uint32)
    translation_table[letters] = letters
    characters = translation_table.take(characters)

    keep_mask = characters != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (rows[1:] != rows[:-1])
    keep_mask[:1] = True
    return characters[keep_mask], rows[keep_mask]


def _encode_ngrams(characters: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Encode n-grams as text index (high bits) and hash (low bits), with one array per length."""
    entries = []
    hashes = np.zeros(len(rows), np.uint32)
    row_prefixes = rows << NGRAM_HASH_BITS
    for offset in range(min(MAX_NGRAM_LENGTH, len(rows))):
        count = len(rows) - offset
        hashes = (hashes[:count] ^ characters[offset:]) * np.uint32(0x9E3779B1)
        entries.append(
            (row_prefixes[:count] | hashes >> (32 - NGRAM_HASH_BITS))[
                rows[:count] == rows[offset:]
            ]
        )
    return entries
