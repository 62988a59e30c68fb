"""Token counting with an Arrow UDF that batch-encodes texts and returns only their lengths.

Batches are sized by bytes rather than row count, and long texts are first chunked at positions
that no token can span. This bounds the number of token ids in memory for any mix of text lengths,
and gives exactly the same counts as encoding each text whole. No shuffle is required.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length

from tallyhouse.llm.arrays import byte_lengths, decode_texts, slice_by_weight

BATCH_BYTES = 2**19
CHUNK_CHARS = 2**12

# Pre-tokenization regex, applied before the BPE merges of a .tiktoken file.
TIKTOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_END = re.compile(r"(?<=[^\W_])[ \n]")
_SPACE_MARK = "▁"


class Encoder(Protocol):
    """A tokenizer loaded from the contents of a tokenizer file."""

    def lengths(self, texts: list[str]) -> list[int]:
        """Count the tokens in each text, without adding special tokens."""

    def next_cut(self, text: str, start: int) -> int:
        """Return the first index at or after ``start`` that no token can span, or ``len(text)``."""


class SentencePieceEncoder:
    """Encoder for ``.model`` files. Splits between characters never adjacent in the vocabulary."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(len(self.processor))))
        self.joined = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]

    def next_cut(self, text: str, start: int) -> int:
        boundaries = (
            i for i in range(start, len(text)) if self._separates(text[i - 1 : i + 2])
        )
        return next(boundaries, len(text))

    def _separates(self, context: str) -> bool:
        """Check whether it is safe to split after the first character.

        Normalization or an unknown token can also merge characters across the boundary.
        """
        escaped = context.replace(" ", _SPACE_MARK)
        return (
            escaped[0] != _SPACE_MARK
            and escaped[:2] not in self.joined
            and self.processor.normalize(context).endswith(escaped)
            and self.processor.unk_id() not in self.processor.encode(context)
        )


class JsonEncoder:
    """Encoder for ``.json`` files. Splits at word ends if it pre-tokenizes on whitespace."""

    def __init__(self, model: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = (
            token["content"] for token in json.loads(model).get("added_tokens", ())
        )
        self.splits_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b\nc")) >= 3
            and not any(map(_WORD_END.search, added_tokens))
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(ids)
            for ids in self.tokenizer.encode_batch(texts, add_special_tokens=False)
        ]

    def next_cut(self, text: str, start: int) -> int:
        return _next_word_end(text, start) if self.splits_words else len(text)


class TiktokenEncoder:
    """Encoder for ``.tiktoken`` files. ``TIKTOKEN_PATTERN`` makes any word end safe to split at."""

    def __init__(self, model: bytes):
        from tiktoken import Encoding

        lines = map(bytes.split, model.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = Encoding(
            "ranks", pat_str=TIKTOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(ids)
            for ids in self.encoding.encode_ordinary_batch(texts, num_threads=1)
        ]

    def next_cut(self, text: str, start: int) -> int:
        return _next_word_end(text, start)


ENCODERS = {
    ".model": SentencePieceEncoder,
    ".json": JsonEncoder,
    ".tiktoken": TiktokenEncoder,
}


def count_tokens(documents: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row.

    Null or empty text has zero bytes and zero tokens. Rows are counted independently, including
    those with null or duplicate ids. Other columns are ignored.
    """
    text = col("text").cast("string")
    return documents.select(
        "doc_id",
        coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes"),
        token_count(text, tokenizer_file).alias("n_tokens"),
    )


def token_count(
    text: Column,
    tokenizer_file: str | Path,
    batch_bytes: int = BATCH_BYTES,
    piece_chars: int = CHUNK_CHARS,
) -> Column:
    """Return the number of tokens in the full text, excluding BOS, EOS and padding tokens.

    Args:
        tokenizer_file: A ``.model``, ``.json`` or ``.tiktoken`` file. It is read on the machine
            that submits the job and shipped to the executors with the UDF.
        batch_bytes: Target size of each encoding batch, in bytes.
        piece_chars: Target chunk size. Longer texts are split at the first safe boundary after
            this many characters.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS:
        raise ValueError(
            f"A tokenizer file ends in one of {', '.join(ENCODERS)}, unlike {path}."
        )
    if piece_chars < 1:
        raise ValueError("A piece holds at least one character.")
    encoder_cls = ENCODERS[path.suffix]
    model = path.read_bytes()

    @arrow_udf("long")
    def token_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_cls(model)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for row_slice in slice_by_weight(byte_lengths(texts), batch_bytes):
                batch = decode_texts(texts[row_slice])
                counts[row_slice] = count_tokens_chunked(
                    encoder, batch, batch_bytes, piece_chars
                )
            yield pa.array(counts)

    return token_lengths(text)


def count_tokens_chunked(
    encoder: Encoder, texts: list[str], batch_bytes: int, piece_chars: int
) -> np.ndarray:
    """Count the tokens in each text by summing the counts of its chunks."""
    chunked_texts = (_split_into_chunks(encoder, text, piece_chars) for text in texts)
    entries = [
        (row, chunk, sign)
        for row, pairs in enumerate(chunked_texts)
        for chunk, sign in pairs
    ]
    counts = np.zeros(len(texts), np.int64)
    for batch in slice_by_weight(
        np.array([len(chunk.encode()) for _, chunk, _ in entries]), batch_bytes
    ):
        rows, chunks, signs = map(list, zip(*entries[batch]))
        np.add.at(counts, rows, np.multiply(signs, encoder.lengths(chunks)))
    return counts


def _split_into_chunks(
    encoder: Encoder, text: str, piece_chars: int
) -> Iterator[tuple[str, int]]:
    """Yield ``(chunk, sign)`` pairs whose signed token counts sum to the count of the full text.

    Tokenizers treat the start of a text specially, so each chunk after the first overlaps the
    previous one by one character. That character absorbs the special handling, and is then yielded
    with a negative sign to subtract its token count.
    """
    start = 0
    while start < len(text):
        stop = encoder.next_cut(text, start + piece_chars)
        yield text[max(start - 1, 0) : stop], 1
        if start:
            yield text[start - 1], -1
        start = stop


def _next_word_end(text: str, start: int) -> int:
    match = _WORD_END.search(text, start)
    return match.start() if match else len(text)
