"""Test that chunked token counts match the counts from tokenizing whole texts."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm import jobs
from tallyhouse.llm.tokens import ENCODERS, count_tokens_chunked
from tests.support import sort_rows, collect_sorted_rows

TOKENIZER_FILES = [
    "piece_bpe_32k.model",
    "byte_bpe_50k.json",
    "word_bpe_49k.json",
    "byte_bpe_50k.tiktoken",
]

# Synthetic fragments that put whitespace, combining marks and special tokens at chunk boundaries.
_FRAGMENTS = "the/ing/A/1/23/ / /  /\n/\r\n/\t/'s/./▁/é/é/ﬁ/日本/🙂/<s>/<|endoftext|>/\x00".split(
    "/"
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoder(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return ENCODERS[path.suffix](path.read_bytes())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(st.lists(st.sampled_from(_FRAGMENTS)).map("".join), min_size=1),
    piece_chars=st.integers(1, 6),
)
def test_chunking_preserves_token_counts(encoder, texts, piece_chars):
    assert count_tokens_chunked(
        encoder, texts, 20, piece_chars
    ).tolist() == encoder.lengths(texts)


def test_long_text_is_encoded_in_bounded_batches(encoder, monkeypatch):
    batch_sizes = []
    original_lengths = encoder.lengths

    def spy_lengths(texts):
        batch_sizes.append(sum(map(len, texts)))
        return original_lengths(texts)

    monkeypatch.setattr(encoder, "lengths", spy_lengths)
    count_tokens_chunked(
        encoder, ["some words, and more\n" * 2000], batch_bytes=1000, piece_chars=100
    )
    assert len(batch_sizes) > 40 and max(batch_sizes) <= 1000


def test_token_counts_match_sentencepiece(spark, corpus, documents):
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{jobs.TOKENIZER}"
    )
    texts = [(row["doc_id"], row["text"] or "") for row in documents]
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    expected = sort_rows((*row, row[2] > 4096) for row in counts)
    assert collect_sorted_rows(jobs.token_counts(spark, corpus)) == expected


def test_rejects_unsupported_tokenizer_file_extension(spark, corpus):
    with pytest.raises(ValueError, match="ends in"):
        jobs.token_counts(spark, corpus, "vocabulary.txt")
