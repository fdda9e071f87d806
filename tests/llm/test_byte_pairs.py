"""Test byte-level BPE against the `tokenizers` library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crisper.llm import jobs
from crisper.llm.byte_pairs import (
    TOKEN_ID_DTYPE,
    Codec,
    decode_ids,
    encode_texts,
    read_tokenizer,
)
from tests.llm.support import (
    write_input_folder,
    make_documents,
    numbered,
    make_text,
    collect_records,
)

PIECES = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'ll",
    "'S",
    "12",
    "!",
    "é",
    "😀",
    "豆腐",
]
PIECES += ["\xa0", "\0", "<|endoftext|>", "<|", "\x1c", "\x85", "²", "\u0301"]


@pytest.fixture(scope="module")
def definition(spark):
    return read_tokenizer(spark)


@pytest.fixture(scope="module")
def expected_ids(definition):
    tokenizer = Tokenizer.from_str(definition)

    def encode_packed(text):
        return np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    return encode_packed


def test_joined_chunks_match_reference_for_random_splits(definition, expected_ids):
    rng, codec = random.Random(10), Codec(definition)
    for _ in range(300):
        alphabet = rng.sample(PIECES, rng.choice([1, 2, 3, len(PIECES)]))
        text = rng.choice(PIECES) + "".join(
            rng.choices(alphabet, k=rng.choice([20, 2000]))
        )
        boundaries = [0, *sorted(rng.choices(range(len(text)), k=3)), len(text)]
        encoded_chunks = [
            codec.pack(text[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
        assert codec.join_packed(encoded_chunks) == expected_ids(text)


def test_encoding_matches_reference_for_entire_vocabulary(definition, expected_ids):
    codec = Codec(definition)
    for start_id in range(0, 50_257, 5000):
        ids = np.arange(start_id, min(start_id + 5000, 50_257), dtype=TOKEN_ID_DTYPE)
        text = "\n".join(codec.unpack(token_id.tobytes()) for token_id in ids)
        assert codec.pack(text) == expected_ids(text)


def test_encode_decode_round_trip_with_small_leaves(spark, definition, expected_ids):
    long_text = make_text(1, 3000)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "😀" * 700),
        (None, " " * 999 + "x"),
    ]
    encoded = encode_texts(make_documents(spark, rows), definition, leaf_bytes=256)
    assert [row["ids"] for row in collect_records(encoded)] == [
        expected_ids(text) for _, text in rows
    ]
    decoded = collect_records(decode_ids(encoded, definition))
    assert [row["text"] for row in decoded] == [text or "" for _, text in rows]


def test_token_report_contains_counts_and_digests(spark, tmp_path, expected_ids):
    texts = [
        "Hello<|endoftext|> world",
        None,
        "b" + "a" * 300_001,
        make_text(2, 20_000),
    ]
    report = collect_records(
        jobs.token_report(spark, write_input_folder(numbered(spark, texts), tmp_path))
    )
    for row, text in zip(report, texts, strict=True):
        assert row["n_tokens"] == len(expected_ids(text)) // 4
        assert row["ids_sha256"] == hashlib.sha256(expected_ids(text)).hexdigest()
        assert (
            row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
