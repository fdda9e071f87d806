"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is recursively halved, ignoring word boundaries, and the leaf chunks are encoded in
separate tasks. The results are then merged bottom-up. Each merge re-encodes a window of tokens
around the boundary, doubling the window until both of its ends match the original tokens.

The result is exact: a tokenizer split depends only on a few surrounding characters, and a token
sequence is the BPE encoding of its text if every adjacent pair is the BPE encoding of its own text.
"""

import json
import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crisper.llm.arrays import batch_slices
from crisper.llm.corpus import stored, text_or_empty

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Token ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Split pattern of the byte-level pre-tokenizer. The atomic group is only there to avoid backtracking.
PRETOKENIZE_PATTERN = (
    r"(?>'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Longer inputs fall back to the slower encoder, which has no word length limit.
FAST_PATH_MAX_CHARS = 200_000
BYTES_PER_BATCH = 1 << 20


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read the JSON definition of a byte-level BPE tokenizer in the `tokenizers` library format.

    `path` is a local file or a URI that Spark can read, and defaults to `byte_bpe_50k.json` in
    `$TOKENIZER_DIR`. Raises `ValueError` for any other kind of tokenizer.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    if "://" in path:
        tokenizer_json = spark.read.text(path, wholetext=True).first()[0]
    else:
        with open(path, encoding="utf-8") as file:
            tokenizer_json = file.read()
    if not _is_plain_byte_bpe(json.loads(tokenizer_json)):
        raise ValueError(
            f"{path} is no plain byte-level BPE with ids in the order of its merges"
        )
    return tokenizer_json


def encode_texts(
    docs_df: DataFrame, tokenizer_json: str, leaf_bytes: int = 32_768
) -> DataFrame:
    """Tokenize `text` and return `doc_id`, `n_tokens` and packed `ids`, adding no extra tokens.

    `tokenizer_json` comes from `read_tokenizer`. Special token strings in the text are encoded as
    those tokens. Only texts larger than `leaf_bytes` are shuffled.

    Null or empty text produces no tokens. Each input row produces one output row, even if its
    `doc_id` is null or duplicated. Other columns are ignored.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(df: DataFrame) -> DataFrame:
        return _apply_codec(
            df, tokenizer_broadcast, "text", "ids binary", lambda codec: codec.pack
        )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    is_long = F.octet_length("text") > leaf_bytes
    # A row id distinguishes duplicate rows. It is nondeterministic, so materialise it before use.
    long_texts_df = texts_df.filter(is_long).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), "text"
    )
    leaves_df = stored(long_texts_df, "long-texts").mapInArrow(
        lambda batches: _split_texts(batches, leaf_bytes),
        "doc_id long, row long, leaf int, text string",
    )
    grouped_df = (
        encode(leaves_df.repartition("row", "leaf"))
        .groupBy("doc_id", "row")
        .agg(
            F.sort_array(F.collect_list(F.struct("leaf", "ids")))["ids"].alias("leaves")
        )
        .drop("row")
    )
    merged_df = _apply_codec(
        grouped_df,
        tokenizer_broadcast,
        "leaves",
        "ids binary",
        lambda codec: codec.join_packed,
    )
    encoded_df = encode(texts_df.filter(~is_long).select("doc_id", "text")).union(
        merged_df
    )
    n_tokens = (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return encoded_df.select("doc_id", n_tokens.alias("n_tokens"), "ids")


def decode_ids(encoded_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Replace the packed `ids` column with its decoded `text`, including special tokens.

    Null ids decode to an empty string, and invalid UTF-8 bytes decode to U+FFFD. Other columns pass
    through, except that an existing `text` column is overwritten.
    """
    tokenizer_broadcast = encoded_df.sparkSession.sparkContext.broadcast(tokenizer_json)
    ids_df = encoded_df.drop("text").withColumn("ids", F.coalesce("ids", F.lit(b"")))
    return _apply_codec(
        ids_df, tokenizer_broadcast, "ids", "text string", lambda codec: codec.unpack
    )


class Codec:
    """Tokenizer wrapper for encoding and decoding inside Spark tasks."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        # The vocabulary maps printable Latin-1 bytes to themselves and the rest to code points above U+00FF.
        non_printable_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        unicode_to_byte = dict(enumerate(non_printable_bytes, 256))
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._definition = tokenizer_json
        self._fast = tiktoken.Encoding(
            "byte-bpe",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        # Twice the number of bytes that can affect a split: one special token plus four characters.
        self._agreement = 2 * (
            max([0, *(len(token.encode()) for token in special_tokens)]) + 16
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` into token ids without chunking it."""
        if len(text) <= FAST_PATH_MAX_CHARS:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype(
                TOKEN_ID_DTYPE, copy=False
            )
        fallback = Tokenizer.from_str(self._definition)
        fallback.no_truncation()
        fallback.no_padding()
        return np.array(
            fallback.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the token ids of their concatenation."""
        overlap = self._agreement
        radius = 2 * self._agreement
        while True:
            start = self._whole_character(left, max(len(left) - radius, 0), -1)
            end = self._whole_character(right, min(radius, len(right)), 1)
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self.encode(self._fast.decode(old_ids.tolist()))
            if (
                start == 0 or np.array_equal(old_ids[:overlap], new_ids[:overlap])
            ) and (
                end == len(right)
                or np.array_equal(old_ids[-overlap:], new_ids[-overlap:])
            ):
                return np.concatenate([left[:start], new_ids, right[end:]])
            radius *= 2

    def join_packed(self, leaves: list[bytes]) -> bytes:
        """Recursively merge the packed token ids of leaf chunks into those of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        halves = leaves[: len(leaves) // 2], leaves[len(leaves) // 2 :]
        return self.join(
            *(np.frombuffer(self.join_packed(half), TOKEN_ID_DTYPE) for half in halves)
        ).tobytes()

    def pack(self, text: str) -> bytes:
        """Encode `text` into packed token ids."""
        return self.encode(text).tobytes()

    def unpack(self, ids: bytes) -> str:
        """Decode packed token ids into text."""
        return self._fast.decode(np.frombuffer(ids, TOKEN_ID_DTYPE).tolist())

    def _whole_character(self, ids: np.ndarray, index: int, step: int) -> int:
        """Return the nearest token index in direction `step` that is on a UTF-8 character boundary."""
        while (
            0 < index < len(ids)
            and self._fast.decode_single_token_bytes(int(ids[index]))[0] >> 6 == 2
        ):
            index += step
        return index


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(set(merge_ids))


def _split_texts(
    batches: Iterator[pa.RecordBatch], leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into a power-of-two number of chunks averaging at most `leaf_bytes`."""
    for batch in batches:
        for row_index in range(len(batch)):
            text = batch["text"][row_index].as_py()
            n_leaves = 2 ** math.ceil(math.log2(len(text.encode()) / leaf_bytes))
            offsets = [len(text) * leaf // n_leaves for leaf in range(n_leaves + 1)]
            chunks = pa.array(
                [text[start:end] for start, end in zip(offsets, offsets[1:])]
            )
            row_keys = batch.drop_columns("text").take([row_index] * n_leaves)
            leaf_keys = row_keys.append_column(
                "leaf", pa.array(range(n_leaves), pa.int32())
            )
            yield leaf_keys.append_column("text", chunks)


def _apply_codec(
    df: DataFrame,
    tokenizer_broadcast,
    input_col: str,
    output_ddl: str,
    get_method: Callable[[Codec], Callable],
) -> DataFrame:
    """Apply a codec method to `input_col`, replacing it with the column `output_ddl` ("name type")."""
    output_col, output_type = output_ddl.split()

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec_fn = None
        for batch in batches:
            codec_fn = codec_fn or get_method(Codec(tokenizer_broadcast.value))
            values = batch[input_col]
            is_list = pa.types.is_list(values.type)
            sizes = (
                [BYTES_PER_BATCH] * len(batch) if is_list else pc.binary_length(values)
            )
            for row_slice in batch_slices(np.asarray(sizes, np.int64), BYTES_PER_BATCH):
                converted = pa.array(
                    map(codec_fn, values[row_slice].to_pylist()),
                    pa.type_for_alias(output_type),
                )
                yield batch[row_slice].append_column(
                    output_col, converted
                ).drop_columns(input_col)

    schema = (
        df.drop(input_col).withColumn(output_col, F.lit(None).cast(output_type)).schema
    )
    return df.mapInArrow(convert_batches, schema)
