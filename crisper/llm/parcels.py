"""Batch small records into compressed shuffle messages, one per sender-receiver pair.

This avoids Spark's per-row overhead, which is several times the size of a record of a few bytes.
"""

import numpy as np
import pyarrow as pa
import zstandard

from crisper.llm.arrays import run_starts

SHUFFLE_MESSAGE_SCHEMA = "receiver long, sender long, content binary"


def pack(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialize a structured array into one `SHUFFLE_MESSAGE_SCHEMA` row per receiver."""
    order = np.argsort(receivers, kind="stable")
    records, receivers = records[order], receivers[order].astype(np.int64)
    starts = run_starts(receivers)
    compressor = zstandard.ZstdCompressor(level=1)
    # A columnar layout keeps similar values together, which improves compression.
    payloads = [
        compressor.compress(
            b"".join(chunk[name].tobytes() for name in records.dtype.names)
        )
        for chunk in np.split(records, starts)[1:]
    ]
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender, np.int64),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def unpack(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize shuffle messages, returning the records and each record's sender."""
    payloads = messages["content"].to_pylist()
    counts = [
        zstandard.frame_content_size(payload) // dtype.itemsize for payload in payloads
    ]
    records = np.empty(sum(counts), dtype)
    write_pos = 0
    decompressor = zstandard.ZstdDecompressor()
    for payload, count in zip(payloads, counts):
        buffer = decompressor.decompress(payload)
        for name, (field_dtype, offset) in dtype.fields.items():
            values = np.frombuffer(buffer, field_dtype, count, count * offset)
            records[name][write_pos : write_pos + count] = values
        write_pos += count
    return records, np.repeat(messages["sender"].to_numpy(), counts)


def to_structured_array(dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records
