"""Bare Avro datums of the seven-string log record, without the Avro jar.

A datum is, per field in wire order, the zigzag varint of the field's UTF-8
byte length (7-bit groups, low group first, high bit set on all but the last)
followed by the UTF-8 bytes. No header, schema id or container.

Encoding is a pure built-in expression (whole-stage codegen). Decoding has to
walk the offsets field by field, so it runs as an Arrow-batched
``mapInArrow`` step, vectorised over the rows of a batch with numpy: one
pass per field, never a per-row Python loop.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.schema import RECORD_FIELDS

# Python steps of this module run on executors; ship their code by value so
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A field length is an int, so its zigzag value fits 32 bits: 5 groups at most.
_MAX_GROUPS = 5
# An Avro long takes at most 10 varint bytes.
_MAX_VARINT_BYTES = 10


def zigzag_varint(length: Column) -> Column:
    """Binary zigzag varint of a non-negative int (a byte length)."""
    z = length.cast("bigint") * 2
    pieces = []
    for i in range(_MAX_GROUPS):
        group = F.shiftright(z, 7 * i).bitwiseAND(0x7F)
        more = z >= F.lit(1 << (7 * (i + 1)))
        byte = F.when(more, group.bitwiseOR(0x80)).otherwise(group)
        piece = F.lpad(F.hex(byte), 2, "0")
        pieces.append(piece if i == 0 else F.when(z >= F.lit(1 << (7 * i)), piece).otherwise(F.lit("")))
    return F.unhex(F.concat(*pieces))


def encode_string(s: Column) -> Column:
    """One Avro string: varint byte length, then the UTF-8 bytes."""
    data = F.encode(s, "UTF-8")
    return F.concat(zigzag_varint(F.octet_length(data)), data)


def encode_record(*fields: Column) -> Column:
    """The datum of the given string columns, in order; null if any is null."""
    return F.concat(*[encode_string(f) for f in fields])


def _decode_batch(values: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """Decode one Arrow binary array; returns (bad mask, seven binary arrays)."""
    values = values.cast(pa.large_binary())
    n = len(values)
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64, count=values.offset + n + 1)[values.offset :]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None and bufs[2].size else np.zeros(1, np.uint8)
    if data.size == 0:
        data = np.zeros(1, np.uint8)
    last = data.size - 1
    start = offsets[:-1].astype(np.int64)
    end = offsets[1:].astype(np.int64)
    present = ~np.asarray(values.is_null(), dtype=bool)
    ok = present & (end > start)
    pos = start.copy()
    starts, lengths = [], []
    for _ in RECORD_FIELDS:
        value = np.zeros(n, dtype=np.uint64)
        width = np.zeros(n, dtype=np.int64)
        done = np.zeros(n, dtype=bool)
        for j in range(_MAX_VARINT_BYTES):
            idx = pos + j
            live = ok & ~done & (idx < end)
            b = data[np.minimum(idx, last)].astype(np.uint64)
            value |= np.where(live, (b & np.uint64(0x7F)) << np.uint64(7 * j), np.uint64(0))
            ended = live & (b < 0x80)
            width = np.where(ended, j + 1, width)
            done |= ended
        ok &= done
        negative = (value & np.uint64(1)) == 1
        length = (value >> np.uint64(1)).astype(np.int64)
        ok &= ~negative & (length >= 0)
        field_start = pos + width
        ok &= length <= (end - field_start)
        starts.append(field_start)
        lengths.append(length)
        pos = np.where(ok, field_start + length, pos)
    fields = []
    for field_start, length in zip(starts, lengths):
        length = np.where(ok, length, 0)
        out_offsets = np.zeros(n + 1, dtype=np.int64)
        np.cumsum(length, out=out_offsets[1:])
        total = int(out_offsets[-1])
        if total:
            gather = np.repeat(field_start - out_offsets[:-1], length) + np.arange(total, dtype=np.int64)
            chunk = data[gather]
        else:
            chunk = np.zeros(0, np.uint8)
        validity = pa.array(ok).buffers()[1] if not ok.all() else None
        fields.append(
            pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), n, [validity, pa.py_buffer(out_offsets), pa.py_buffer(chunk.tobytes())]
            ).cast(pa.binary())
        )
    return ~ok, fields


def decode_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Append ``bad_avro`` and the seven decoded fields to ``df``.

    A null or empty payload, a cut-off or overlong varint, a negative length
    or a field that runs past the payload makes ``bad_avro`` true and every
    field null. Bytes after the seventh field are ignored. Fields are text
    with ill-formed UTF-8 replaced by U+FFFD."""
    raw_names = [f"__raw_{f}" for f in RECORD_FIELDS]
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField("bad_avro", T.BooleanType(), False)]
        + [T.StructField(name, T.BinaryType()) for name in raw_names]
    )
    value_index = df.columns.index(value_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad, fields = _decode_batch(batch.column(value_index))
            arrays = list(batch.columns) + [pa.array(bad, pa.bool_())] + fields
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(
                list(batch.schema) + [pa.field("bad_avro", pa.bool_(), False)]
                + [pa.field(name, pa.binary()) for name in raw_names]
            ))

    decoded = df.mapInArrow(decode, out_schema)
    keep = [F.col(c) for c in df.columns] + [F.col("bad_avro")]
    texts = [F.make_valid_utf8(F.col(raw).cast("string")).alias(name) for raw, name in zip(raw_names, RECORD_FIELDS)]
    return decoded.select(*keep, *texts)
