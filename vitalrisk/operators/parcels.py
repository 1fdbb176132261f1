"""Binary packing of labelled records, for shuffles that feed whole groups into NumPy.

Per-row overhead dominates the cost of shuffling and sorting narrow rows. Each task therefore packs
records from the same group into one binary blob, and Spark shuffles and sorts the blobs instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vitalrisk.functions.batches import stack_columns, stack_lists
from vitalrisk.spec import TableSpec

# A task flushes its record buffer whenever it reaches this many bytes.
HELD_BYTES = 16 * 2**20


def pack_records(
    df: DataFrame, spec: TableSpec, sort_key: Column, group_id: Column
) -> DataFrame:
    """Pack records into rows of a zero-based `_group` ID and a binary `parcel`.

    A group may span several rows. Each record holds its `sort_key`, label and features, using
    eight bytes per value.
    """
    flush_threshold = HELD_BYTES

    def encode_records(batch: pa.RecordBatch) -> np.ndarray:
        if spec.packed_in:
            x = stack_lists(batch[spec.packed_in], len(spec.features))
        else:
            x = stack_columns([batch[name] for name in spec.features])
        records = np.empty((len(batch), 2 + len(x)))
        records[:, 1], records[:, 2:] = stack_columns([batch[spec.label]])[0], x.T
        records.view(np.int64)[:, 0] = batch["_lot"].to_numpy()
        return records.view(np.int64)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, records, buffered_bytes = [], [], 0
        for batch in batches:
            groups.append(batch["_group"].to_numpy().astype(np.int64))
            records.append(encode_records(batch))
            buffered_bytes += records[-1].nbytes
            if buffered_bytes >= flush_threshold:
                yield _pack_batch(groups, records)
                groups, records, buffered_bytes = [], [], 0
        if buffered_bytes:
            yield _pack_batch(groups, records)

    keyed = df.select(
        *spec.stored_columns,
        spec.label,
        sort_key.alias("_lot"),
        group_id.cast("int").alias("_group"),
    )
    return keyed.mapInArrow(pack_partition, "_group int, parcel binary")


def _pack_batch(
    groups: Sequence[np.ndarray], records: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack records into one binary blob per group, preserving their order within the group."""
    group_ids = np.concatenate(groups)
    group_ids, order = np.divmod(
        np.sort(group_ids * group_ids.size + np.arange(group_ids.size)), group_ids.size
    )
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    payload = np.concatenate(records).take(order, axis=0)
    offsets = (np.append(starts, group_ids.size) * payload[0].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(payload)]
    blobs = pa.Array.from_buffers(pa.binary(), starts.size, buffers)
    return pa.record_batch(
        {"_group": group_ids[starts].astype(np.int32), "parcel": blobs}
    )


def unpack_records(
    group: pa.Table, spec: TableSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a group into sort keys, labels and a feature matrix with one column per record."""
    payload = b"".join(group["parcel"].to_numpy())
    records = np.frombuffer(payload).reshape(-1, 2 + len(spec.features))
    return records.view(np.int64)[:, 0], records[:, 1], records[:, 2:].T
