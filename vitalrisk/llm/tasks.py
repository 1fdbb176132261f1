"""Helpers for applying vectorised functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from vitalrisk.functions.values import quoted

T = TypeVar("T")
SLICE_BYTES = 1 << 20


def sanitise_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def broadcast_model(spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast a model of bounded size and return a getter for it.

    Each Python worker deserialises the model once and reuses it across tasks.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get_model() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache["packed"])
        return cache["value"]

    return get_model


def split_spans_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into `(start, end)` spans whose size exceeds `limit` by at most one item."""
    span_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(span_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `limit` bytes of text."""
    for batch in batches:
        for start, end in split_spans_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
            # Workers are reused, so Arrow would otherwise retain its peak memory indefinitely.
            pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep_cols: Sequence[str],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to arrays of texts and return `keep_cols` followed by the `result_ddl` columns.

    `keep_cols` may have arbitrary names; a result column replaces an input column of the same name.
    Does not shuffle.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_cols = [
        quoted(name) for name in keep_cols if name.lower() not in result_schema.names
    ]
    source = df.select(*passthrough_cols, sanitise_text(column))
    schema = StructType([*source.schema.fields[:-1], *result_schema.fields])
    renamed = source.toDF(*(f"_{i}" for i in range(len(passthrough_cols))), "_text")

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "_text", slice_bytes):
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(func(batch["_text"]), arrow_types)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *results], schema.names
            )

    return renamed.mapInArrow(map_batches, schema)
