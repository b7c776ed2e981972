"""SHA-256 of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: str, piece: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``: the lower-case hexadecimal hash of its pieces in ascending ``order``, joined.

    The pieces stream through the hash one after another, so a key may have
    any number of them; only the hashing itself is tied to one task. A null
    piece counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        between, current, state = separator.encode(), None, None
        for batch in batches:
            keys, digests = [], []
            for value, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if state is None or value != current:
                    if state is not None:
                        keys.append(current)
                        digests.append(state.hexdigest())
                    current, state = value, hashlib.sha256()
                else:
                    state.update(between)
                state.update((part or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(digests, pa.string())], names=[key, "sha256"])
            kind = batch.column(0).type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], names=[key, "sha256"])

    sorted_rows = rows.repartition(key).sortWithinPartitions(key, order).select(key, piece)
    return sorted_rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, sha256 string")
