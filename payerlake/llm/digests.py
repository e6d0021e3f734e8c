"""SHA-256 over the joined pieces of a group, however many there are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_digests(pieces: DataFrame, separator: str) -> DataFrame:
    """``key, sha256``: the digest of each key's ``piece`` texts in the order of ``place``, with ``separator`` between.

    Pieces pass through a task one after the other, so a group never has to fit into memory.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is not None and key == current:
                    running.update(separator.encode() + piece.encode())
                    continue
                if running is not None:
                    done.append((current, running.hexdigest()))
                current, running = key, hashlib.sha256(piece.encode())
            yield rows(done)
        if running is not None:
            yield rows([(current, running.hexdigest())])

    key_type = pieces.schema["key"].dataType.simpleString()

    def rows(found: list[tuple]) -> pa.RecordBatch:
        kind = pa.int64() if key_type == "bigint" else pa.binary()
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], kind), pa.array([d for _, d in found], pa.string())], ["key", "sha256"])

    ordered = pieces.repartition("key").sortWithinPartitions("key", "place").select("key", "piece")
    return ordered.mapInArrow(digests, f"key {key_type}, sha256 string")
