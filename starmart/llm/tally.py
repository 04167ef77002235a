"""Corpus-wide aggregation over word windows, shuffling only a few bytes per window.

One row per window would shuffle many times the corpus size. Instead, each task splits its texts
into batches (identified by the `parcel` column) and pre-aggregates them by hash, so even a hot key
is sent only once per batch. Each batch then sends one packed request row to each hash bucket. A
bucket responds only where the global total differs from the partial one. Responses are merged with
the batch's metadata (the `ledger` column), which maps them back to the source rows. The texts
themselves are never shuffled.

With very many buckets, request rows would be nearly empty. Hashes are then routed through
intermediate *relays*, each of which merges a slice of many batches and forwards it as a new batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.batches import (
    offsets_from_sizes,
    release_memory,
    iter_text_slices,
    to_batches,
)
from starmart.llm.frames import arrow_schema, limit_arrow_batches

FINGERPRINTS_PER_BUCKET = 1 << 20
MAX_FAN_OUT = 8192

_RESPONSE_SCHEMA = "hop int, parcel bigint, numbers binary, ledger binary"
_REQUEST_SCHEMA = f"{_RESPONSE_SCHEMA}, bucket bigint, fingerprints binary"


class FingerprintBatch(NamedTuple):
    """Hashes and values to aggregate. Rows `offsets[i]` to `offsets[i + 1]` belong to text i.

    `hashes` has one or two 64-bit columns. The first 32 bits select the bucket, and the remaining
    bits are compared within it. With one column, distinct hashes occasionally collide and share a
    total, though deterministically. With two columns, collisions are negligible.
    """

    offsets: np.ndarray
    hashes: np.ndarray
    values: np.ndarray


def tally(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], FingerprintBatch],
    combine_fn: np.ufunc,
    finalize_fn: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    ddl: str,
    max_fan_out: int = MAX_FAN_OUT,
    content: str = "text",
    marks_per_row: str = "octet_length(text) / 8",
) -> DataFrame:
    """Aggregate values by hash across all rows and map the totals back to each row.

    `df` has a `content` column of texts or arrays, plus key columns that identify each row.
    `finalize_fn(row_keys, offsets, totals)` receives one batch's keys and a total per fingerprint,
    and returns rows matching the `ddl` schema. `marks_per_row` is a SQL expression that roughly
    estimates the fingerprints per row, used to size the buckets.
    """
    limit_arrow_batches(df.sparkSession)
    n_fingerprints = int(df.selectExpr(f"sum({marks_per_row})").first()[0] or 0)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(2 * n_partitions, n_fingerprints // FINGERPRINTS_PER_BUCKET)
    n_hops = math.ceil(math.log(n_buckets, max_fan_out))
    request_schema, response_schema, output_schema = map(
        arrow_schema, (_REQUEST_SCHEMA, _RESPONSE_SCHEMA, ddl)
    )
    plan = _RoutingPlan(
        combine_fn,
        math.ceil(n_buckets ** (1 / n_hops)),
        n_hops,
        request_schema,
        response_schema,
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, batch in enumerate(
            iter_text_slices(batches, column=content), first_batch_id
        ):
            salt = xxhash.xxh32_intdigest(batch_id.to_bytes(8))
            requests = plan.send(
                0, batch_id, salt, batch.drop_columns(content), fingerprint_fn(batch)
            )
            yield from to_batches(requests, request_schema)

    # Sort so that a retried task produces exactly the same batches as its first attempt.
    messages = df.sortWithinPartitions(*df.drop(content).columns).mapInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    for _ in range(1, n_hops):
        messages = messages.groupBy("bucket").applyInArrow(
            lambda t: plan.relay(t), _REQUEST_SCHEMA
        )
    messages = messages.groupBy("bucket").applyInArrow(
        lambda t: plan.answer(t), _RESPONSE_SCHEMA
    )
    for hop in reversed(range(1, n_hops)):
        messages = messages.groupBy("hop", "parcel").applyInArrow(
            plan.relay_back(hop), _RESPONSE_SCHEMA
        )
    by_batch = messages.groupBy("parcel")
    return by_batch.applyInArrow(
        lambda t: finalize_fn(*_totals(t)).cast(output_schema), ddl
    )


@dataclass(frozen=True)
class _RoutingPlan:
    """Routes hashes to `fan_out ** n_hops` buckets, splitting each batch `fan_out` ways per hop."""

    combine: np.ufunc
    fan_out: int
    n_hops: int
    questions: pa.Schema
    answers: pa.Schema

    def send(
        self,
        hop: int,
        batch_id: int,
        salt: int,
        row_keys: pa.RecordBatch | pa.Table,
        batch: FingerprintBatch,
    ) -> Iterator[tuple]:
        """Yield the batch's metadata row, then one request of deduplicated hashes per bucket.

        Before the last hop, several relays share each bucket, and `salt` selects one of them.
        """
        group_ids, first_indices, totals = _reduce_by_key(
            batch.hashes, batch.values, self.combine
        )
        distance_to_first = np.arange(len(group_ids)) - first_indices[group_ids]
        metadata = row_keys.append_column("n_marks", pa.array(np.diff(batch.offsets)))
        yield hop, batch_id, _compress_arrays(
            distance_to_first, totals[group_ids]
        ), _serialize(metadata), ~batch_id, None

        n_buckets = self.fan_out ** (hop + 1)
        n_salts = self.fan_out ** (self.n_hops - hop - 1)
        hash_parts = batch.hashes.take(first_indices, axis=0).view(np.uint32)
        buckets = (hash_parts[:, 0] % n_buckets).astype(np.min_scalar_type(n_buckets))
        fingerprints = hash_parts if n_salts > 1 else hash_parts[:, 1:]
        order = np.argsort(buckets, kind="stable")
        for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
            if len(indices):
                payload = _compress_arrays(
                    np.diff(first_indices[indices], prepend=0), totals[indices]
                )
                target_bucket = salt % n_salts * n_buckets + int(buckets[indices[0]])
                yield hop, batch_id, payload, None, target_bucket, fingerprints[
                    indices
                ].tobytes()

    def relay(self, requests: pa.Table) -> pa.Table:
        """Forward requests as one batch. A metadata row has its own bucket and passes through."""
        if requests["ledger"][0].is_valid:
            return requests
        hop = requests["hop"][0].as_py() + 1
        batch_id = requests["bucket"][0].as_py()
        senders = requests.select(["hop", "parcel", "numbers"])
        forwarded = self.send(
            hop,
            batch_id,
            batch_id // self.fan_out**hop,
            senders,
            _decode_requests(requests),
        )
        return pa.Table.from_batches(to_batches(forwarded, self.questions))

    def answer(self, requests: pa.Table) -> pa.Table:
        if requests["ledger"][0].is_valid:
            return requests.select(self.answers.names)
        batch = _decode_requests(requests)
        group_ids, _, totals = _reduce_by_key(batch.hashes, batch.values, self.combine)
        return self._corrections(requests, batch.offsets, totals[group_ids])

    def relay_back(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        """Return a function that answers this hop's senders, passing their metadata rows through."""
        return lambda t: (
            self._corrections(*_totals(t)) if t["hop"][0].as_py() == hop else t
        )

    def _corrections(
        self, requests: pa.Table, offsets: np.ndarray, totals: np.ndarray
    ) -> pa.Table:
        responses = []
        rows = requests.select(["hop", "parcel", "numbers"]).to_pylist()
        for request, (start, stop) in zip(rows, pairwise(offsets)):
            (deltas, partial_totals), global_totals = (
                _decompress_arrays(request["numbers"]),
                totals[start:stop],
            )
            changed = global_totals != partial_totals
            if changed.any():
                payload = _compress_arrays(
                    np.diff(np.cumsum(deltas)[changed], prepend=0),
                    global_totals[changed],
                )
                responses.append(request | {"numbers": payload})
        return pa.Table.from_pylist(responses, self.answers)


def _decode_requests(requests: pa.Table) -> FingerprintBatch:
    release_memory()
    values = [
        _decompress_arrays(payload)[1] for payload in requests["numbers"].to_pylist()
    ]
    offsets = offsets_from_sizes(list(map(len, values)))
    fingerprints = np.frombuffer(
        b"".join(requests["fingerprints"].to_pylist()), np.uint32
    )
    return FingerprintBatch(
        offsets, fingerprints.reshape(offsets[-1], -1), np.concatenate(values)
    )


def _totals(messages: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Apply bucket responses to a batch's partial totals; return (row keys, offsets, totals)."""
    metadata_row, *responses = sorted(
        messages.to_pylist(), key=lambda row: row["ledger"] is None
    )
    distance_to_first, totals = _decompress_arrays(metadata_row["numbers"])
    for response in responses:
        deltas, global_totals = _decompress_arrays(response["numbers"])
        totals[np.cumsum(deltas)] = global_totals
    metadata = pa.ipc.open_stream(metadata_row["ledger"]).read_all()
    offsets = offsets_from_sizes(metadata["n_marks"].to_numpy())
    return (
        metadata.drop_columns("n_marks"),
        offsets,
        totals[np.arange(len(totals)) - distance_to_first],
    )


def _reduce_by_key(
    keys: np.ndarray, values: np.ndarray, combine_fn: np.ufunc
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate by key; return each row's group id, and each group's first row index and total."""
    key_type = pa.binary(keys.shape[1] * keys.itemsize)
    packed = pa.Array.from_buffers(
        key_type, len(keys), [None, pa.py_buffer(keys.tobytes())]
    )
    # Arrow assigns dictionary indices in order of first occurrence.
    group_ids = packed.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(group_ids), prepend=-1) > 0
    totals = values[is_first]
    combine_fn.at(totals, group_ids[~is_first], values[~is_first])
    return group_ids, np.flatnonzero(is_first), totals


def _compress_arrays(first: np.ndarray, second: np.ndarray) -> bytes:
    """Byte-shuffle and compress two integer arrays; the high byte planes are nearly all zero."""
    planes = (
        np.concatenate([first, second], dtype=np.int64).view(np.uint8).reshape(-1, 8).T
    )
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def _decompress_arrays(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view(np.int64).reshape(2, -1)


def _serialize(batch: pa.RecordBatch | pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write(batch)
    return sink.getvalue().to_pybytes()
