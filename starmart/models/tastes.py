"""Customer preference clustering by alternating updates, as in EM for a multinomial mixture.

Each pass needs per-cluster weights for both the customer and the product of every purchase.
Shuffling those with each purchase would move many times the size of the sales data, so customers
are partitioned into blocks and products into shards (the `shelf` column). A block sends each shard
a message with its partial sums per product, and receives the sums over all blocks. A product's
weights thus make one round trip per block that buys it, and a customer's make just one, regardless
of purchase count.

Every task consumes all of its input before writing output. Sending large messages through a Python
worker's socket in both directions at once can stall it.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import union_all
from starmart.storage.scratch import materialize

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Weight of a product's global popularity when smoothing its share within a cluster.
SMOOTHING = 0.5
# Inverse softmax temperature: a score one standard deviation higher gets e ** SHARPNESS times the
# membership weight.
SHARPNESS = 2

# Each extra block replicates product data, so blocks are only added to limit memory per task.
MIN_BLOCKS = 4
BLOCK_BYTES = 768 << 20
SHELF_PURCHASES = 1 << 17
SHARDS_PER_TASK = 8
PARCEL_CUSTOMERS = 1 << 15

# Message kinds, in the order a block consumes them. `_UNNAMED` is for null product ids.
_CUSTOMERS, _TOTAL, _PRODUCTS, _UNNAMED = range(4)
_ROUTING_COLUMNS = ["block", "kind", "shelf"]
_MESSAGE_SCHEMA = (
    "block int, kind int, shelf int, is_private boolean, ids array<bigint>, "
    "weights array<double>, sizes array<int>, buyers array<{}>, is_first array<boolean>"
)
_PACKED = _MESSAGE_SCHEMA.format("bigint")
_PARCEL = _MESSAGE_SCHEMA.format("int")
_RESULT_SCHEMA = "id bigint, taste int, shares array<double>"


class _BlockMessage(NamedTuple):
    """A chunk of a block's customers or products, with one column of `weights` for each.

    Customer weights are cluster memberships. Product weights are the total buyer count followed by
    the count per cluster. `buyers` lists the block's buyers grouped by product, with group lengths
    in `sizes`; it holds customer ids initially and block-local indices afterwards. `is_first` marks
    exactly one of the blocks that share a product. Private messages skip aggregation and return
    unchanged, carrying the block's state to the next pass.
    """

    block: int
    kind: int
    shelf: int
    is_private: bool
    ids: np.ndarray = np.empty(0, np.int64)
    weights: np.ndarray = np.empty(0)
    sizes: np.ndarray = np.empty(0, np.int32)
    buyers: np.ndarray = np.empty(0, np.int32)
    is_first: np.ndarray = np.empty(0, bool)

    def as_row(self) -> pa.RecordBatch:
        routing_arrays = [pa.array([value], pa.int32()) for value in self[:3]]
        list_arrays = [_to_list_array(values.reshape(1, -1)) for values in self[4:]]
        return pa.record_batch(
            [*routing_arrays, [self.is_private], *list_arrays], names=self._fields
        )


def fit_preference_clusters(
    purchases: DataFrame, n_clusters: int, n_passes: int
) -> tuple[DataFrame, DataFrame]:
    """Return customer clusters (`taste`) and product `shares` (global first, then per cluster)."""
    if n_passes < 1:
        raise ValueError("Fitting tastes takes at least one pass")
    purchases = purchases.dropna(subset="cliente_id")
    distinct_counts = map(F.approx_count_distinct, ["cliente_id", "producto_id"])
    n_rows, n_customers, n_products = purchases.agg(
        F.count("*"), *distinct_counts
    ).first()
    estimated_bytes = 8 * (n_rows + n_clusters * (2 * n_customers + n_products))
    n_blocks = max(MIN_BLOCKS, estimated_bytes // BLOCK_BYTES + 1)
    messages_per_block = n_customers // (n_blocks * PARCEL_CUSTOMERS) + 1
    n_shards = n_rows // SHELF_PURCHASES + 1
    n_tasks = n_blocks + n_shards // SHARDS_PER_TASK

    def build_routing_exprs(kind: int | str, key: str, n_buckets: int) -> list[str]:
        return [
            f"int(pmod(xxhash64(cliente_id), {n_blocks})) AS block",
            f"{kind} AS kind",
            f"pmod(hash({key}), {n_buckets}) AS shelf",
        ]

    def partition_by_block(messages: DataFrame) -> DataFrame:
        partitioned = messages.repartitionById(n_blocks, "block")
        return partitioned.sortWithinPartitions(*_ROUTING_COLUMNS, "is_private")

    def aggregate_by_shard(messages: DataFrame) -> DataFrame:
        shards = messages.repartition(
            n_tasks, "kind", "shelf", F.expr("if(is_private, block, -1)")
        )
        return partition_by_block(shards.mapInArrow(_build_responses, _PARCEL))

    kind = f"if(producto_id IS NULL, {_UNNAMED}, {_PRODUCTS})"
    purchase_exprs = [
        "bigint(nvl(producto_id, 0)) AS product",
        "bigint(cliente_id) AS buyer",
    ]
    products = (
        purchases.selectExpr(
            *build_routing_exprs(kind, "producto_id", n_shards), *purchase_exprs
        )
        .repartition(n_tasks, *_ROUTING_COLUMNS)
        .mapInArrow(_pack_purchases, _PACKED)
    )
    customers = (
        purchases.select("cliente_id")
        .distinct()
        .selectExpr(
            *build_routing_exprs(_CUSTOMERS, "cliente_id", messages_per_block),
            "cliente_id",
        )
        .groupBy(*_ROUTING_COLUMNS)
        .agg(F.expr("sort_array(collect_list(bigint(cliente_id))) AS ids"))
        .withColumn("is_private", F.lit(True))
    )
    hash_expr = f"transform(ids, id -> double(xxhash64(id::{dict(purchases.dtypes)['cliente_id']}, t)))"
    initial_scores = F.expr(
        f"flatten(transform(sequence(0, {n_clusters - 1}), t -> {hash_expr}))"
    )
    blocks = partition_by_block(union_all([products, customers]))
    blocks = blocks.withColumn(
        "weights", F.when(F.col("kind") == _CUSTOMERS, initial_scores)
    )

    outgoing = _map_blocks(blocks, _run_first_pass, _PARCEL)
    for _ in range(n_passes - 1):
        outgoing = _map_blocks(aggregate_by_shard(outgoing), _run_next_pass, _PARCEL)
    results = materialize(
        _map_blocks(aggregate_by_shard(outgoing), _emit_results, _RESULT_SCHEMA),
        "tastes",
    )
    return (
        results.where("taste IS NOT NULL").selectExpr("id AS cliente_id", "taste"),
        results.where("taste IS NULL").selectExpr("id AS producto_id", "shares"),
    )


def _map_blocks(
    messages: DataFrame, step: Callable[[_Block], Iterator[pa.RecordBatch]], ddl: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block_messages in groupby(
            _unpack_messages(batches), lambda parcel: parcel.block
        ):
            yield from step(_Block(block_messages))

    return messages.mapInArrow(process_partition, ddl)


class _Block:
    """A block's in-memory customer state. The remaining messages are streamed through `parcels`."""

    def __init__(self, messages: Iterator[_BlockMessage]) -> None:
        customer_chunks = []
        while (message := next(messages)).kind == _CUSTOMERS:
            customer_chunks.append(message)
        self.number = message.block
        self.parcels = chain([message], messages)
        self.ids = np.concatenate([chunk.ids for chunk in customer_chunks])
        self.leanings = np.hstack([chunk.weights for chunk in customer_chunks])
        self.fits = np.zeros(self.leanings.shape)
        self.is_judged = np.zeros(len(self.ids), bool)

    def answers(self) -> Iterator[_BlockMessage]:
        """Yield each shard's sums over all blocks, merged with this block's purchases in it."""
        for aggregated, local in batched(self.parcels, 2):
            yield aggregated._replace(sizes=local.sizes, buyers=local.buyers)

    def judge(self, parcel: _BlockMessage, totals: np.ndarray) -> None:
        """Add the per-cluster log-likelihood of a message's purchases to their buyers' scores."""
        if parcel.kind == _UNNAMED:
            return
        buyers = parcel.buyers.astype(np.intp)
        self.is_judged[buyers] = True
        global_share = (parcel.weights[0] + 1).repeat(parcel.sizes) / totals[0]
        for score, membership, counts, total in zip(
            self.fits, self.leanings, parcel.weights[1:], totals[1:]
        ):
            # Leave out the purchase's own weight so customers do not reinforce their assignment.
            leave_one_out = counts.repeat(parcel.sizes) - membership[buyers]
            np.add.at(
                score,
                buyers,
                np.log(_estimate_cluster_share(leave_one_out / total, global_share)),
            )

    def send(self, shard_messages: Iterable[_BlockMessage]) -> Iterator[pa.RecordBatch]:
        """Yield messages with the block's per-product sums, totals, purchases and memberships."""
        totals = np.zeros(len(self.leanings) + 1)
        for message in shard_messages:
            buyers, offsets = (
                message.buyers.astype(np.intp),
                message.sizes.cumsum() - message.sizes,
            )
            sums = [
                np.add.reduceat(membership[buyers], offsets)
                for membership in self.leanings
            ]
            weights = np.stack([message.sizes, *sums])
            totals += weights.sum(axis=1)
            yield _BlockMessage(*message[:3], False, message.ids, weights).as_row()
            yield _BlockMessage(
                *message[:3], True, sizes=message.sizes, buyers=message.buyers
            ).as_row()
        yield _BlockMessage(
            self.number, _TOTAL, 0, False, np.zeros(1, np.int64), totals
        ).as_row()
        for start in range(0, len(self.ids), PARCEL_CUSTOMERS):
            chunk = slice(start, start + PARCEL_CUSTOMERS)
            payload = self.ids[chunk], self.leanings[:, chunk]
            yield _BlockMessage(self.number, _CUSTOMERS, start, True, *payload).as_row()


def _run_first_pass(block: _Block) -> Iterator[pa.RecordBatch]:
    """Initialize memberships from pseudo-random scores and map buyer ids to block-local indices."""
    block.leanings, get_indices = (
        _scores_to_memberships(block.leanings),
        pd.Index(block.ids).get_indexer,
    )
    return block.send(
        [
            m._replace(buyers=get_indices(m.buyers).astype(np.int32))
            for m in block.parcels
        ]
    )


def _run_next_pass(block: _Block) -> Iterator[pa.RecordBatch]:
    """Update memberships. Customers with only null product ids have no score and are excluded."""
    totals = next(block.parcels).weights
    shard_messages = []
    for message in block.answers():
        block.judge(message, totals)
        sizes, buyers = message.sizes, message.buyers
        if message.kind == _UNNAMED:
            buyers = buyers[block.is_judged[buyers]]
            sizes = np.array([len(buyers)], np.int32)
        if len(buyers):
            shard_messages.append(
                message._replace(weights=np.empty(0), sizes=sizes, buyers=buyers)
            )
    block.leanings = _scores_to_memberships(block.fits)
    return block.send(shard_messages)


def _emit_results(block: _Block) -> Iterator[pa.RecordBatch]:
    """Yield shares for each product marked `is_first`, and each scored customer's best cluster."""
    totals = next(block.parcels).weights
    names = ["id", "taste", "shares"]
    products = []
    for message in block.answers():
        block.judge(message, totals)
        ids = message.ids[message.is_first]
        shares = message.weights[:, message.is_first] / totals
        shares[1:] = _estimate_cluster_share(shares[1:], shares[0])
        product_ids = pa.array(ids, mask=np.full(len(ids), message.kind == _UNNAMED))
        products.append(
            [product_ids, pa.nulls(len(ids), pa.int32()), _to_list_array(shares.T)]
        )
    yield from (pa.record_batch(columns, names) for columns in products)
    max_scores = block.fits.max(axis=0)
    assignments = np.zeros(len(block.ids), np.int32)
    for cluster_id, score in enumerate(block.fits):
        assignments[score == max_scores] = cluster_id
    null_shares = pa.nulls(block.is_judged.sum(), pa.list_(pa.float64()))
    yield pa.record_batch(
        [block.ids[block.is_judged], assignments[block.is_judged], null_shares], names
    )


def _pack_purchases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's purchases into one message per block, kind and shard."""
    if not (input_batches := list(batches)):
        return
    for routing_key, purchases in (
        pa.Table.from_batches(input_batches).to_pandas().groupby(_ROUTING_COLUMNS)
    ):
        products = purchases["product"].to_numpy()
        buyers = purchases["buyer"].to_numpy()
        ids, sizes = np.unique(products, return_counts=True)
        sorted_buyers = buyers[np.lexsort((buyers, products))]
        yield _BlockMessage(
            *routing_key, True, ids, sizes=sizes.astype(np.int32), buyers=sorted_buyers
        ).as_row()


def _build_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's message weights per shard, passing private messages through unchanged."""
    private, shards = [], defaultdict(list)
    for message in _unpack_messages(batches):
        (private if message.is_private else shards[message.kind, message.shelf]).append(
            message
        )
    return (
        message.as_row()
        for message in chain(private, *map(_sum_shard_weights, shards.values()))
    )


def _sum_shard_weights(shelf: list[_BlockMessage]) -> Iterator[_BlockMessage]:
    """Yield a shard's messages with their product weights replaced by the sums over all blocks."""
    # Sum in a deterministic order so that products with the same buyers tie exactly.
    shelf.sort(key=lambda parcel: parcel.block)
    ids = np.unique(np.concatenate([message.ids for message in shelf]))
    sums = np.zeros((len(shelf[0].weights), len(ids)))
    for message in shelf:
        sums[:, ids.searchsorted(message.ids)] += message.weights
    # Rotate the first block per shard so that each block emits a similar number of products.
    offset = shelf[0].shelf % len(shelf)
    is_unassigned = np.ones(len(ids), bool)
    for message in shelf[offset:] + shelf[:offset]:
        indices = ids.searchsorted(message.ids)
        yield message._replace(
            weights=sums[:, indices], is_first=is_unassigned[indices]
        )
        is_unassigned[indices] = False


def _scores_to_memberships(scores: np.ndarray) -> np.ndarray:
    """Convert scores in place to cluster memberships that sum to 1 per customer, using softmax.

    Scores are standardized first. Otherwise a heavy buyer would be locked into one cluster before
    the clusters become meaningful.
    """
    scores -= scores.mean(axis=0)
    scores *= SHARPNESS / (
        np.sqrt(sum(score**2 for score in scores) / len(scores)) + 1e-9
    )
    exp_scores = np.exp(scores, out=scores)
    return np.divide(exp_scores, exp_scores.sum(axis=0), out=exp_scores)


def _estimate_cluster_share(
    cluster_share: np.ndarray, global_share: np.ndarray
) -> np.ndarray:
    """Smooth a product's share within a cluster towards its global share."""
    return (cluster_share + SMOOTHING * global_share) / (1 + SMOOTHING)


def _unpack_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockMessage]:
    """Deserialize rows into messages. Data is copied so a message does not retain its batch."""
    for batch in batches:
        for cells in zip(*batch.select(_BlockMessage._fields).columns):
            list_fields = zip(_BlockMessage._fields[4:], cells[4:])
            arrays = {
                name: np.array(cell.values)
                for name, cell in list_fields
                if cell.is_valid
            }
            message = _BlockMessage(*(cell.as_py() for cell in cells[:4]), **arrays)
            yield message._replace(
                weights=message.weights.reshape(-1, max(len(message.ids), 1))
            )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matrix.ravel())
