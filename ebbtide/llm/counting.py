"""Compute the corpus-wide frequency of each document's words or shingles.

Exploding the documents and joining them with their counts would shuffle one row per occurrence and
send all occurrences of a hot key to one task. Instead, documents are hash-partitioned into blocks
of bounded size, and each key is assigned to a reducer (the ``owner`` column). Each block
pre-aggregates its keys and sends one request per reducer. The reducer sums the counts and responds
with the totals in request order, so keys are shuffled in only one direction and even the hottest
key costs one entry per block. The same exchange looks up values from a table of any size.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbtide.llm.corpus import estimate_num_partitions, get_shuffle_partitions
from ebbtide.llm.ragged import from_lists, run_offsets, to_lists
from ebbtide.llm.texts import salted_hash
from ebbtide.operators.frames import union_by_name

# Each task processes several blocks, holding one in memory at a time.
BLOCK_BYTES = 12 << 20
_BLOCKS_PER_TASK = 20


class BlockKeyCounts(Protocol):
    """A block's distinct keys and counts, sorted by reducer and independent of input row order."""

    owners: np.ndarray
    keys: pa.Array
    counts: np.ndarray

    def result(self, totals: np.ndarray, n_credited: int) -> pa.Table:
        """Build the block's output from the corpus-wide count of each key.

        Summed over all blocks, ``n_credited`` equals the number of keys with a nonzero count.
        """


class Lookup(NamedTuple):
    """A lookup ``table`` of bigint keys and float values, with a function to select a block's keys.

    ``wanted`` returns the distinct keys a block needs, all of which must exist in the table.
    ``BlockKeyCounts.result`` then receives a third argument: a function that maps exactly those
    keys, in any order, to their values.
    """

    table: DataFrame
    wanted: Callable[[pa.Table], np.ndarray]


def map_with_corpus_counts(
    texts_df: DataFrame,
    count_keys: Callable[[pa.Table, int], BlockKeyCounts],
    key_type: str,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Call ``count_keys(rows, n_reducers)`` per block and return the ``result`` of every block."""
    min_tasks = get_shuffle_partitions(texts_df.sparkSession)
    n_blocks = estimate_num_partitions(texts_df, block_bytes, min_tasks)
    n_tasks = max(min_tasks, n_blocks // _BLOCKS_PER_TASK)

    def build_requests(group_key: tuple, rows: pa.Table) -> pa.Table:
        local_counts = count_keys(rows, n_blocks)
        offsets = run_offsets(local_counts.owners)
        return pa.table(
            {
                "block": pa.repeat(group_key[0], len(offsets) - 1),
                "owner": local_counts.owners[offsets[:-1]].astype(np.int32),
                "keys": to_lists(local_counts.keys, offsets),
                "counts": to_lists(local_counts.counts, offsets),
            }
        )

    def finalize_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("owner")
        totals, _ = from_lists(responses["totals"])
        n_credited = pc.sum(responses["n_credited"], min_count=0).as_py()
        build_result = partial(
            count_keys(rows, n_blocks).result, totals.to_numpy(), n_credited
        )
        if "values" not in responses.column_names:
            return build_result()
        values, _ = from_lists(responses["values"])
        return build_result(
            lambda keys: values.to_numpy()[
                np.argsort(_argsort_by_partition(keys, n_blocks))
            ]
        )

    def partition_and_group(df: DataFrame, id_column: str) -> GroupedData:
        return df.repartitionById(n_tasks, id_column).groupBy(id_column)

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = partition_and_group(texts_df.withColumn("block", block_id), "block")
    requests_df = blocks.applyInArrow(
        build_requests,
        f"block int, owner int, keys array<{key_type}>, counts array<long>",
    )
    responses_df = partition_and_group(requests_df, "owner").applyInArrow(
        _aggregate_key_counts,
        "block int, owner int, totals array<long>, n_credited long",
    )
    if lookup is not None:
        responses_df = union_by_name(
            [
                responses_df,
                _lookup_block_values(lookup, blocks, n_blocks, partition_and_group),
            ]
        )
    return blocks.cogroup(partition_and_group(responses_df, "block")).applyInArrow(
        finalize_block, schema
    )


def _lookup_block_values(
    lookup: Lookup,
    blocks: GroupedData,
    n_reducers: int,
    partition_and_group: Callable[[DataFrame, str], GroupedData],
) -> DataFrame:
    """Return the ``values`` of the requested keys, with one row per block and reducer."""
    lookup_df, get_keys = lookup

    def build_requests(group_key: tuple, rows: pa.Table) -> pa.Table:
        keys = get_keys(rows)
        keys = keys[_argsort_by_partition(keys, n_reducers)]
        reducer_ids = _hash_partition_keys(keys, n_reducers)
        offsets = run_offsets(reducer_ids)
        return pa.table(
            {
                "block": pa.repeat(group_key[0], len(offsets) - 1),
                "owner": reducer_ids[offsets[:-1]],
                "keys": to_lists(keys, offsets),
            }
        )

    def assign_reducers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "owner",
                pa.array(_hash_partition_keys(batch["key"].to_numpy(), n_reducers)),
            )

    requests_df = blocks.applyInArrow(
        build_requests, "block int, owner int, keys array<long>"
    )
    entries_df = lookup_df.toDF("key", "value").mapInArrow(
        assign_reducers, "key long, value float, owner int"
    )
    return (
        partition_and_group(requests_df, "owner")
        .cogroup(partition_and_group(entries_df, "owner"))
        .applyInArrow(_look_up, "block int, owner int, values array<float>")
    )


def _hash_partition_keys(keys: np.ndarray, n_reducers: int) -> np.ndarray:
    return (salted_hash(keys.view(np.uint64), 0) % n_reducers).astype(np.int32)


def _argsort_by_partition(keys: np.ndarray, n_reducers: int) -> np.ndarray:
    key_order = np.argsort(keys)
    return key_order[
        np.argsort(_hash_partition_keys(keys[key_order], n_reducers), kind="stable")
    ]


def _look_up(questions: pa.Table, entries: pa.Table) -> pa.Table:
    keys, offsets = from_lists(questions["keys"])
    values = entries["value"].take(pc.index_in(keys, entries["key"])).combine_chunks()
    if values.null_count:
        raise KeyError(
            "a block wants a key that the table lacks; did the input change?"
        )
    return questions.select(["block", "owner"]).append_column(
        "values", to_lists(values, offsets)
    )


def _aggregate_key_counts(questions: pa.Table) -> pa.Table:
    keys, offsets = from_lists(questions["keys"])
    counts, _ = from_lists(questions["counts"])
    # Most keys are distinct, so sorting uses a fraction of the memory of a hash table.
    key_ranks = pc.rank(keys, tiebreaker="dense").to_numpy().view(np.int64)
    totals = np.zeros(key_ranks.max() + 1, np.int64)
    np.add.at(totals, key_ranks, counts.to_numpy())
    n_credited = np.zeros(len(questions), np.int64)
    # Always credit the distinct key count to the lowest block ID so recomputation is deterministic.
    n_credited[questions["block"].to_numpy().argmin()] = np.count_nonzero(totals)
    return pa.table(
        {
            "block": questions["block"],
            "owner": questions["owner"],
            "totals": to_lists(totals[key_ranks], offsets),
            "n_credited": n_credited,
        }
    )
