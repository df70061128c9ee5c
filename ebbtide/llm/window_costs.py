"""Compute the cost in bits of each byte window in a corpus under a sharded context-mixing model.

The number of long contexts grows with the corpus, so they are partitioned into as many shards as
needed, each with its own task-local hash table. Short-context counts are broadcast. The shards
train the mixer online in parallel, and their parameters are averaged. Each shard then scores its
own windows, so the full model is never materialized in one place.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbtide.llm.context_mixing import (
    Mixer,
    MixingSettings,
    compute_bit_contexts,
    build_context_windows,
)
from ebbtide.llm.texts import Texts
from ebbtide.session import checkpoint

# Number of rows a task buffers across chunks before pre-aggregating them.
_MAX_BUFFERED_WINDOWS = 1 << 21


def compute_window_costs(texts: DataFrame, settings: MixingSettings) -> DataFrame:
    """Return each distinct ``window`` of the binary ``text`` column with its cost in ``bits``.

    ``held_out`` rows affect neither training nor the shard layout.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_windows(batches, settings.history)

    windows = checkpoint(
        texts.select("held_out", "text")
        .mapInArrow(count_partition, "window long, count long")
        .groupBy("window")
        .agg(F.sum("count").alias("count"))
    )
    is_train = F.col("count") > 0
    n_windows, n_train_windows = windows.select(
        F.count("*"), F.count_if(is_train)
    ).first()
    n_shards = n_train_windows // settings.shard_windows + 1
    # Co-locate windows that differ only in their first and last byte (at most 65,536 per key).
    inner_bytes = F.shiftright(
        F.col("window").bitwiseAND((1 << 8 * settings.history) - 1), 8
    )
    windows = windows.withColumn(
        "shard", F.pmod(F.xxhash64(inner_bytes), F.lit(n_shards))
    )
    shards = _group_by_shard(windows.filter(is_train), n_shards)
    short_counts = texts.sparkSession.sparkContext.broadcast(
        _count_short_contexts(shards, settings)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        train_windows, counts = _get_training_windows(shard)
        mixer = Mixer(
            _build_shard_table(short_counts.value, train_windows, counts, settings),
            settings,
        )
        mixer.learn(train_windows, counts)
        return pa.table(
            {"weight": [float(counts.sum())], "parameters": [mixer.parameters]}
        )

    parameters = _average_parameters(
        shards.applyInArrow(train_shard, "weight double, parameters array<float>")
    )

    def score_shard(shard: pa.Table) -> pa.Table:
        table = _build_shard_table(
            short_counts.value, *_get_training_windows(shard), settings
        )
        windows_to_score = shard["window"].filter(shard["is_priced"])
        bits = Mixer(table, settings, parameters).costs(
            windows_to_score.to_numpy().view(np.uint64)
        )
        return pa.table({"window": windows_to_score, "bits": bits.astype(np.float32)})

    # When most windows are held out, replicate each shard to spread the scoring across tasks.
    n_replicas = n_windows // (4 * n_shards * settings.shard_windows) + 1
    replicas = _group_by_shard(
        _replicate_windows(windows, n_replicas), n_shards * n_replicas
    )
    return replicas.applyInArrow(score_shard, "window long, bits float")


def _group_by_shard(windows: DataFrame, n_shards: int) -> GroupedData:
    with_shard_id = windows.withColumn("shard", F.col("shard").cast("int"))
    return with_shard_id.repartitionById(n_shards, "shard").groupBy("shard")


def _replicate_windows(windows: DataFrame, n_replicas: int) -> DataFrame:
    """Copy training windows to all shard replicas; ``is_priced`` marks the one copy to score."""
    scoring_replica = F.pmod(F.hash("window"), F.lit(n_replicas))
    all_replicas = F.sequence(F.lit(0), F.lit(n_replicas - 1))
    replica = F.explode(
        F.when(F.col("count") > 0, all_replicas).otherwise(F.array(scoring_replica))
    )
    return windows.withColumn("copy", replica).select(
        "window",
        "count",
        (F.col("copy") == scoring_replica).alias("is_priced"),
        (F.col("shard") * n_replicas + F.col("copy")).alias("shard"),
    )


def _average_parameters(shard_parameters: DataFrame) -> np.ndarray | None:
    """Return the weighted mean of the shards' parameters, or None if no shard was trained."""
    means = (
        shard_parameters.select(
            "weight", F.posexplode("parameters").alias("place", "value")
        )
        .groupBy("place")
        .agg(F.expr("sum(weight * value) / sum(weight) AS value"))
        .toArrow()
    )
    return means.sort_by("place")["value"].to_numpy() if len(means) else None


def _count_short_contexts(shards: GroupedData, settings: MixingSettings) -> np.ndarray:
    """Build the count table for short contexts only, collecting at most one row per counter."""
    table = np.zeros((2, 1 << settings.table_bits), np.float32)
    n_counters = table.size
    short_orders = set(settings.orders) - settings.long_orders

    def count_shard(shard: pa.Table) -> pa.Table:
        totals = np.zeros(n_counters, np.int64)
        _count_bits(totals, *_get_training_windows(shard), settings, short_orders)
        nonzero = np.flatnonzero(totals)
        return pa.table({"counter": nonzero.astype(np.int32), "total": totals[nonzero]})

    totals = (
        shards.applyInArrow(count_shard, "counter int, total long")
        .groupBy("counter")
        .agg(F.sum("total").cast("float").alias("total"))
        .toArrow()
    )
    table.ravel()[totals["counter"].to_numpy()] = totals["total"].to_numpy()
    return table


def _build_shard_table(
    short_counts: np.ndarray,
    windows: np.ndarray,
    counts: np.ndarray,
    settings: MixingSettings,
) -> np.ndarray:
    table = short_counts.copy()
    _count_bits(table.ravel(), windows, counts, settings, settings.long_orders)
    return table


def _count_bits(
    counters: np.ndarray,
    windows: np.ndarray,
    counts: np.ndarray,
    settings: MixingSettings,
    orders: Collection[int],
) -> None:
    """Add the windows' 0 and 1 bit counts to ``counters`` in place, for the given context orders."""
    batch_size = 1 << 14
    for start in range(0, len(windows), batch_size):
        bits, _, slots = compute_bit_contexts(
            windows[start : start + batch_size], settings
        )
        increments = np.repeat(
            counts[start : start + batch_size].astype(counters.dtype), 8
        )
        for order, order_slots in zip(settings.orders, slots):
            if order in orders:
                np.add.at(
                    counters, bits << settings.table_bits | order_slots, increments
                )


def _get_training_windows(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's training windows and their counts in deterministic order."""
    rows = shard.filter(pc.greater(shard["count"], 0)).sort_by("window")
    return rows["window"].to_numpy().view(np.uint64), rows["count"].to_numpy()


def _count_windows(
    batches: Iterator[pa.RecordBatch], history: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for all windows; occurrences in held-out texts count as 0."""

    def sum_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            "window", use_threads=False
        )
        sums = groups.aggregate([("count", "sum")])
        return pa.table(
            {"window": sums["window"], "count": sums["count_sum"]}
        ).to_batches()

    buffer = []
    for batch in batches:
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        for row_slice, texts in Texts.of(batch["text"]).chunks():
            chunk_windows, offsets = build_context_windows(texts.lowered(), history)
            is_train = np.repeat(~held_out[row_slice], np.diff(offsets))
            for weight, subset in (
                (1, chunk_windows[is_train]),
                (0, chunk_windows[~is_train]),
            ):
                windows, counts = np.unique(subset.view(np.int64), return_counts=True)
                buffer.append(
                    pa.record_batch({"window": windows, "count": weight * counts})
                )
            if sum(map(len, buffer)) >= _MAX_BUFFERED_WINDOWS:
                yield from sum_counts(buffer)
                buffer = []
    if buffer:
        yield from sum_counts(buffer)
