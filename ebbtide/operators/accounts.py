"""Apply per-account transformations with a single shuffle while handling data skew."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide import defaults

ROWS_PER_TASK = 200_000

# Target number of sampled rows for every ``rows_per_task`` input rows.
_SAMPLES_PER_TASK = 200


def per_account(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    rows_per_task: int = ROWS_PER_TASK,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` separately to regular and skewed accounts in stored or checkpointed data.

    Regular accounts are repartitioned by ``msno``, so aggregations and windows keyed on it need no
    further shuffle. Skewed accounts (at least half of ``rows_per_task``) are not repartitioned, so
    ``transform`` can pre-aggregate them before shuffling. The results are unioned, so cross-account
    totals must be summed afterwards. Skew is estimated from a sample, but every row takes exactly
    one path. If ``df`` is expensive to compute, pass its stored ``source`` to sample instead.
    """
    account_hash = F.xxhash64("msno")
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    is_skewed = F.col("count") >= rows_per_task * fraction / 2
    n_sampled, skewed_keys = (
        (df if source is None else source)
        .select("msno")
        .sample(fraction=fraction, seed=defaults.SEED)
        .groupBy(account_hash.alias("account"))
        .count()
        .agg(F.sum("count"), F.collect_list(F.when(is_skewed, F.col("account"))))
        .first()
    )
    regular_rows = df.filter(~account_hash.isin(skewed_keys)) if skewed_keys else df
    n_tasks = math.ceil((n_sampled or 0) / fraction / rows_per_task)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    result = transform(regular_rows.repartition(max(n_tasks, parallelism), "msno"))
    return (
        result.unionByName(transform(df.filter(account_hash.isin(skewed_keys))))
        if skewed_keys
        else result
    )
