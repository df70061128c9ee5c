"""Encode several columns as a single numeric sort key.

Taking the maximum of a struct makes Spark sort all rows both before and after the shuffle.
``max_by`` over a fixed-width number uses hash aggregation instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SQL type -> (SQL template for an order-preserving integer, bound on its magnitude).
_NUMERIC_ENCODINGS = {
    "boolean": ("{}", 2),
    "smallint": ("{}", 2**15 + 1),
    "int": ("{}", 2**31 + 1),
    "date": ("unix_date({})", 3_000_000),
    "decimal(18,4)": ("{} * 10000", 10**18),
}


def build_sort_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a numeric key that sorts like a struct of ``columns``, for dates up to the year 9999.

    Nulls sort first in each column, and the key itself is never null.
    """
    dtypes = dict(df.dtypes)
    # Decimal arithmetic is slow, so pack as many columns as possible into each bigint.
    words: list[tuple[str, int]] = []
    for name in columns:
        if dtypes[name] not in _NUMERIC_ENCODINGS:
            raise TypeError(
                f"{name} is {dtypes[name]}, and not one of {', '.join(_NUMERIC_ENCODINGS)}"
            )
        encode_sql, bound = _NUMERIC_ENCODINGS[dtypes[name]]
        word, span = (
            f"coalesce(bigint({encode_sql.format(name)}), {-bound}L)",
            2 * bound,
        )
        if words and words[-1][1] * span < 2**63:
            high_word, high_span = words.pop()
            word, span = f"({high_word} * {span}L + {word})", high_span * span
        words.append((word, span))
    if math.prod(span for _, span in words) >= 10**38:
        raise ValueError(f"{', '.join(columns)} do not fit into one decimal")
    key, _ = words[0]
    for word, span in words[1:]:
        key = f"({key} * {span}BD + {word})"
    return F.expr(key)
