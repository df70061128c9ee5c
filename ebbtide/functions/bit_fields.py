"""Lossless bit packing of several small values into one bigint.

Spark uses eight bytes per column in a sort, hash table or shuffle, even for a boolean.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL type -> (bit width, SQL template to encode as a number, SQL template to decode).
_FIELD_ENCODINGS = {
    "boolean": (2, "{}", "boolean({})"),
    "smallint": (17, "{}", "smallint({})"),
    "int": (33, "{}", "int({})"),
    "date": (23, "unix_date({})", "date_from_unix_date(int({}))"),
}


def pack(dtypes: Mapping[str, str]) -> Column:
    """Pack the columns in ``dtypes`` into one bigint. Supports dates up to the year 9999."""
    parts, offset = [], 0
    for name, dtype in dtypes.items():
        bits, encode_sql, _ = _FIELD_ENCODINGS[dtype]
        field = f"coalesce(bigint({encode_sql.format(name)}) + {2 ** (bits - 1)}L, 0L)"
        parts.append(f"shiftleft({field}, {offset})")
        offset += bits
    if offset > 64:
        raise ValueError(f"{', '.join(dtypes)} do not fit into one bigint")
    return F.expr(" | ".join(parts))


def unpack(packed_column: str, dtypes: Mapping[str, str]) -> dict[str, Column]:
    """Decode a column produced by ``pack`` into its original columns, keyed by name."""
    columns, offset = {}, 0
    for name, dtype in dtypes.items():
        bits, _, decode_sql = _FIELD_ENCODINGS[dtype]
        field = f"(shiftright({packed_column}, {offset}) & {2**bits - 1}L)"
        columns[name] = F.expr(
            decode_sql.format(f"if({field} = 0, NULL, {field} - {2 ** (bits - 1)}L)")
        )
        offset += bits
    return columns
