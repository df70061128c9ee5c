"""Strict validation and parsing of individual CSV lines.

``from_csv`` silently repairs stray and unclosed quotes, but deliveries containing them must be
rejected. The patterns use possessive quantifiers to run in linear time on lines of any length.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Check that the line is well formed, non-empty and has exactly ``count`` fields."""
    return (line != "") & line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z"
    )


def is_header(line: Column, names: Sequence[str]) -> Column:
    """Check that the line's fields, quoted or not, exactly match ``names``."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in map(re.escape, names))
    return line.rlike(rf"\A{header_pattern}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of fields, preserving their quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones. An unquoted empty field becomes null."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
