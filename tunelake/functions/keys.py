"""Engine-independent surrogate keys derived from natural keys, plus row hashes and table checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    isnull,
    lit,
    md5,
    when,
    xxhash64,
)

# Key format: values are joined with the separator, and nulls are replaced with the marker.
# Keys already stored in a warehouse depend on both.
SEPARATOR = "-"
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*key_cols: Column) -> Column:
    """Return the lowercase hex MD5 of the key columns, concatenated as strings."""
    string_cols = (coalesce(col.cast("string"), lit(NULL_MARKER)) for col in key_cols)
    return md5(concat_ws(SEPARATOR, *string_cols))


def coordinate_text(degrees: Column) -> Column:
    """Format degrees with exactly six decimals, because default formatting of doubles varies by engine."""
    normalized = F.round(degrees, 6) + 0.0
    return when(degrees.isNotNull(), format_string("%.6f", normalized))


def fingerprint(*col_names: str) -> list[Column]:
    """Return a row fingerprint as two 64-bit hashes. Rows that match under null-safe equality share it."""
    hash_inputs = [*col_names, *map(isnull, col_names)]
    return [
        xxhash64(lit(salt), *hash_inputs).alias(f"_fingerprint_{salt}")
        for salt in range(2)
    ]


def content_checksum(*col_names: str) -> Column:
    """Return an aggregate checksum that is independent of row order and partitioning."""
    # xxhash64 skips nulls, so without the null flags a value could shift to an adjacent column undetected.
    return F.sum(xxhash64(*col_names, *map(isnull, col_names)).cast("decimal(28, 0)"))
