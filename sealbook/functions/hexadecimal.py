"""Column expressions for hex-encoded hashes and bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepend_hex_prefix(text: Column) -> Column:
    """Prepend `0x`, even if already present. Nulls are preserved."""
    return F.concat(F.lit("0x"), text)


def ensure_hex_prefix(text: Column) -> Column:
    """Prepend `0x` unless already present (case-sensitive). Nulls are preserved."""
    return F.when(text.startswith("0x"), text).otherwise(prepend_hex_prefix(text))


def clean_hash(text: Column) -> Column:
    """Normalize a hash to its on-chain format: trimmed, lowercase and `0x`-prefixed."""
    return ensure_hex_prefix(F.lower(F.trim(text)))


def hex_to_bytes(text: Column) -> Column:
    """Decode a `0x`-prefixed, even-length hex string to bytes; null for any other input."""
    has_valid_format = text.startswith("0x") & (F.octet_length(text) % 2 == 0)
    # Slicing binary takes constant time per byte; slicing a string must count characters first.
    digits = F.substr(text.cast("binary"), F.lit(3)).cast("string")
    return F.when(has_valid_format, F.unhex(digits))


def bytes_to_hex(content: Column) -> Column:
    """Encode bytes as a `0x`-prefixed lowercase hex string."""
    return prepend_hex_prefix(F.lower(F.hex(content)))


def bytes_to_text(content: Column) -> Column:
    """Decode bytes as UTF-8; null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))
