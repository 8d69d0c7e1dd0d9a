"""Pack hex-encoded hashes and addresses as binary to reduce shuffle size.

They make up most of each row, and Spark's default shuffle codec cannot compress hex digits.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from sealbook.functions.names import quote_identifier

# The first byte of a packed value tags the format of the original string.
_OTHER = "X'00'"
_PREFIXED = "X'01'"
_BARE = "X'02'"

# Java's regex engine matches an explicit character list about twice as fast as two ranges.
_HEX_DIGIT = "[0123456789abcdef]"


def apply_with_packed_hex(
    operation: Callable[..., DataFrame], *dfs: DataFrame, keep: Collection[str] = ()
) -> DataFrame:
    """Apply `operation(*dfs)` with lowercase hex strings packed to half their size.

    Packing is lossless for any string, and packed values are equal if and only if the originals
    are. Sort order is preserved only within a format: `0x`-prefixed hex, bare hex, or other text.
    Use `keep` to exclude string columns that the operation renames, sorts by or inspects.
    """
    packed_cols = {
        name for df in dfs for name, dtype in df.dtypes if dtype == "string"
    } - set(keep)

    def convert_columns(
        df: DataFrame, source_type: str, convert: Callable[[str], str]
    ) -> DataFrame:
        columns = (
            (quote_identifier(name), name in packed_cols and dtype == source_type)
            for name, dtype in df.dtypes
        )
        return df.selectExpr(
            *(
                f"{convert(col)} AS {col}" if should_convert else col
                for col, should_convert in columns
            )
        )

    result = operation(*(convert_columns(df, "string", _pack_hex_sql) for df in dfs))
    return convert_columns(result, "binary", _unpack_hex_sql)


def _pack_hex_sql(text: str) -> str:
    def is_hex_sql(prefix: str) -> str:
        return rf"octet_length({text}) % 2 = 0 AND {text} RLIKE r'^{prefix}{_HEX_DIGIT}*\z'"

    digits = f"string(substr(binary({text}), 3))"
    return f"""CASE WHEN {is_hex_sql("0x")} THEN concat({_PREFIXED}, unhex({digits}))
                    WHEN {is_hex_sql("")} THEN concat({_BARE}, unhex({text}))
                    ELSE concat({_OTHER}, binary({text})) END"""


def _unpack_hex_sql(value: str) -> str:
    payload = f"substr({value}, 2)"
    return f"""CASE substr({value}, 1, 1) WHEN {_PREFIXED} THEN concat('0x', lower(hex({payload})))
                                          WHEN {_BARE} THEN lower(hex({payload}))
                                          ELSE string({payload}) END"""
