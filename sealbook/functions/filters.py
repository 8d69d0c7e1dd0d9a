"""Build SQL predicates from literal values so they can be pushed down to the Parquet scan."""

from collections.abc import Sequence


def text_literal(value: str) -> str:
    """Build a SQL string constant, hex-encoded to avoid escaping."""
    return f"string(X'{value.encode().hex()}')"


def any_of(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree to avoid a stack overflow on large inputs."""
    if len(conditions) < 2:
        return f"({conditions[0]})" if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"
