"""Event configuration. To load a new event, just add a row to `event_configs`."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from sealbook.decoding import declarations
from sealbook.decoding.declarations import DeclaredParameter, InvalidDeclarationError
from sealbook.decoding.words import (
    COMPOSITE_KINDS,
    DATA_OFFSET,
    MAX_LOG_BYTES,
    VARIABLE_LENGTH_KINDS,
    WORD_BYTES,
    decode_value_sql,
)
from sealbook.functions.integers import UINT64
from sealbook.functions.names import normalize_name
from sealbook.operators.frames import collect_small
from sealbook.schemas import CONFIGS
from sealbook.sources.tables import read_table

log = logging.getLogger(__name__)

# Configs are maintained manually and broadcast to every task, so their count is capped.
MAX_CONFIGS = 10_000

# Spark column types for parameter kinds that are not stored as strings.
COLUMN_TYPES = {
    "uint32": "bigint",
    "uint64": UINT64,
    "int32": "bigint",
    "int64": "bigint",
    "bool": "boolean",
}

_INTEGER = re.compile(r"(?P<family>u?int)(?P<bits>\d*)")
_FIXED_BYTES = re.compile(r"bytes(?P<size>\d+)")


@dataclass(frozen=True)
class Parameter:
    """An event parameter, with its decoding kind and byte offset in the log's `words`.

    A `fixed` value is `size` bytes long. A composite value ends where the next dynamic value
    begins; `peers` holds the head offsets of all the event's dynamic parameters.
    """

    name: str
    declared_type: str
    kind: str
    offset: int
    size: int = WORD_BYTES
    peers: tuple[int, ...] = ()

    @property
    def text(self) -> str:
        """SQL expression that decodes this parameter from a well-formed log as a string."""
        peers_sql = f"array({', '.join(map(str, self.peers))})"
        return decode_value_sql(self.kind, self.offset, self.size, peers_sql)

    @property
    def typed(self) -> str:
        """SQL expression that decodes this parameter and casts it to its column type."""
        return f"CAST({self.text} AS {COLUMN_TYPES.get(self.kind, 'string')})"


@dataclass(frozen=True)
class EventConfig:
    """Configuration for an event on one chain, including its parameter layout.

    If the declaration cannot be parsed, `unreadable` holds the error and no logs are matched.
    """

    event_name: str
    chain: str
    topic0: str
    parameters: tuple[Parameter, ...] = ()
    start_block: int = 0
    unreadable: str | None = None

    @classmethod
    def parse(
        cls,
        event_name: str,
        chain: str,
        topic0: str,
        signature: str,
        start_block: int = 0,
    ) -> EventConfig:
        """Read a signature such as `Paid(indexed address who, uint256 amount)`."""
        config = cls(event_name, chain, topic0, start_block=start_block)
        return config._declared_by(declarations.from_signature, signature)

    @classmethod
    def from_inputs(
        cls, event_name: str, chain: str, topic0: str, inputs: str
    ) -> EventConfig:
        """Parse the JSON `inputs` of an event in a contract ABI."""
        return cls(event_name, chain, topic0)._declared_by(
            declarations.from_json, inputs
        )

    def _declared_by(
        self, parser: Callable[[str], list[DeclaredParameter]], text: str
    ) -> EventConfig:
        try:
            return replace(self, parameters=_build_parameter_layout(parser(text)))
        except InvalidDeclarationError as error:
            log.warning("%s is not loaded: %s", self.event_name, error)
            return replace(self, unreadable=str(error))

    @property
    def table_name(self) -> str:
        """Name of the table that stores this event."""
        return normalize_name(self.event_name)

    def parameter(self, name: str) -> Parameter | None:
        """Return the parameter with the given lowercase name, or None if not found."""
        return next((param for param in self.parameters if param.name == name), None)


def _build_parameter_layout(
    declared_params: Sequence[DeclaredParameter],
) -> tuple[Parameter, ...]:
    topic_offsets = iter(range(0, DATA_OFFSET, WORD_BYTES))
    data_offset = DATA_OFFSET
    parameters = []
    for name, param in zip(_deduplicate_names(declared_params), declared_params):
        kind, size = _resolve_kind_and_size(param)
        offset = next(topic_offsets, None) if param.indexed else data_offset
        if offset is None:
            raise InvalidDeclarationError("more than three parameters are indexed")
        if not param.indexed:
            data_offset = min(data_offset + max(size, WORD_BYTES), MAX_LOG_BYTES)
        parameters.append(Parameter(name, param.type, kind, offset, size))
    head_offsets = tuple(
        p.offset
        for p in parameters
        if p.kind in (*VARIABLE_LENGTH_KINDS, *COMPOSITE_KINDS)
    )
    return tuple(
        replace(p, peers=head_offsets) if p.kind in COMPOSITE_KINDS else p
        for p in parameters
    )


def _deduplicate_names(declared_params: Sequence[DeclaredParameter]) -> list[str]:
    """Lowercase the names, suffixing missing or duplicate ones with their index, e.g. `param_0`."""
    names: list[str] = []
    for index, param in enumerate(declared_params):
        name = normalize_name(param.name) or f"param_{index}"
        while name in names:
            name += f"_{index}"
        names.append(name)
    return names


def _resolve_kind_and_size(param: DeclaredParameter) -> tuple[str, int]:
    """Return a parameter's decoding kind and size in bytes.

    Integers are decoded as 32 or 64 bits; an overflow marks the log as malformed. Arrays and
    tuples are kept as raw bytes. For indexed arrays, tuples and strings, only a hash is available.
    """
    word_count = declarations.static_word_count(param.type)
    if int_match := _INTEGER.fullmatch(param.type):
        return (
            int_match["family"]
            + ("32" if int(int_match["bits"] or 256) <= 32 else "64"),
            WORD_BYTES,
        )
    if param.type in ("address", "bool"):
        return param.type, WORD_BYTES
    if bytes_match := _FIXED_BYTES.fullmatch(param.type):
        return "fixed", int(bytes_match["size"])
    if param.indexed:
        return "fixed", WORD_BYTES
    if word_count:
        return "fixed", min(word_count * WORD_BYTES, MAX_LOG_BYTES)
    if param.type in VARIABLE_LENGTH_KINDS:
        return param.type, WORD_BYTES
    return "list" if param.type.endswith("[]") else "nested", WORD_BYTES


def parse_configs(
    configs_df: DataFrame, only: Iterable[str] | None = None
) -> list[EventConfig]:
    """Parse config rows from `signature` or `inputs`, optionally limited to events in `only`."""
    selected_names = None if only is None else set(map(normalize_name, only))
    parse = (
        EventConfig.from_inputs if "inputs" in configs_df.columns else EventConfig.parse
    )
    configs = [
        parse(**row.asDict())
        for row in collect_small(configs_df, MAX_CONFIGS, "event configs")
        if selected_names is None or normalize_name(row.event_name) in selected_names
    ]
    if len({config.table_name for config in configs}) < len(configs):
        raise ValueError("two event configs would write to the same table")
    return sorted(configs, key=lambda config: config.table_name)


def read_configs(
    spark: SparkSession, data_dir: str, only: Iterable[str] | None = None
) -> list[EventConfig]:
    """Read event configs from `data_dir`, optionally limited to the events in `only`."""
    return parse_configs(read_table(spark, data_dir, CONFIGS), only)
