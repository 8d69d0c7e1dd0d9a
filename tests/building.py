"""Helpers for building small test datasets. All hashes, addresses and logs are synthetic."""

import datetime as dt
import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sealbook.schemas import SCHEMAS

EPOCH = dt.datetime(2025, 3, 1, tzinfo=dt.UTC)
EPOCH_MS = int(EPOCH.timestamp()) * 1000
MAX_UINT64 = 2**64 - 1

# Make Spark plan small data as if it were large: multiple partitions and no broadcast joins.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_arrow_table(table_name, records):
    """Build an Arrow table from records using the declared schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    records = [
        {
            key: Decimal(v) if key in decimal_columns and v is not None else v
            for key, v in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(records, schema)


def write_table_file(data_dir, table_name, rows):
    """Append one Parquet file to a table, from records or an Arrow table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")


def make_data_folder(path, **tables):
    """Create a data folder with the given records per table. All other tables are empty."""
    for table_name in SCHEMAS:
        write_table_file(path, table_name, tables.get(table_name, []))
    return str(path)


def make_dataframe(spark, table_name, records):
    return spark.createDataFrame(
        make_arrow_table(table_name, records), SCHEMAS[table_name]
    )


def word(number):
    """Encode an integer as an ABI word: 64 hex digits in two's complement."""
    return f"{number % 2**256:064x}"


def make_hash(number):
    return "0x" + word(number)


def address(number):
    return f"0x{0xAB << 152 | number:040x}"


def config(event_name, parameters, chain="protocol", start_block=0):
    return {
        "event_name": event_name,
        "chain": chain,
        "topic0": "0x" + event_name.encode().hex().ljust(64, "0"),
        "signature": f"{event_name}({parameters})",
        "start_block": start_block,
    }


def make_log(event_config, block_number, log_index, *values, **overrides):
    """Build a raw log for `event_config` by ABI-encoding `values`, given in signature order."""
    parameters = [
        part.split()
        for part in event_config["signature"][:-1].partition("(")[2].split(",")
        if part
    ]
    heads, topics, tail = [], [], ""
    head_bytes = 32 * sum("indexed" not in tokens for tokens in parameters)
    for tokens, value in zip(parameters, values, strict=True):
        if tokens[-2] in ("string", "bytes"):
            content = value.encode() if isinstance(value, str) else value
            heads.append(word(head_bytes + len(tail) // 2))
            tail += word(len(content)) + (content + bytes(-len(content) % 32)).hex()
        else:
            encoded = word(int(value, 16) if isinstance(value, str) else value)
            (topics if "indexed" in tokens else heads).append(encoded)
    return {
        "chain": event_config["chain"],
        "block_number": block_number,
        "log_index": log_index,
        "hash": make_hash(block_number * 1000 + log_index),
        "address": address(1),
        "topic0": event_config["topic0"],
        **{f"topic{index}": "0x" + topic for index, topic in enumerate(topics, 1)},
        "data": "0x" + "".join(heads) + tail,
        "seen_at": EPOCH,
        **overrides,
    }


def fetched(batch_id, row_no, event_name, *fields):
    """Build an `event_batches` row from (name, dtype, val) field tuples."""
    return {
        "batch_id": batch_id,
        "row_no": row_no,
        "event_name": event_name,
        "fetched_at": EPOCH,
        "fields": [
            field and dict(zip(("name", "dtype", "val"), field)) for field in fields
        ],
    }
