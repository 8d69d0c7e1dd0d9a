"""The end-to-end pipeline as a single batch job, intended to run on a schedule."""

from pyspark.sql import DataFrame, SparkSession

from sealbook.decoding.configs import read_configs
from sealbook.jobs import job
from sealbook.plans.commitments.upkeep import read_current_preconfs, update_views
from sealbook.plans.ingest.events import (
    get_event_watermarks,
    load_events,
    raise_if_failed,
)
from sealbook.plans.ingest.l1 import fetch_promised_transactions
from sealbook.plans.ingest.stored import import_tables
from sealbook.plans.staking.correction import update_corrected_stakes
from sealbook.schemas import LOGS, OPENED_V1, OPENED_V2, STORED_TABLES, TRANSACTIONS
from sealbook.sources.tables import read_tables
from sealbook.store import Store


@job
def logs_to_preconf_txs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update `preconf_txs` from the stored tables and the newly landed logs.

    The stages are: correct the stakers, load the events, look up the L1 transactions that they
    reference, and update both derived tables. Each stage derives its pending work from the
    store, so a run that was interrupted at any point can be resumed by rerunning the job.
    """
    store = Store(spark, store_dir)
    configs = read_configs(spark, data_dir)
    logs, transactions = read_tables(spark, data_dir, LOGS, TRANSACTIONS)
    import_tables(store, data_dir, STORED_TABLES)

    update_corrected_stakes(store)
    raise_if_failed(
        load_events(
            store, logs, transactions, configs, get_event_watermarks(store, configs)
        )
    )
    fetch_promised_transactions(
        store, store.rows(OPENED_V1), store.rows(OPENED_V2), transactions
    )
    update_views(store)
    return read_current_preconfs(store)
