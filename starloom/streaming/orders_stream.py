"""Order records of both channels as restartable micro-batches into the star tables.

Landed order files arrive in a landing folder per channel (ML order records,
Shopee order details). Each is read as a file stream with its explicit schema;
every micro-batch runs the same channel load as a batch run, with the side
tables (shipments, list pages, settlements) read whole inside the batch, and
commits its table versions together with the batch id in one publish. A batch
that Spark replays after a failure finds its id already published and is
skipped, so the end state matches a batch load. There is no watermark: a late
correction to an old order still applies.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.channels import ML, SHOPEE, ChannelSpec
from starloom.plans.loads import ORDER_AUDIT, commit, stage_channels
from starloom.plans.warehouse import Warehouse
from starloom.schemas import landed_schema
from starloom.sources.landed import BatchLanded

log = logging.getLogger(__name__)

# The streamed table of each channel.
STREAMED = [(ML, "ml_order_records"), (SHOPEE, "shopee_order_details")]


def _batch_loader(wh: Warehouse, spec: ChannelSpec, table: str, side_tables_dir: str):
    mark = f"stream:{table}"

    def load(batch: DataFrame, batch_id: int) -> None:
        done = wh.mark(mark)
        if done is not None and int(done) >= batch_id:
            log.info("batch %d of %s already committed; skipped", batch_id, table)
            return
        landed = BatchLanded(batch.sparkSession, side_tables_dir, {table: batch})
        txn = wh.begin()
        stage_channels(txn, [spec], landed)
        txn.marks[mark] = str(batch_id)
        commit(txn, ORDER_AUDIT)

    return load


def stream_orders(
    spark: SparkSession,
    wh: Warehouse,
    landing: dict[str, str],
    side_tables_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Process every landed file available now, channel by channel, resuming from the checkpoints.

    ``landing`` maps a streamed table name to its landing folder. Every batch costs a load, so runs over many files that
    landed together should take more of them at once; None takes all that are there.
    """
    wh.after_stop = True  # a checkpoint has one run at a time, so an unfinished entry is a stopped run's
    for spec, table in STREAMED:
        if table not in landing:
            continue
        files = spark.readStream.schema(landed_schema(table))
        if max_files_per_trigger is not None:
            files = files.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = files.parquet(landing[table])
        query = (
            stream.writeStream.foreachBatch(_batch_loader(wh, spec, table, side_tables_dir))
            .option("checkpointLocation", f"{checkpoint_dir}/{table}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream of {table} failed") from query.exception()
