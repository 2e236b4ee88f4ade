"""ML campaign metric records as restartable micro-batches into the ad metrics table.

Each micro-batch maps its records to campaign rows (the last slot per day and
campaign wins, and later batches overwrite earlier ones), then decides the
account fallback against every campaign record landed so far. Those days are
kept as a small state table beside the warehouse, one folder per batch id
(rewritten whole on a replay), bounded by stores x days, so a batch never
rereads the landed history. A consolidated row written before campaign
records of its day arrived stays, as in repeated batch runs. Batch ids are
published with the data, so replays are skipped.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import ads
from starloom.plans.loads import commit, stage_ad_metrics
from starloom.plans.warehouse import Warehouse
from starloom.schemas import landed_schema
from starloom.session import written
from starloom.sources import ads as ads_src
from starloom.sources.landed import read_landed

log = logging.getLogger(__name__)

TABLE = "ad_metric_records"


def stream_ml_ads(
    spark: SparkSession,
    wh: Warehouse,
    landing_dir: str,
    side_tables_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> None:
    """Process every landed metric file available now, resuming from the checkpoint."""
    mark = f"stream:{TABLE}:ml"
    schema = landed_schema(TABLE)
    days_dir = f"{wh.root}/stream_state/{TABLE}-ml-days"

    def load(batch: DataFrame, batch_id: int) -> None:
        done = wh.mark(mark)
        if done is not None and int(done) >= batch_id:
            log.info("ads batch %d already committed; skipped", batch_id)
            return
        s = batch.sparkSession
        recs = written(batch.filter(F.col("channel_id") == 1), "ads-batch")
        ads.covered_days(recs).write.mode("overwrite").parquet(f"{days_dir}/batch={batch_id}")
        covered = (
            s.read.schema("store string, request_date date, batch bigint")
            .parquet(days_dir)
            .filter(F.col("batch") <= batch_id)
            .select("store", "request_date")
            .distinct()
        )
        campaigns = ads_src.scan_ml_ads(read_landed(s, side_tables_dir, "ad_campaigns"))
        metrics = ads.ml_ad_metrics(recs, campaigns)
        fallback = ads.account_fallback_for(read_landed(s, side_tables_dir, "ad_account_metrics"), covered)
        rows = ads.ml_ads_rows(metrics, fallback)
        txn = wh.begin()
        stage_ad_metrics(txn, rows)
        txn.marks[mark] = str(batch_id)
        commit(txn, ["ad_metrics"])

    wh.after_stop = True  # a checkpoint has one run at a time, so an unfinished entry is a stopped run's
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    query = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{checkpoint_dir}/{TABLE}-ml")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError("ads stream failed") from query.exception()
