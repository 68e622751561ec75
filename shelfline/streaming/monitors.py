"""Streaming data quality and price monitors. Each function returns a writer for the caller to start."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.products.loads import with_quality_counters
from shelfline.products.model import KEY
from shelfline.products.pricing import get_current_prices, price_alerts
from shelfline.products.staging import stage
from shelfline.sources.database import Database, Transaction
from shelfline.sources.scratch import materialize, scratch_table
from shelfline.streaming.sink import commit_each_batch

HOURLY_QUALITY_TABLE = "monitoring.hourly_quality"
PRICE_ALERTS_TABLE = "monitoring.price_alerts"

PRICE_TOLERANCE = Decimal("0.30")


def watch_quality(raw: DataFrame, database: Database) -> DataStreamWriter:
    """Maintain counts of incoming and invalid rows per crawl hour."""

    def merge_counts(txn: Transaction, batch_df: DataFrame) -> None:
        hour_col, *count_cols = batch_df.columns
        union_df = batch_df.unionByName(
            txn.read_or_empty(HOURLY_QUALITY_TABLE, like=batch_df)
        )
        txn.replace(
            HOURLY_QUALITY_TABLE,
            union_df.groupBy(hour_col).agg(
                *[F.sum(name).alias(name) for name in count_cols]
            ),
        )

    return commit_each_batch(
        with_quality_counters(raw), database, HOURLY_QUALITY_TABLE, merge_counts
    )


def monitor_prices(
    raw: DataFrame,
    dimension_df: DataFrame,
    database: Database,
    tolerance: Decimal = PRICE_TOLERANCE,
) -> DataStreamWriter:
    """Append one alert per distinct product and price that deviates from the dimension price beyond `tolerance`.

    The dimension's current prices are materialized once, at call time. Spark's state store tracks the prices seen
    for each product, so a micro-batch checks only new prices and never reads earlier alerts.
    """
    current_prices_df = materialize(get_current_prices(dimension_df))

    def append_alerts(txn: Transaction, batch_df: DataFrame) -> None:
        with scratch_table(batch_df) as offers_df:
            txn.append(
                PRICE_ALERTS_TABLE,
                price_alerts(offers_df, current_prices_df, tolerance),
            )
        txn.compact(PRICE_ALERTS_TABLE)

    return commit_each_batch(
        stage(raw).select(KEY, "price").dropDuplicates(),
        database,
        PRICE_ALERTS_TABLE,
        append_alerts,
    )
