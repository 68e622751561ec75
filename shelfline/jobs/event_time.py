"""Maintain an event-time dimension, ordered by update time, from out-of-order rows.

Uses two append-only tables. The observations table holds one row per product and update time. Storing only versions
is not enough: a row that was a no-op on arrival can start a version once a late-arriving row precedes it. The
revisions table logs each version insert, update and delete; the latest revision of each version forms the dimension.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.dedupe import count_row_occurrences, deduplicate_by_key
from shelfline.operators.skew import salted_join
from shelfline.products import rebuild
from shelfline.products.model import DIMENSION, KEY, LATEST_ORDER
from shelfline.sources.concurrency import run_concurrently
from shelfline.sources.database import State, Transaction
from shelfline.sources.scratch import scratch_table

OBSERVATIONS_TABLE = "staging.product_observations"
REVISIONS_TABLE = "core.version_revisions"

_MAX_LISTED_PRODUCTS = 1_000


def correct_history(changes: Transaction, staged: DataFrame) -> None:
    """Recompute the versions of the products in `staged` and write only the differences from the stored versions."""
    timestamped = staged.filter(F.isnotnull("updated_at"))
    with _batch_product_filter(timestamped) as filter_to_batch:
        existing = filter_to_batch(
            changes.read_or_empty(OBSERVATIONS_TABLE, like=timestamped)
        ).withColumn("is_stored", F.lit(True))
        with scratch_table(
            _deduplicate_observations(
                existing.unionByName(timestamped.withColumn("is_stored", F.lit(False)))
            )
        ) as observations:
            new_observations = observations.filter("not is_stored").select(
                timestamped.columns
            )
            after = rebuild.rebuild_by_update_time(observations.drop("is_stored"))
            before = (
                _get_active_versions(filter_to_batch(changes.read(REVISIONS_TABLE)))
                if REVISIONS_TABLE in changes
                else after.limit(0)
            )
            revisions = _compute_revisions(before, after, changes)
            run_concurrently(
                changes.spark,
                lambda: changes.append(
                    OBSERVATIONS_TABLE, new_observations.sortWithinPartitions(KEY)
                ),
                lambda: changes.append(
                    REVISIONS_TABLE, revisions.sortWithinPartitions(KEY)
                ),
            )
    changes.compact(OBSERVATIONS_TABLE, _deduplicate_observations)
    changes.compact(REVISIONS_TABLE, _get_latest_revisions)


def history(state: State) -> DataFrame:
    """Return the event-time dimension with the latest corrections applied."""
    return _get_active_versions(state.read(REVISIONS_TABLE))


@contextmanager
def _batch_product_filter(
    batch: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a filter for the batch's products. Small key sets use predicate pushdown to skip pages in sorted files."""
    with scratch_table(batch.select(KEY).distinct()) as products:
        product_ids = [row[KEY] for row in products.take(_MAX_LISTED_PRODUCTS + 1)]
        if len(product_ids) <= _MAX_LISTED_PRODUCTS:
            yield lambda df: df.filter(F.col(KEY).isin(product_ids))
        else:
            yield lambda df: salted_join(df, products, [KEY], "left_semi")


def _deduplicate_observations(staged: DataFrame) -> DataFrame:
    return deduplicate_by_key(staged, [KEY, "updated_at"], LATEST_ORDER)


def _compute_revisions(
    before: DataFrame, after: DataFrame, changes: Transaction
) -> DataFrame:
    revision_number = changes.progress[REVISIONS_TABLE] = (
        changes.progress.get(REVISIONS_TABLE, 0) + 1
    )
    diff = count_row_occurrences(before, after).filter("n_before != n_after")
    return deduplicate_by_key(diff, [KEY, "valid_from"], ["n_after"]).select(
        *DIMENSION.columns,
        F.lit(revision_number).cast("bigint").alias("revision"),
        F.expr("n_after = 0 AS is_withdrawn"),
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    return deduplicate_by_key(revisions, [KEY, "valid_from"], ["revision"])


def _get_active_versions(revisions: DataFrame) -> DataFrame:
    return (
        _get_latest_revisions(revisions)
        .filter("not is_withdrawn")
        .select(*DIMENSION.columns)
    )
