"""Reconciliation checks between a load, the dimension and the snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.keys import surrogate_key
from shelfline.functions.logic import differs, first_matching_label, matching_labels
from shelfline.functions.reshape import unpivot_columns
from shelfline.operators import scd2
from shelfline.operators.dedupe import deduplicate_by_key
from shelfline.operators.skew import salted_join
from shelfline.products.model import ATTRIBUTES, DIMENSION, KEY, LATEST_ORDER
from shelfline.products.staging import latest_rows


def find_merge_conflicts(dimension: DataFrame, staged: DataFrame) -> DataFrame:
    """Return one row per product and `problem` that merging the staged rows into the dimension would cause."""
    latest = deduplicate_by_key(
        staged, [KEY], LATEST_ORDER, F.count("*").alias("n_staged")
    )
    has_duplicates = F.col("n_staged") > 1
    opens_version = F.col("change_type") != scd2.NO_CHANGE
    candidates = scd2.compare_with_current(dimension, latest, DIMENSION).filter(
        has_duplicates | opens_version
    )
    problems = matching_labels(
        {
            "repeated_key": has_duplicates,
            scd2.KEY_COLLISION: opens_version & F.col("collides"),
            "backdated": opens_version & (F.col("updated_at") < F.col("current_since")),
            "no_timestamp": opens_version & F.isnull("updated_at"),
        }
    )
    return scd2.flag_collisions(dimension, candidates, DIMENSION).select(
        KEY, F.explode(problems).alias("problem"), "updated_at", "n_staged"
    )


def untracked_drift(dimension: DataFrame, staged: DataFrame) -> DataFrame:
    """Return string values that differ between a load and the dimension but do not trigger a new version."""
    columns = [name for name in ATTRIBUTES if name != "price"]
    compared = scd2.compare_with_current(dimension, latest_rows(staged), DIMENSION)
    unchanged = compared.filter(F.col("change_type") == scd2.NO_CHANGE).select(
        KEY, F.struct(*columns).alias("incoming")
    )
    value_pairs = unpivot_columns(
        columns, stored_value=F.col, incoming_value=lambda name: F.col("incoming")[name]
    )
    return (
        salted_join(scd2.current_versions(dimension), unchanged, [KEY])
        .select(KEY, value_pairs)
        .filter(differs(F.col("stored_value"), F.col("incoming_value")))
        .distinct()
    )


def reconcile_histories(dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return products whose current state differs between the dimension and the snapshot, each with a `finding`."""

    def aggregate_state(
        df: DataFrame, count_alias: str, values_alias: str
    ) -> DataFrame:
        # The aggregated values are only used for products with exactly one row.
        per_product = df.dropna(subset=[KEY]).groupBy(KEY)
        return per_product.agg(
            F.count("*").alias(count_alias),
            F.max(F.struct(*ATTRIBUTES)).alias(values_alias),
        )

    dimension_state = aggregate_state(
        scd2.current_versions(dimension), "n_current", "in_dimension"
    )
    snapshot_state = aggregate_state(
        snapshot.filter(F.isnull("valid_to")), "n_open", "in_snapshot"
    )
    n_current, n_open, left, right = map(
        F.col, ("n_current", "n_open", "in_dimension", "in_snapshot")
    )
    finding = first_matching_label(
        {
            "only_snapshot": n_current == 0,
            "only_dim": n_open == 0,
            "ambiguous": F.greatest(n_current, n_open) > 1,
            "differs": differs(left, right),
        }
    )
    diff_columns = F.array_join(
        matching_labels(
            {name: differs(left[name], right[name]) for name in ATTRIBUTES}
        ),
        ",",
    )
    return (
        dimension_state.join(snapshot_state, KEY, "full")
        .fillna({"n_current": 0, "n_open": 0})
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .withColumn(
            "differing_columns", F.when(F.col("finding") == "differs", diff_columns)
        )
        .select(KEY, "finding", n_current, n_open, "differing_columns")
    )


def find_stale_surrogate_keys(dimension: DataFrame) -> DataFrame:
    """Return versions whose surrogate key is not the hash of product ID and `valid_from`, e.g. after a manual edit."""
    expected_key = surrogate_key(F.col(KEY), F.col("valid_from"))
    keys = dimension.select(
        KEY, "valid_from", "surrogate_key", expected_key.alias("expected_key")
    )
    return keys.filter(differs(F.col("surrogate_key"), F.col("expected_key")))
