"""Forecast which products will change price in the next load, to prioritize crawling.

Each product observation is a training example for a logistic regression. Its features describe the product's
history up to that load, and its label is whether the price changes in the following load.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.instants import instant, seconds_between
from shelfline.functions.logic import is_true
from shelfline.products import staging
from shelfline.products.loads import load_order_window, get_load_times
from shelfline.products.model import KEY
from shelfline.sources.scratch import materialize

_SECONDS_PER_DAY = 86_400


def backtest(raw: DataFrame) -> DataFrame:
    """Forecast the last load from earlier loads and return each `probability` with the actual outcome, `changed`.

    Returns one row per product in the second-to-last load. `changed` is null if the product is missing from the last.
    """
    loads = get_load_times(raw)
    previous_load, last_load = [None, None, *loads][-2:]
    observations = staging.get_latest_per_load(staging.stage(raw), loads)
    observations = materialize(
        observations.select(KEY, "loaded_at", "price", "created_at", "updated_at")
    )
    actuals = observations.filter(F.col("loaded_at") == instant(last_load)).select(
        KEY, F.col("price").alias("next_price")
    )
    changed = F.col("next_price") != F.col("price")
    joined = forecast(observations, previous_load).join(actuals, KEY, "left")
    return joined.select(KEY, changed.alias("changed"), "probability")


def forecast(observations: DataFrame, load_time: datetime | None) -> DataFrame:
    """Return the `price` of each product in a load and the `probability` that it changes in the next load.

    `observations` has one row per product and load. Rows after `load_time` are ignored.
    """
    examples = materialize(
        _build_examples(observations.filter(F.col("loaded_at") <= instant(load_time)))
    )
    feature_columns = examples.schema["features"].dataType.names
    examples = examples.select(KEY, "loaded_at", "price", "label", "features.*")
    probability = _fit(examples.filter(F.isnotnull("label")), feature_columns)
    scoring_df = examples.filter(F.col("loaded_at") == instant(load_time))
    return scoring_df.select(KEY, "price", F.round(probability, 6).alias("probability"))


def _fit(train_df: DataFrame, feature_columns: list[str]) -> Column:
    """Fit the model and return its predicted probability as an expression over the feature columns."""
    n_examples, n_changes = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_changes in (0, n_examples):
        # A classifier cannot learn from a single class, so fall back to the smoothed base rate.
        return F.lit((n_changes + 1) / (n_examples + 2))
    vectors = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-5).fit(vectors)
    terms = [
        float(weight) * F.col(name)
        for weight, name in zip(
            model.coefficients.toArray(), feature_columns, strict=True
        )
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(observations: DataFrame) -> DataFrame:
    window = load_order_window()

    def has_changed(name: str) -> Column:
        return is_true(F.col(name) != F.lag(name).over(window)).cast("int")

    def log_days_since(name: str) -> Column:
        days = (
            seconds_between(F.col(name), F.col("loaded_at")).cast("double")
            / _SECONDS_PER_DAY
        )
        return F.log1p(F.greatest(days, F.lit(0.0)))

    n_observations = F.row_number().over(window)
    features = F.struct(
        (F.sum("repriced").over(window) / (n_observations + 1)).alias("reprice_rate"),
        (F.sum("restamped").over(window) / (n_observations + 1)).alias("restamp_rate"),
        F.col("repriced").alias("just_repriced"),
        log_days_since("updated_at").alias("quiet_for"),
        log_days_since("created_at").alias("listed_for"),
        F.isnull("updated_at").cast("int").alias("undated"),
    )
    label = (F.lead("price").over(window) != F.col("price")).cast("double")
    with_change_flags = observations.withColumns(
        {"repriced": has_changed("price"), "restamped": has_changed("updated_at")}
    )
    return with_change_flags.select(
        KEY, "loaded_at", "price", features.alias("features"), label.alias("label")
    )
