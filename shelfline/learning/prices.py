"""Estimate product prices to detect incorrect values that are still positive.

Price effects are multiplicative (a material or brand adds a percentage), so the model is a ridge regression
of log price on hashed title words, brand and currency. Feature hashing keeps the model size fixed.
"""

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.money import PRICE_OVERFLOW_THRESHOLD
from shelfline.functions.text import words
from shelfline.learning.holdout import TRAIN, data_role
from shelfline.products.model import KEY
from shelfline.sources.scratch import materialize

# A price is flagged as an outlier if it differs from its estimate by more than this factor.
OUTLIER_FACTOR = 10

_N_FEATURES = 2**16
# L2 regularization strength, expressed as the number of pseudo-observations in which a feature has no effect.
_PRIOR_PRODUCTS = 2.0
_MAX_ITERATIONS = 15
_MIN_PRICE = 0.01


def estimate_prices(latest_df: DataFrame) -> DataFrame:
    """Return `data_role`, `expected_price` and a `suspect` outlier flag for each product with a positive price."""
    price = F.col("price")
    categorical_terms = [
        F.concat_ws("=", F.lit(name), F.lower(name)) for name in ("brand", "currency")
    ]
    terms_df = latest_df.filter(price > 0).select(
        KEY,
        price,
        data_role().alias("data_role"),
        F.log(price).alias("label"),
        F.concat(words("title"), F.array(*categorical_terms)).alias("terms"),
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    features_df = materialize(hasher.transform(terms_df).drop("terms"))

    train_df = features_df.filter(F.col("data_role") == TRAIN)
    if model := _fit(train_df):
        # The training data also contains incorrect prices, so refit without the outliers.
        abs_error = F.abs(F.col("label") - F.col("prediction"))
        model = (
            _fit(
                model.transform(train_df)
                .filter(abs_error <= math.log(OUTLIER_FACTOR))
                .drop("prediction")
            )
            or model
        )
        clamped_price = F.least(
            F.greatest(F.exp("prediction"), F.lit(_MIN_PRICE)),
            F.lit(PRICE_OVERFLOW_THRESHOLD),
        )
        scored_df = model.transform(features_df).withColumn(
            "expected_price", F.round(clamped_price, 2)
        )
    else:
        scored_df = features_df.withColumn("expected_price", F.lit(None).cast("double"))

    expected = F.col("expected_price")
    is_plausible = expected.isNull() | price.between(
        expected / OUTLIER_FACTOR, expected * OUTLIER_FACTOR
    )
    return scored_df.select(
        KEY, price, "data_role", expected, (~is_plausible).alias("suspect")
    )


def _fit(train_df: DataFrame) -> LinearRegressionModel | None:
    n_rows = train_df.count()
    if n_rows == 0:
        return None
    regression = LinearRegression(
        solver="l-bfgs",
        regParam=_PRIOR_PRODUCTS / n_rows,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return regression.fit(train_df)
