"""Predict a product's brand from its title and description.

The model is a decision list (Yarowsky, 1994). Each word predicts the brand it co-occurs with most often, with that
brand's share of the occurrences as its confidence, and each product takes its highest-confidence prediction. This
suits brands, which a single product-line name usually identifies. The model is a table with one row per word, so
training and scoring use aggregations and joins that scale to any number of words and brands.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import words
from shelfline.learning.holdout import TRAIN, data_role
from shelfline.operators.skew import salted_join
from shelfline.products.model import DEFAULT_BRAND, KEY
from shelfline.sources.scratch import materialize

UNKNOWN = "unknown"

# Pseudocount of negative examples added to every word, so a word seen once has a confidence of only 0.5.
_SMOOTHING_COUNT = 1


def suggest_brands(latest: DataFrame) -> DataFrame:
    """Return each product's `data_role`, `suggested_brand` and `confidence` (0 to 1)."""
    split = F.when(F.col("brand").isin(DEFAULT_BRAND, ""), UNKNOWN).otherwise(
        data_role()
    )
    products = materialize(
        latest.select(
            KEY,
            "brand",
            split.alias("data_role"),
            F.array(
                F.array_distinct(words("title")), F.array_distinct(words("description"))
            ).alias("fields"),
        )
    )
    is_train = F.col("data_role") == TRAIN
    product_columns = [KEY, "brand", "data_role"]
    token_columns = ["field", "word"]
    tokens = products.select(
        *product_columns, F.posexplode("fields").alias("field", "words")
    ).select(*product_columns, "field", F.explode_outer("words").alias("word"))

    rules = _most_frequent_brand(tokens.filter(is_train), token_columns)
    predictions = (
        salted_join(tokens, rules, token_columns, "left")
        .groupBy(*product_columns)
        .agg(F.max("guess").alias("guess"))
    )
    default_prediction = _most_frequent_brand(products.filter(is_train), []).scalar()
    return predictions.withColumn(
        "guess", F.greatest("guess", default_prediction)
    ).select(
        *product_columns,
        F.col("guess.brand").alias("suggested_brand"),
        "guess.confidence"
    )


def _most_frequent_brand(df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Return a `guess` struct per group with the most frequent brand and its smoothed share as the confidence."""
    confidence = F.max("count") / (F.sum("count") + _SMOOTHING_COUNT)
    brand = F.max(F.struct("count", "brand"))["brand"]
    counts = df.groupBy(*group_columns, "brand").count()
    return counts.groupBy(*group_columns).agg(
        F.struct(confidence.alias("confidence"), brand.alias("brand")).alias("guess")
    )
