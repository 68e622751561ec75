"""Infer product categories from text, since the staged category is only a copy of the brand.

A title combines a product line, size, material, colour and product type, whereas a description refers to the
product by its type ("This paint roller has ..."). An n-gram is therefore treated as a category name if most
products with it in their description also have it in their title. These n-grams are learned across all products
and then matched against every title. The number of categories does not need to be set in advance, and each
category has a readable name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import word_ngrams, words
from shelfline.operators.skew import salted_join
from shelfline.products.model import KEY
from shelfline.sources.scratch import materialize

UNCATEGORISED = "uncategorised"

_MAX_NAME_WORDS = 3
_MIN_CONFIDENCE = 0.5


def discover_categories(latest: DataFrame) -> DataFrame:
    """Return each product's title, `discovered_category` and the `confidence` that it is a category name.

    Uses the longest learned name in the title. If none matches, falls back to the head word with confidence 0.
    """
    products = materialize(
        latest.select(
            KEY,
            "title",
            words("title").alias("in_title"),
            words("description").alias("in_description"),
        )
    )
    ngrams = products.withColumns(
        {
            name: word_ngrams(F.col(name), _MAX_NAME_WORDS)
            for name in ("in_title", "in_description")
        }
    )
    candidates = ngrams.select(KEY, F.explode_outer("in_title").alias("name"))
    rank = F.when(
        F.isnotnull("confidence"),
        F.struct(F.size(F.split("name", " ")), "confidence", "name"),
    )
    scored = salted_join(candidates, _learn_category_names(ngrams), ["name"], "left")
    best_matches = scored.groupBy(KEY).agg(F.max(rank).alias("best"))
    return products.join(best_matches, KEY, "left").select(
        KEY,
        "title",
        F.coalesce("best.name", _head_word(F.col("title")), F.lit(UNCATEGORISED)).alias(
            "discovered_category"
        ),
        F.coalesce("best.confidence", F.lit(0.0)).alias("confidence"),
    )


def _learn_category_names(ngrams: DataFrame) -> DataFrame:
    """Return the description n-grams without digits that usually also appear in the same product's title."""
    is_in_title = F.array_contains("in_title", F.col("name"))
    return (
        ngrams.select("in_title", F.explode_outer("in_description").alias("name"))
        .groupBy("name")
        .agg((F.count_if(is_in_title) / (F.count("*") + 1)).alias("confidence"))
        .filter((F.col("confidence") >= _MIN_CONFIDENCE) & ~F.col("name").rlike(r"\d"))
    )


def _head_word(title: Column) -> Column:
    """Return the last word before the first comma or parenthesis, usually the head noun of an English title."""
    return F.try_element_at(words(F.regexp_extract(title, r"^[^,(]*", 0)), F.lit(-1))
