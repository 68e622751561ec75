"""Entity resolution for product IDs and brand names over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.graph import connected_components, resolve_chain_ends
from shelfline.operators.skew import many_to_many_join, salted_join
from shelfline.products.model import KEY
from shelfline.sources.scratch import materialize

_LINKING_CODES = ["sku", "gtin13"]


def build_identity_groups(raw: DataFrame) -> DataFrame:
    """Group products into connected components based on shared SKUs or barcodes.

    Each product is linked only to the minimum product ID with the same code, so a widely shared code
    adds one edge per product instead of one per pair. Zero is a placeholder code and is ignored.
    """
    products = raw.filter(F.isnotnull(KEY))
    codes = products.unpivot(KEY, _LINKING_CODES, "kind", "code")
    valid_codes = materialize(
        codes.filter((F.col("code") > 0) & (F.col("code") < float("inf"))).distinct()
    )
    shared = (
        valid_codes.groupBy("kind", "code")
        .agg(F.min(KEY).alias("least"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    components = connected_components(
        salted_join(valid_codes, shared, ["kind", "code"]).select(KEY, "least")
    )
    return (
        products.select(KEY)
        .distinct()
        .join(components.withColumnRenamed("node", KEY), KEY, "left")
        .withColumns(
            {
                "group_id": F.coalesce("group_id", KEY),
                "group_size": F.coalesce("group_size", F.lit(1)),
            }
        )
    )


def find_brand_successors(dimension: DataFrame) -> DataFrame:
    """Map each `brand` to its `successor`: the brand that more than half of its products changed to, or null."""
    versions = dimension.dropna(subset=[KEY, "brand"])
    version_ends = (
        versions.select(KEY, F.col("valid_to").alias("at"), "brand").dropna().distinct()
    )
    version_starts = versions.select(
        KEY, F.col("valid_from").alias("at"), F.col("brand").alias("successor")
    ).distinct()
    top_successors = (
        many_to_many_join(version_ends, version_starts, [KEY, "at"], "inner")
        .filter("brand != successor")
        .groupBy("brand", "successor")
        .agg(F.count_distinct(KEY).alias("n_moved"))
        .groupBy("brand")
        .agg(
            F.min_by("successor", F.struct(-F.col("n_moved"), "successor")).alias(
                "successor"
            ),
            F.max("n_moved").alias("n_moved"),
        )
    )
    product_counts = versions.groupBy("brand").agg(
        F.count_distinct(KEY).alias("n_products")
    )
    majority_successor = F.when(
        2 * F.col("n_moved") > F.col("n_products"), F.col("successor")
    )
    return product_counts.join(top_successors, "brand", "left").select(
        "brand", majority_successor.alias("successor")
    )


def resolve_final_brands(dimension: DataFrame) -> DataFrame:
    """Resolve each brand to the last name in its rename chain, or null if the chain is `cyclic`."""
    return resolve_chain_ends(find_brand_successors(dimension)).select(
        F.col("node").alias("brand"),
        F.col("end").alias("final_brand"),
        F.col("n_steps").cast("int"),
        F.isnull("end").alias("cyclic"),
    )
