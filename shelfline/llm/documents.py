"""Document keys for deduplication and for joining computed results back to their source rows.

Ids may be null or non-unique, so a document is identified by a composite key of its id and a hash of its text. Rows
that match on both are duplicates; rows that share only the id are different documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.skew import find_hot_keys, salted_join


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid name collisions with columns that operators add."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty(), *extra_cols)


def document_key() -> Column:
    """Return the non-null composite key `doc`, which sorts by `doc_id` with null ids first."""
    digest = F.xxhash64(text_or_empty()).alias("digest")
    return F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), digest).alias("doc")


def join_findings(keyed_docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join `findings`, which has at most one row per `doc`. Hot keys are salted to handle skew from duplicates.

    A key can only be hot if its id is, so ids are checked first, which avoids reading the text column.
    """
    hot_keys = find_hot_keys(
        keyed_docs.select("doc.doc_id"), ["doc_id"]
    ) and find_hot_keys(keyed_docs, ["doc"])
    return salted_join(keyed_docs, findings, ["doc"], "left", hot_keys)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per document, with its key in `doc` and all original columns in the struct `row`.

    If duplicates differ in other columns, the row to keep is chosen deterministically. Duplicates are dropped before
    the shuffle, and a subsequent join on `doc` reuses the partitioning.
    """
    # Make the key's fields nullable up front. Otherwise a join would add this cast and shuffle all texts again.
    key = document_key().cast("struct<doc_id: bigint, digest: bigint>").alias("doc")
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    window = Window.partitionBy("doc").orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return (
        keyed_docs.withColumn("number", F.row_number().over(window))
        .filter("number = 1")
        .drop("number")
    )
