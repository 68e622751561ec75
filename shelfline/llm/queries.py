"""Predefined queries that each apply one operator to a full table in a data directory and return row-level results."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    line_dedup,
    lm_scoring,
    neighbours,
    secrets,
    simhash,
)
from shelfline.sources.parquet import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"


def _fold_id(n_folds: int) -> Column:
    """Assign a fold by hashing `doc_id`. Documents with a null id have no fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence families (or `unknown`), with the detected notices as JSON."""
    model = licenses.train(licenses.generate_training_paragraphs(spark))
    return licenses.scan(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        F.coalesce(
            F.nullif(F.array_join("families", ","), F.lit("")), F.lit(licenses.UNKNOWN)
        ).alias("license"),
        F.size("notices").cast("bigint").alias("n_notices"),
        F.to_json("notices").alias("notices"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items in each document, with edit distance and position. Clean documents are omitted."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark)


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> bpe.ByteBpe:
    """Load the 50,000-token byte-level BPE tokenizer from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return bpe.ByteBpe.load(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"), load_tokenizer(spark), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a trigram model trained on 6/7 of the corpus."""
    held_out = _fold_id(7) == 2
    scores = lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), ~held_out
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        perplexity,
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate runs of lines removed, keeping first occurrences."""
    return line_dedup.delete_repeated_runs(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability, using a model trained on 4/5 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    predictions = language.identify_languages(
        docs.select("doc_id", "text"), language.train(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
