"""Prepare a text corpus: filter by language, deduplicate, remove benchmark contamination, and tokenize.

Each stage takes `(spark, docs, data_dir)`. All stages except the last return documents with their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import bpe, decontamination, language, line_dedup, simhash
from shelfline.llm.queries import load_tokenizer
from shelfline.session import build_session
from shelfline.sources.parquet import read_folders, read_table
from shelfline.sources.scratch import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents unlikely to be in a known language."""
    return language.filter_by_language(docs, language.train(docs))


def delete_copied_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate repeated line sequences, keeping the first occurrence, and drop documents left empty."""
    return line_dedup.delete_repeated_runs(docs, drop_emptied=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHash(shingle_words=3, max_distance=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `data_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, the token `ids` and the token count `n_tokens`."""
    return bpe.encode(docs, load_tokenizer(spark)).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_copied_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`.

    Each stage is checkpointed as Parquet in the shared folder, so losing an executor recomputes at most one stage.
    A checkpoint is deleted once the next one is written; the last one is kept.
    """
    docs = read_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        folder = create_scratch_folder(spark, name)
        result.write.mode("append").parquet(folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = read_folders(spark, [folder.path], result.schema)
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--out", required=True, help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
