"""Test documents and query plan helpers. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.parquet import create_report_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "doc row number rest runs rank key digest position fingerprint component_id label ids place spans rules "
    "family paragraph score lang_pred is_training n_tokens item_id start block shard segment pieces a.b"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_NAMES])


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the columns in `CLASHING_NAMES`."""
    return with_clashing_columns(
        create_report_df(spark, rows, "doc_id bigint, text string")
    )


def prose(seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts; null, negative and duplicate IDs; and a duplicate row."""
    duplicate_row = (905, prose(905, 30))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\n"),
        (-903, "ÄÖÜ İstanbul 日本語 😀 x\u0085y\x00z"),
        (904, prose(904, 40_000)),
        duplicate_row,
        duplicate_row,
        (906, prose(1906, 30)),
        (906, prose(2906, 30)),
        (None, prose(907, 30)),
        (None, None),
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_full_row_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the plan whose input includes full document rows."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(r"\) Exchange\nInput .*\brow#", plan))


def assert_no_python_or_cross_join(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products or nested loop joins."""
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
