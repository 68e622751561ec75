"""Word tokenization and n-gram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words and numbers, in order. Returns an empty array for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def word_ngrams(tokens: Column, max_words: int) -> Column:
    """Return the distinct space-joined n-grams of 1 to `max_words` words."""

    def build_ngrams(length: int) -> Column:
        return F.transform(
            tokens,
            lambda _, index: F.array_join(F.slice(tokens, index + 1, length), " "),
        )

    return F.array_distinct(
        F.concat(*[build_ngrams(length) for length in range(1, max_words + 1)])
    )
