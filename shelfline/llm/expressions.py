"""Array expressions that run in near-linear time in the array length."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, using a Hillis-Steele scan (stride doubles each step)."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, index: x + F.coalesce(F.get(sums, index - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
        )

    return let(numbers.cast("array<bigint>"), scan)


def total(numbers: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, which must not contain nulls."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records), ArrayType(struct)))
    )
