"""Split products into training and test sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.products.model import KEY

TRAIN, TEST = "train", "test"
_TEST_SPLIT_MODULUS = 5


def data_role() -> Column:
    """Assign each product to the train or test split by id, so the assignment is stable across loads."""
    return F.when(F.col(KEY) % _TEST_SPLIT_MODULUS == 0, TEST).otherwise(TRAIN)
