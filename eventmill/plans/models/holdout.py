"""User-level holdout split for model evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# User IDs end in a hexadecimal digit, so these four suffixes give a deterministic 25% holdout set.
HELD_OUT_ENDINGS = ("4", "5", "6", "7")


def is_held_out() -> Column:
    """Return a predicate matching holdout users. Their labels must not be used in training, but they are scored."""
    return F.right("distinct_id", F.lit(1)).isin(*HELD_OUT_ENDINGS)
