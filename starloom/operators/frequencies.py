"""Mode and hot key detection for groups of any size.

Spark's ``mode`` needs only one shuffle, but keeps a counter for each of a group's distinct values
in a single task. That works for low-cardinality columns such as a category, but not for the sellers
of a very large buyer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def most_frequent(value_column: str, count_column: str = "count") -> Column:
    """Aggregate per-value counts to the most frequent non-null value. Ties go to the lowest."""
    return F.min_by(
        value_column,
        F.when(F.isnotnull(value_column), F.struct(-F.col(count_column), value_column)),
    )


def is_hot_key_candidate(df: DataFrame, id_column: str) -> Column:
    """Return a predicate matching ids with enough rows to fill half a shuffle partition.

    Uses a single-pass sketch of at most 10,000 counters and may give false positives, so use it
    only for load balancing.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketch = (
        df.select(id_column)
        .dropna()
        .freqItems([id_column], max(0.5 / num_partitions, 1e-4))
    )
    hot_ids = ", ".join(map(str, sketch.first()[0]))
    return F.expr(f"{id_column} IN ({hot_ids})") if hot_ids else F.lit(False)
