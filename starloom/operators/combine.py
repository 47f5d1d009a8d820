"""Union helpers and skew-resistant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated on the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides of the join come
    directly from a shuffle. An aggregate on the join key would feed the join without one and
    disable that optimization, so it is rebalanced first. Spark still broadcasts ``aggregated`` if
    its runtime size allows.
    """
    return df.join(aggregated.hint("rebalance"), list(on), how)


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], by: str
) -> DataFrame:
    """Run a salted inner join for known hot keys, such as common words. Scans ``df`` twice.

    The salt is a hash of column ``by`` modulo the number of shuffle partitions. Lookup rows are
    replicated only for the salt values in use: all of them for a hot key, one for a rare key.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_lane", F.pmod(F.xxhash64(by), F.lit(num_salts)))
    salted_lookup = salted_df.select(*on, "_lane").distinct().join(lookup, list(on))
    return join_aggregated(salted_df, salted_lookup, [*on, "_lane"]).drop("_lane")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    aliases = {name: f"_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def repartition_for_fanout(df: DataFrame, *by: str) -> DataFrame:
    """Repartition ahead of an operation that multiplies the row count.

    The input is small relative to the work it generates. An explicit partition count stops AQE from
    coalescing the small partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )
