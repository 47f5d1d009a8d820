"""Table definitions: schema, keys and storage partitioning."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def column(
    name: str, data_type: DataType, comment: str = "", required: bool = False
) -> StructField:
    """Define a column. The comment is persisted as metadata in the table's files."""
    return StructField(
        name, data_type, not required, {"comment": comment} if comment else None
    )


class Partitioning(NamedTuple):
    """A ``name=value`` directory partitioning whose value is derived from a SQL expression.

    The expression must be non-null and have low cardinality, such as a calendar month.
    With ``sorted_by``, a partition's files hold sorted, consecutive ranges of that column.
    """

    name: str
    expression: str
    sorted_by: str | None = None

    def arrange(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Repartition for writing, so small partitions produce one file and large ones several.

        Without ``rebalance``, unsorted data is not shuffled, and each task writes one file per
        partition it has rows for. This suits bulk writes whose tasks are already well sized.
        """
        df = df.withColumn(self.name, F.expr(self.expression))
        if self.sorted_by:
            return df.orderBy(self.name, self.sorted_by)
        return df.hint("rebalance", self.name) if rebalance else df


@dataclass(frozen=True, eq=False)
class Table:
    """A named schema with a surrogate key and the natural key used to match rows."""

    name: str
    fields: tuple[StructField, ...]
    id_column: str | None = None
    natural_key: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    def conform(self, df: DataFrame) -> DataFrame:
        """Project ``df`` onto the table's schema, applying its column order, types and comments."""
        return df.select(
            *(_cast_to_field(F.col(field.name), field) for field in self.fields)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's columns."""
        null_columns = (_cast_to_field(F.lit(None), field) for field in self.fields)
        return spark.range(0).select(*null_columns).filter(F.lit(False))


def _cast_to_field(value: Column, field: StructField) -> Column:
    return value.cast(field.dataType.simpleString()).alias(
        field.name, metadata=field.metadata
    )
