"""Column expressions. All use Spark built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as `pyspark.sql.functions` does."""
    return F.col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword, for use in `select`, `agg` or `struct`."""
    return [as_column(column).alias(name) for name, column in columns.items()]
