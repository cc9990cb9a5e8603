"""Column expressions for marketplace text. All use Spark built-ins and run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's own functions do."""
    return F.col(value) if isinstance(value, str) else value
