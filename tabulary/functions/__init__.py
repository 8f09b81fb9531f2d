"""Column expressions for parsing manually entered text, numbers, dates, file names and CSV.

All of them use built-in Spark expressions. Invalid input returns null instead of raising, whether
ANSI mode is on or off.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column if needed, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"
