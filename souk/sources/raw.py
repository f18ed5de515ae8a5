"""Read the raw marketplace tables by column name with declared types.

Every raw table is selected and cast by name, so a source with extra or
reordered columns loads the same.  Reads stay lazy: Spark prunes columns and
pushes filters into the Parquet scan of each query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.schemas import ORDER_MESSAGES, RAW_TABLES, struct_of


# CSV options that keep text exactly: quotes doubled, padding kept, null
# written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
}
# What an empty string is read as before it becomes one again: the reader can't
# tell an empty string from a null otherwise.
_EMPTY = "\u0001empty\u0001"
# Tables with free text, which may hold line breaks.
TEXT_TABLES = {"customers", "sellers", "products", "category_names", "order_reviews"}


def typed(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` [(name, type)] from ``df`` by name, cast to the declared types."""
    return df.select(*[F.col(f"`{name}`").cast(dtype).alias(name) for name, dtype in columns])


def read_csv(spark: SparkSession, path: str, columns, multiline: bool = False) -> DataFrame:
    """Read headed CSV by header name and cast to declared [(name, type)] columns.

    Values are read as text, then selected and cast by name: a declared CSV
    schema would be applied by position.  ``multiline`` allows quoted line
    breaks; such files cannot be split across tasks, so use it only where
    fields hold line breaks.  An empty string (``""`` in the file) stays apart
    from a null (nothing between the commas).
    """
    reader = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
              .option("emptyValue", _EMPTY))
    if multiline:
        reader = reader.option("multiLine", "true")
    rows = reader.csv(path)
    kept = {c: F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")) for c in rows.columns}
    return typed(rows.select(*[value.alias(c) for c, value in kept.items()]), columns)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table stored as ``{root}/{name}.{fmt}``, typed by name; CSV files have a header."""
    columns = RAW_TABLES[name] if name in RAW_TABLES else ORDER_MESSAGES
    if fmt == "csv":
        return read_csv(spark, f"{root.rstrip('/')}/{name}.csv", columns, multiline=name in TEXT_TABLES)
    return typed(spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}"), columns)


class RawTables:
    """The eight raw inputs of the star, as lazy typed DataFrames.

    Tables passed to the constructor are used as given.  :meth:`load` reads
    each table from its folder on first use only, so a job opens just the
    tables its plan needs, and every use within the job shares one read.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(RAW_TABLES)
        if unknown:
            raise TypeError(f"not raw tables: {sorted(unknown)}")
        if loader is None and set(tables) != set(RAW_TABLES):
            raise TypeError(f"missing raw tables: {sorted(set(RAW_TABLES) - set(tables))}")
        self._tables = dict(tables)
        self._loader = loader

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        tables = self.__dict__["_tables"]
        if name not in tables:
            tables[name] = self.__dict__["_loader"](name)
        return tables[name]

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "RawTables":
        return cls(loader=lambda name: read_table(spark, root, name, fmt))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The order topic as delivered, one row per message."""
    return read_table(spark, root, "order_messages")


def messages_schema():
    return struct_of(ORDER_MESSAGES)
