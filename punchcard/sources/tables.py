"""Typed history tables: schemas, reads, coercion, creation and appends.

The history is three flat tables with no keys and no NOT NULL constraints:

* ``purchases`` -- one unit of one product bought by a customer on a day.  It is
  a bag: identical rows are separate purchases and are never deduplicated.
* ``menu``      -- a product id with a name and a whole-currency price.  Ids may
  repeat; a repeated id multiplies every purchase joined to it.
* ``members``   -- a loyalty enrollment (customer id and first day); no end date.

Ids are compared exactly as stored: case and white space are part of an id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.LongType()),
])

MENU_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.IntegerType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("join_date", T.DateType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES_SCHEMA,
    "menu": MENU_SCHEMA,
    "members": MEMBERS_SCHEMA,
}


def _coerce(column: str, data_type: T.DataType) -> Column:
    """Cast one column to its declared type.

    Text dates should be written ``yyyy-MM-dd``.  Under ANSI mode text that is no
    date raises; a year or a year and month alone mean their first day.
    """
    col = F.col(column)
    return col.cast(data_type).alias(column)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order with declared types.

    Casts are explicit; when a column already has its type Catalyst drops the
    cast, so conforming a correctly typed Parquet scan costs nothing and keeps
    column pruning and filter pushdown intact.
    """
    return df.select([_coerce(f.name, f.dataType) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one history table stored as Parquet and conform it to its schema."""
    return conform(spark.read.parquet(path), SCHEMAS[name])


@dataclass(frozen=True)
class History:
    """The three typed history tables as lazy DataFrames."""

    purchases: DataFrame
    menu: DataFrame
    members: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "History":
        """Read ``purchases``, ``menu`` and ``members`` Parquet tables from a folder."""
        folder = folder.rstrip("/")
        return cls(
            purchases=read_table(spark, f"{folder}/purchases.parquet", "purchases"),
            menu=read_table(spark, f"{folder}/menu.parquet", "menu"),
            members=read_table(spark, f"{folder}/members.parquet", "members"),
        )


def inline_rows(spark: SparkSession, rows: Iterable[Sequence[object]], name: str) -> DataFrame:
    """Make a typed relation from literal rows, as ``VALUES (...)`` does.

    Values may be given as text (``'2021-01-01'``, ``'10'``) or already typed;
    they are coerced to the declared column types with explicit casts.
    """
    schema = SCHEMAS[name]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    as_text = [tuple(None if v is None else str(v) for v in row) for row in rows]
    return conform(spark.createDataFrame(as_text, text_schema), schema)


def create_typed_table(spark: SparkSession, database: str, name: str, location: str | None = None) -> str:
    """Create a typed Parquet table in a namespace when it does not exist yet.

    Returns the qualified table name.  A location makes the table external, so
    its files outlive the catalog entry and can be re-registered later.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({fields}) USING parquet{where}")
    return f"`{database}`.`{name}`"


def append_rows(df: DataFrame, table: str, name: str) -> None:
    """Append rows to a typed table by column name, keeping every duplicate."""
    # insertInto goes by position, so the columns take the table's own order.
    conform(df, SCHEMAS[name]).select(*df.sparkSession.table(table).columns).write.mode("append").insertInto(table)


def scan_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    """Read a whole typed table, which may be empty."""
    return conform(spark.table(table), SCHEMAS[name])
