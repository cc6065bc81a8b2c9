"""Tables that other queries read by name, replaced as a whole.

Every publication writes its rows to a new folder beside the database's tables and
then lets the table show that folder.  Readers see the old rows until the new ones are
complete, a stopped run changes nothing, and a repeated one adds nothing.  Earlier
folders stay until the owner of the storage removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def publish_table(rows: DataFrame, database: str, name: str) -> DataFrame:
    """Let the unpartitioned table ``database.name`` hold exactly ``rows``, and read it back by name.

    Database and table are created if they are missing.  An existing table keeps its
    columns, their order, types and file format, and takes each value by column name.
    """
    spark = rows.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(database)}")
    table = f"{_quoted(database)}.{_quoted(name)}"
    folder = f"{spark.catalog.getDatabase(_quoted(database)).locationUri.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if not spark.catalog.tableExists(table):
        rows.write.parquet(folder)
        columns = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{folder}'")
        return spark.table(table)
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    declared = spark.table(table).schema
    rows.select(*[F.col(_quoted(f.name)).cast(f.dataType) for f in declared]).write.format(about["Provider"]).save(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
