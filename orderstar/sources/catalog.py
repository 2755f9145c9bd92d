"""The star schema as tables of Spark's catalog, to be queried by name from any session.

Tables live in a namespace of their own.  Setting up creates only what is
missing, so it can be repeated; existing tables and their rows stay untouched.
A new table's files go to a fresh folder under the session's shared root, which
keeps a set-up that was cut short from standing in the way of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.session import new_run_dir
from orderstar.sources import tables as TB

STAR_TABLES = (TB.CUSTOMERS, TB.PRODUCTS, TB.DATES, TB.FACTS)
DEFAULT_NAMESPACE = "orderstar"


def create_star(spark: SparkSession, tables_dir: str, namespace: str = DEFAULT_NAMESPACE) -> list[str]:
    """Create the namespace and each missing star table, filled from ``tables_dir``; returns the created names.

    Facts are stored in ranges of ``date_id``, so that a month's report skips the
    files of other months.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    created = []
    for name in STAR_TABLES:
        full = f"`{namespace}`.`{name}`"
        if spark.catalog.tableExists(full):
            continue
        rows = TB.read_table(spark, tables_dir, name)
        if name == TB.FACTS:
            rows = rows.repartitionByRange("date_id").sortWithinPartitions("date_id")
        path = f"{new_run_dir(spark, 'star-tables')}/{name}"
        rows.write.format("parquet").option("path", path).saveAsTable(full)
        created.append(name)
    return created


def describe_star(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One row per column of the stored star tables: table_name, position, column_name, data_type, table_rows."""
    described = None
    for name in STAR_TABLES:
        table = spark.table(f"`{namespace}`.`{name}`")
        columns = [(name, i, f.name, f.dataType.simpleString()) for i, f in enumerate(table.schema.fields, 1)]
        listed = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string")
        part = listed.join(table.groupBy().count().withColumnRenamed("count", "table_rows"))
        described = part if described is None else described.unionByName(part)
    return described
