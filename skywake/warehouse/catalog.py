"""Register warehouse tables in the Spark catalog so other sessions can query them by name."""

from skywake.sources.table import Table
from skywake.warehouse.star import Warehouse


def register_external_tables(warehouse: Warehouse, database: str) -> None:
    """Register existing tables as external tables in `database`, at their current locations.

    Call again after a load or update to add new date partitions and repoint rewritten ones.
    """
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name, table in warehouse.tables.items():
        if table.exists():
            _register_external_table(table, f"{_quote_identifier(database)}.{name}")


def _register_external_table(table: Table, name: str) -> None:
    sql = table.spark.sql
    partition_column = table.partitioning.name if table.partitioning else None
    partition_clause = (
        f"PARTITIONED BY ({partition_column})" if partition_column else ""
    )
    sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {_quote_literal(table.folder.path)}"
    )
    for value, location in table.locations().items():
        partition_spec = (
            f"PARTITION ({partition_column} = {_quote_literal(value)})"
            if partition_column
            else ""
        )
        if partition_column:
            sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_spec} LOCATION {_quote_literal(location)}"
            )
        sql(
            f"ALTER TABLE {name} {partition_spec} SET LOCATION {_quote_literal(location)}"
        )
    table.spark.catalog.refreshTable(name)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
