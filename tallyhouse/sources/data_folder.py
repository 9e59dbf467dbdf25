"""Access to a *data folder*, which stores the warehouse tables as ``<name>.parquet``.

Each table may be a Parquet file, a folder of Parquet files or a versioned table.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import TABLES
from tallyhouse.sources.versioned import VersionedTable, read_rows
from tallyhouse.sources.workspace import scratch_path


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a data folder using its declared schema."""
    return read_rows(spark, TABLES[table_name], table_path(data_dir, table_name))


def create_working_copy(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Create a shallow clone of a data folder's table in the shared folder and return its path."""
    table = VersionedTable(spark, scratch_path(spark, table_name), TABLES[table_name])
    return table.create_if_absent(adopt=table_path(data_dir, table_name)).path
