"""Foreign catalogs: external databases mounted as Spark catalogs.

An external database is attached with Spark's JDBC table catalog; its
schemas and tables are then listed and read like any other catalog. A plain
JDBC read runs in one task, so large tables are read in parallel by
splitting a numeric or date column into ranges, one query per partition.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def jdbc_catalog_conf(name: str, url: str, driver: str | None = None,
                      options: dict[str, str] | None = None) -> dict[str, str]:
    """Spark settings that mount the database at ``url`` as catalog ``name``.

    Credentials belong in ``options`` taken from the deployment's secret
    store, never in code.
    """
    conf = {f"spark.sql.catalog.{name}": JDBC_CATALOG, f"spark.sql.catalog.{name}.url": url}
    if driver:
        conf[f"spark.sql.catalog.{name}.driver"] = driver
    for key, value in (options or {}).items():
        conf[f"spark.sql.catalog.{name}.{key}"] = value
    return conf


def split_read_options(spark: SparkSession, table_ident: str, column: str,
                       num_partitions: int, fetch_size: int = 10_000) -> dict[str, str]:
    """Read options that split a foreign table on ``column`` into
    ``num_partitions`` range queries. The bounds come from one min/max
    query, which the JDBC source pushes down to the database."""
    bounds = spark.read.table(table_ident).agg(F.min(column), F.max(column)).collect()[0]
    if bounds[0] is None:
        return {"fetchsize": str(fetch_size)}
    return {"partitionColumn": column, "lowerBound": str(bounds[0]),
            "upperBound": str(bounds[1]), "numPartitions": str(max(1, num_partitions)),
            "fetchsize": str(fetch_size)}
