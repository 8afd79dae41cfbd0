"""Copying a schema so that readers see all its tables switch at once.

Each run writes its tables into a schema of its own. A property of the target
schema names the run that readers use, and changing it is a single catalog
statement: until then a run is invisible, and it can stop or fail anywhere.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ..sources.catalog import CatalogBinding
from ..sources.sinks import TableName
from .replicate import ReplicationError, copy_table

CURRENT = "published_schema"


def published_schema(spark: SparkSession, target: CatalogBinding, schema: str) -> str | None:
    """The schema that holds the tables last published as ``schema``; None if
    there are none. Readers ask once and then read all tables from it."""
    for name, value in spark.sql(f"DESCRIBE SCHEMA EXTENDED {target.schema_ident(schema)}").collect():
        if name == "Properties":
            for entry in value.strip("()").split("), ("):
                key, _, found = entry.strip("()").partition(",")
                if key == CURRENT:
                    return found.strip()
    return None


def publish_schema(spark: SparkSession, source: CatalogBinding, target: CatalogBinding, schema: str) -> str:
    """Copy all tables of ``schema`` and publish them in one step.

    Returns the schema that now holds them. If a table can't be copied, raises
    ``ReplicationError`` with the reason, and readers keep what they had.
    Schemas of earlier runs stay, for readers that still use them.
    """
    target.create_schema(spark, schema)
    run = f"{schema}_run_{uuid.uuid4().hex[:12]}"
    target.create_schema(spark, run)
    for table in source.list_tables(spark, schema):
        try:
            copy_table(spark, source.table_ident(schema, table), TableName(target.spark_catalog, target.namespace(run), target.stored_name(table)))
        except Exception as error:
            raise ReplicationError(f"{schema}.{table} could not be copied, nothing was published: {error}") from error
    spark.sql(f"ALTER SCHEMA {target.schema_ident(schema)} SET DBPROPERTIES ('{CURRENT}' = '{run}')")
    return run
