"""Catalog access: quoting, listing, reading and registering tables.

Names are held raw (as the catalog lists them) and quoted exactly once,
when a statement is built, so names with dots, hyphens, backslashes or
back-ticks never break a statement or address the wrong object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def quote(part: str) -> str:
    """Back-tick quote one name part, doubling embedded back-ticks."""
    return "`" + str(part).replace("`", "``") + "`"


def unquote(part: str) -> str:
    """Undo ``quote`` for names a listing returns already quoted."""
    if len(part) >= 2 and part.startswith("`") and part.endswith("`"):
        return part[1:-1].replace("``", "`")
    return part


def qualified(*parts: str | None) -> str:
    """A dotted, fully quoted identifier from the non-empty parts."""
    return ".".join(quote(p) for p in parts if p is not None and p != "")


def read_table(spark: SparkSession, name: str, options: dict | None = None) -> DataFrame:
    """Read a whole table by its (already quoted) name: all rows and columns."""
    reader = spark.read
    if options:
        reader = reader.options(**options)
    return reader.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    try:
        spark.read.table(name).schema
        return True
    except AnalysisException:
        return False


def create_schema(spark: SparkSession, *parts: str, location: str | None = None) -> None:
    """Create the schema if it does not exist (catalog part optional)."""
    stmt = f"CREATE SCHEMA IF NOT EXISTS {qualified(*parts)}"
    if location:
        stmt += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(stmt)


def register_external_table(spark: SparkSession, table: str, path: str,
                            schema: str = "billing", fmt: str = "parquet") -> str:
    """Register files at ``path`` as ``schema.table`` and return its name.

    An existing registration is re-pointed at ``path``; the files are never
    moved or deleted (the table is external).
    """
    create_schema(spark, schema)
    name = qualified(schema, table)
    location = path.replace("'", "\\'")
    if table_exists(spark, name):
        current = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
        if not current or current[0]["data_type"].rstrip("/") not in (path.rstrip("/"),
                                                                       "file:" + path.rstrip("/")):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{location}'")
    return name


def list_schemas(spark: SparkSession, catalog: str | None = None) -> list[str]:
    """Schema names of a catalog, raw (unquoted). Raises if it cannot list."""
    stmt = "SHOW SCHEMAS" + (f" IN {quote(catalog)}" if catalog else "")
    rows = spark.sql(stmt).collect()
    return [unquote(r[0]) for r in rows]


def list_tables(spark: SparkSession, *schema_parts: str) -> list[str]:
    """Permanent table and view names of a schema; temporary views excluded."""
    rows = spark.sql(f"SHOW TABLES IN {qualified(*schema_parts)}").collect()
    return [r["tableName"] for r in rows if not r["isTemporary"]]


# ------------------------------------------------------------ catalog bindings

_PLAIN_NAME = re.compile(r"[a-z0-9_]+")
_ENCODED = "x_"
_SEP = "__"


def encode_name(name: str) -> str:
    """A session-catalog-safe, case-exact and reversible form of a name.

    Names already made of lower-case letters, digits and single
    underscores are kept; anything else (upper case, hyphens, backslashes,
    spaces, non-ASCII) becomes ``x_`` plus the hex of its UTF-8 bytes.
    """
    if _PLAIN_NAME.fullmatch(name) and _SEP not in name and not name.startswith(_ENCODED) \
            and not name.endswith("_"):
        return name
    return _ENCODED + name.encode("utf-8").hex()


def decode_name(name: str) -> str:
    if name.startswith(_ENCODED):
        try:
            return bytes.fromhex(name[len(_ENCODED):]).decode("utf-8")
        except ValueError:
            return name
    return name


@dataclass(frozen=True)
class CatalogBinding:
    """Where a logical catalog's schemas and tables live in Spark.

    * ``CatalogBinding("main")``: the logical catalog is the Spark catalog
      ``main`` (any catalog plugin: a JDBC catalog, a lakehouse catalog, the
      session catalog); schema and table names pass through, quoted.
    * ``CatalogBinding("spark_catalog", prefix="src")``: several logical
      catalogs share one Spark catalog that has a single namespace level;
      logical schema ``s`` lives in namespace ``src__s``. With
      ``encode=True`` names the catalog cannot hold (hyphens, backslashes,
      case-only differences) are stored in the reversible form of
      ``encode_name``.
    """

    spark_catalog: str | None = None
    prefix: str = ""
    encode: bool = False
    label: str = ""

    @property
    def name(self) -> str:
        return self.label or self.prefix or (self.spark_catalog or "")

    def stored_name(self, name: str) -> str:
        """How a schema or table name is stored in the Spark catalog."""
        return encode_name(name) if self.encode else name

    def namespace(self, schema: str) -> str:
        part = self.stored_name(schema)
        return f"{self.prefix}{_SEP}{part}" if self.prefix else part

    def schema_of(self, namespace: str) -> str | None:
        """The logical schema of a listed namespace, or None if not ours."""
        if self.prefix:
            head = f"{self.prefix}{_SEP}"
            if not namespace.startswith(head):
                return None
            namespace = namespace[len(head):]
        return decode_name(namespace) if self.encode else namespace

    def schema_ident(self, schema: str) -> str:
        return qualified(self.spark_catalog, self.namespace(schema))

    def table_ident(self, schema: str, table: str) -> str:
        return qualified(self.spark_catalog, self.namespace(schema), self.stored_name(table))

    def table_of(self, listed: str) -> str:
        return decode_name(listed) if self.encode else listed

    # Catalog operations -------------------------------------------------

    def list_schemas(self, spark: SparkSession) -> list[str]:
        found = (self.schema_of(ns) for ns in list_schemas(spark, self.spark_catalog))
        return sorted(s for s in found if s is not None)

    def list_tables(self, spark: SparkSession, schema: str) -> list[str]:
        parts = [p for p in (self.spark_catalog, self.namespace(schema)) if p]
        return sorted(self.table_of(t) for t in list_tables(spark, *parts))

    def create_schema(self, spark: SparkSession, schema: str) -> None:
        create_schema(spark, *[p for p in (self.spark_catalog, self.namespace(schema)) if p])

    def table_exists(self, spark: SparkSession, schema: str, table: str) -> bool:
        return table_exists(spark, self.table_ident(schema, table))
