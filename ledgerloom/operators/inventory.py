"""Planning and checking catalog copies from listings: which tables a copy
would move, where names collide, what a manifest gets wrong, how large the
estate is, and how copied schemas drifted from their sources.

These jobs work on the catalog listing tables (``catalog_tables``,
``table_columns``, ``copy_manifest``), so a plan can be reviewed before any
data moves, at the scale of the listing rather than of the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..functions.windows import grouped_row_number

def target_schema_name(schema: Column) -> Column:
    """Each backslash in a schema name becomes an underscore."""
    return F.replace(schema, F.lit("\\"), F.lit("_"))


def trimmed(text: Column) -> Column:
    return strip_space(text)


def catalog_copy_plan(tables: DataFrame, source_catalog: str, target_catalog: str) -> DataFrame:
    """Source-to-target pairs of a whole-catalog copy.

    Views and ``information_schema`` (tested after renaming) are left out;
    names are otherwise kept exactly, and a name listed under two ids gives
    two rows.
    """
    renamed = target_schema_name(F.col("table_schema"))
    return (tables.where((F.col("table_catalog") == source_catalog)
                         & (F.col("table_type") != "VIEW")
                         & (renamed != "information_schema"))
            .select("table_id", F.col("table_catalog").alias("source_catalog"),
                    F.col("table_schema").alias("source_schema"), "table_name",
                    F.lit(target_catalog).alias("target_catalog"),
                    renamed.alias("target_schema"), F.col("table_name").alias("target_table")))


def distinct_entries(manifest: DataFrame) -> DataFrame:
    """One row per manifest ``entry_id`` (repeats are exact copies)."""
    return manifest.dropDuplicates(["entry_id"])


def manifest_copy_plan(manifest: DataFrame) -> DataFrame:
    """Manifests expanded into ordered source/target pairs (``step`` is the
    1-based order within a manifest by position, then entry id). A very
    large manifest is numbered across many tasks, not sorted in one."""
    entries = grouped_row_number(distinct_entries(manifest), "manifest_name",
                                 ["position", "entry_id"], "step")
    return entries.select(
        "entry_id", "manifest_name", "step",
        "source_catalog", "source_schema", "table_name", "target_catalog",
        F.col("source_schema").alias("target_schema"), F.col("table_name").alias("target_table"),
        F.col("target_catalog").isNotNull().alias("mapped"))


def target_key(catalog: Column, schema: Column, table: Column) -> Column:
    """Lower-cased dotted target name; target catalogs fold case."""
    return F.lower(F.concat_ws(".", catalog, target_schema_name(schema), table))


def target_name_collisions(tables: DataFrame) -> DataFrame:
    """Source tables a catalog copy would write to the same target table.

    Keys are counted with a grouped aggregation (partial counts per task, so
    a key shared by a huge number of tables still costs one row per task),
    and only keys held more than once travel back to the listing rows; that
    side is small and is normally broadcast.
    """
    names = (F.col("table_catalog"), F.col("table_schema"), F.col("table_name"))
    # Names can hold dots, so the parts are compared, not the dotted name.
    parts = {"_catalog": F.lower(names[0]), "_schema": F.lower(target_schema_name(names[1])), "_table": F.lower(names[2])}
    keyed = (tables.where(F.col("table_type") != "VIEW")
             .withColumns({"target_key": target_key(*names), **parts}))
    shared = (keyed.groupBy(*parts).agg(F.count(F.lit(1)).alias("sources"))
              .where(F.col("sources") > 1))
    return (keyed.join(shared, on=list(parts))
            .select("table_id", "table_catalog", "table_schema", "table_name", "target_key",
                    "sources"))


def catalog_inventory_summary(tables: DataFrame) -> DataFrame:
    """Tables, formats, partitioned tables, rows and newest change per
    catalog, schema and table type."""
    return (tables.groupBy("table_catalog", "table_schema", "table_type")
            .agg(F.count(F.lit(1)).alias("tables"),
                 F.count_distinct("data_source_format").alias("formats"),
                 F.count(F.when(F.size("partition_columns") > 0, True)).alias("partitioned"),
                 F.sum("estimated_rows").alias("estimated_rows"),
                 F.max("last_altered").alias("newest_change")))


def manifest_validation(manifest: DataFrame, tables: DataFrame) -> DataFrame:
    """Manifest entries that would fail or misbehave, with their issues.

    Issues: ``unmapped`` (no target catalog), ``untrimmed`` (names with edge
    white space), ``missing`` (no exactly equal listed table), ``duplicate``
    (same source named twice in a manifest) and ``view``.
    """
    entries = distinct_entries(manifest)
    listed = (tables.groupBy(F.col("table_catalog").alias("source_catalog"),
                             F.col("table_schema").alias("source_schema"), "table_name")
              .agg(F.max(F.col("table_type") == "VIEW").alias("_is_view")))
    source = ["manifest_name", "source_catalog", "source_schema", "table_name"]
    repeated = (entries.groupBy(*source).agg(F.count(F.lit(1)).alias("_copies"))
                .where(F.col("_copies") > 1))
    checked = (entries.join(listed, on=["source_catalog", "source_schema", "table_name"],
                            how="left")
               .join(repeated, on=source, how="left"))
    untrimmed = ((F.col("source_catalog") != trimmed(F.col("source_catalog")))
                 | (F.col("source_schema") != trimmed(F.col("source_schema")))
                 | (F.col("table_name") != trimmed(F.col("table_name"))))
    flags = [
        F.when(F.col("target_catalog").isNull(), F.lit("unmapped")),
        F.when(untrimmed, F.lit("untrimmed")),
        F.when(F.col("_is_view").isNull(), F.lit("missing")),
        F.when(F.col("_copies") > 1, F.lit("duplicate")),
        F.when(F.col("_is_view"), F.lit("view")),
    ]
    issues = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return (checked.select("entry_id", "manifest_name", issues.alias("issues"))
            .where(F.size("issues") > 0))


def schema_drift(columns: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped in a source since its copy.

    Each side of a table is taken at its latest capture. Names match after
    trimming and lower-casing; types compare lower-cased. If a side lists one
    name with several types, its type is all of them, sorted and joined by
    `` | ``. Every step is a grouped aggregation
    or a join to one, never a window over a table's rows, so a table with a
    huge number of columns is combined map-side rather than held by one
    task.
    """
    latest = columns.groupBy("table_id", "side").agg(F.max("captured_at").alias("captured_at"))
    snap = (columns.join(latest, on=["table_id", "side", "captured_at"], how="left_semi")
            .select("table_id", "side", F.lower(trimmed(F.col("column_name"))).alias("column_name"),
                    F.lower(F.col("data_type")).alias("data_type")))
    is_src, is_tgt = F.col("side") == "source", F.col("side") == "target"

    def types(of_side: Column) -> Column:
        found = F.array_sort(F.collect_set(F.when(of_side, F.col("data_type"))))
        return F.when(F.size(found) > 0, F.array_join(found, " | "))

    per_column = (snap.groupBy("table_id", "column_name")
                  .agg(types(is_src).alias("source_type"), types(is_tgt).alias("target_type"),
                       F.max(is_src).alias("_in_src"), F.max(is_tgt).alias("_in_tgt")))
    both_sides = (latest.groupBy("table_id").agg(F.count_distinct("side").alias("_sides"))
                  .where(F.col("_sides") == 2).select("table_id"))
    change = (F.when(~F.col("_in_tgt"), "added")
              .when(~F.col("_in_src"), "dropped")
              .when(~F.col("source_type").eqNullSafe(F.col("target_type")), "retyped"))
    return (per_column.join(both_sides, on="table_id", how="left_semi")
            .withColumn("change", change).where(F.col("change").isNotNull())
            .select("table_id", "column_name", "change", "source_type", "target_type"))


# A managed Parquet table refuses column names with one of these.
REFUSED_CHARACTERS = r"[ ,;{}()\n\t=]"


def uncopyable_columns(columns: DataFrame) -> DataFrame:
    """Source columns that would make the copy of their table fail.

    Of each table the latest source capture counts, names taken as they are.
    ``problems`` lists ``character`` (a character that managed tables refuse in
    names) and ``duplicate`` (another column differs only by case).
    """
    source = columns.where("side = 'source'")
    latest = source.groupBy("table_id").agg(F.max("captured_at").alias("captured_at"))
    names = source.join(latest, ["table_id", "captured_at"], "left_semi").select("table_id", "column_name").distinct()
    twins = names.groupBy("table_id", F.lower("column_name").alias("_folded")).agg(F.collect_list("column_name").alias("_names"))
    checked = twins.select("table_id", F.explode("_names").alias("column_name"), (F.size("_names") > 1).alias("_twin"))
    problems = F.array_compact(F.array(F.when(F.col("column_name").rlike(REFUSED_CHARACTERS), "character"), F.when(F.col("_twin"), "duplicate")))
    return checked.select("table_id", "column_name", problems.alias("problems")).where(F.size("problems") > 0)


def balanced_copy_batches(tables: DataFrame, source_catalog: str, workers: int = 4) -> DataFrame:
    """The tables of a catalog copy, dealt to ``workers`` with about equal rows.

    ``table_rows`` is the estimate of the listing, or the mean of the others
    where that is missing or negative. Tables go from the largest to the
    smallest, each to the worker with the fewest rows so far, so no worker has
    more rows than the least loaded one plus its own smallest table. Equal
    tables go by ``table_id``: the order of the listing doesn't matter. Ids and
    sizes pass through the driver, as the names do when the catalog is copied.
    """
    ids = catalog_copy_plan(tables, source_catalog, source_catalog).select("table_id")
    listed = tables.join(ids, "table_id", "left_semi").select(
        "table_id", "table_schema", "table_name", F.when(F.col("estimated_rows") >= 0, F.col("estimated_rows")).alias("_known"))
    total, known = listed.agg(F.sum(F.col("_known").cast("decimal(38,0)")), F.count("_known")).first()
    mean = int(total) // known if known else 0
    sized = listed.select("table_id", "table_schema", "table_name", F.coalesce("_known", F.lit(mean).cast("long")).alias("table_rows"))
    loads = [(0, worker) for worker in range(1, workers + 1)]
    dealt = []
    for table_id, rows in sized.select("table_id", "table_rows").orderBy(F.desc("table_rows"), "table_id").toLocalIterator():
        load, worker = loads[0]
        heapq.heapreplace(loads, (load + rows, worker))
        dealt.append((table_id, worker))
    return sized.join(tables.sparkSession.createDataFrame(dealt, "table_id long, batch int"), "table_id")
