"""What changed on a server from one collection to the next.

A collection is compared with the same server's nearest earlier one that holds the
same thing: a definition of the same table, or a plan of the same query class. So
a collection that lacks one kind of data does not hide a later change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.operators.fleet import hosts
from querylens.operators.plan_text import plan_accesses

_NAMED = r"^[^`]*`(?:[^`]|``)*`"


def changes_since_previous(collections: DataFrame, values: DataFrame, thing: str, part: str) -> DataFrame:
    """Parts of a thing whose ``value`` differs from the server's previous collection of that thing.

    ``values`` has collection_id, ``thing``, ``part`` and value; a row without a part
    only says that the collection holds the thing. The window runs over the
    collections of one server that hold one thing.

    The values are merged, never broadcast: definitions and plans compress so well that
    their files look small enough for one machine when their rows are not.
    """
    values = values.hint("merge")
    keys = ["host", "collection_id", "previous_collection_id", thing]
    order = Window.partitionBy("host", thing).orderBy("collected_at", "collection_id")
    pairs = (
        values.select("collection_id", thing).distinct().join(hosts(collections), "collection_id")
        .select("host", "collection_id", F.lag("collection_id").over(order).alias("previous_collection_id"), thing)
        .where("previous_collection_id is not null"))
    new = pairs.join(values, ["collection_id", thing]).select(*keys, part, F.col("value").alias("new"))
    old = pairs.join(values.withColumnRenamed("collection_id", "previous_collection_id"), ["previous_collection_id", thing]).select(
        *keys, part, F.col("value").alias("old"))
    return new.unionByName(old, allowMissingColumns=True).groupBy(*keys, part).agg(
        F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))


def definition_elements(table_definitions: DataFrame) -> DataFrame:
    """(collection_id, table_name, element, value): columns, keys and options of each definition.

    An element is named by its text up to its first quoted name. ``options`` is what
    follows the list of elements, without the next number of an auto-increment column.
    """
    defs = table_definitions.groupBy("collection_id", "table_name").agg(F.min(F.col("ddl").cast("binary")).cast("string").alias("ddl"))
    lines = F.slice(F.split("ddl", "\n"), F.lit(2), F.size(F.split("ddl", "\n")))
    closing = F.array_position(F.transform("lines", lambda x: x.startswith(")")), True).cast("int")
    split = defs.select("collection_id", "table_name", lines.alias("lines")).withColumn("closing", closing).where("closing > 0")
    options = F.regexp_replace(F.array_join(F.slice("lines", F.col("closing"), F.size("lines")), "\n"), " AUTO_INCREMENT=[0-9]+", "")
    text = F.transform(F.slice("lines", F.lit(1), F.col("closing") - 1), lambda x: F.regexp_replace(F.trim(x), r",\z", ""))
    named = F.regexp_extract("value", _NAMED, 0)
    name = F.when(F.col("value").startswith("PRIMARY KEY"), "PRIMARY KEY").when(named != "", named).otherwise(F.col("value"))
    elements = split.select("collection_id", "table_name", F.explode(text).alias("value")).select(
        "collection_id", "table_name", name.alias("element"), "value").groupBy("collection_id", "table_name", "element").agg(
        F.array_join(F.array_sort(F.collect_list("value")), "\n").alias("value"))
    return elements.unionByName(split.select("collection_id", "table_name", F.lit("options").alias("element"), options.alias("value")))


def schema_changes(collections: DataFrame, table_definitions: DataFrame) -> DataFrame:
    """Columns, keys and options that were added, dropped or altered."""
    return changes_since_previous(collections, definition_elements(table_definitions), "table_name", "element").withColumnsRenamed(
        {"old": "old_definition", "new": "new_definition"})


def plan_changes(collections: DataFrame, plan_lines: DataFrame) -> DataFrame:
    """Tables that a query class's plan reads in another way than before."""
    accesses = plan_accesses(plan_lines).withColumnRenamed("access", "value")
    return changes_since_previous(collections, accesses, "class_id", "table_name").withColumnsRenamed(
        {"old": "old_access", "new": "new_access"})


def change_report(settings: DataFrame, definitions: DataFrame, plans: DataFrame, new_classes: DataFrame, slower_classes: DataFrame) -> DataFrame:
    """All changes of a server in one table: kind, subject, and old and new value as text."""
    def rows(changes: DataFrame, kind: str, subject: list[str], old: str | None, new: str) -> DataFrame:
        return changes.select(
            "host", "collection_id", "previous_collection_id", F.lit(kind).alias("kind"), F.concat_ws(" ", *subject).alias("subject"),
            (F.col(old) if old else F.lit(None)).cast("string").alias("old_value"), F.col(new).cast("string").alias("new_value"))

    return (
        rows(settings, "setting", ["name"], "old_value", "new_value")
        .unionByName(rows(definitions, "definition", ["table_name", "element"], "old_definition", "new_definition"))
        .unionByName(rows(plans, "plan", ["class_id", "table_name"], "old_access", "new_access"))
        .unionByName(rows(new_classes, "new_class", ["class_id"], None, "queries"))
        .unionByName(rows(slower_classes, "slower_class", ["class_id"], "old_p95", "new_p95")))
