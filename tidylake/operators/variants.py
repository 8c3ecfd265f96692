"""Names that differ only in form and so split one port, state or measure across groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidylake.functions.text import canonical_name, tidy_name


def port_name_variants(clean: DataFrame) -> DataFrame:
    """Stored spellings whose canonical form has two or more spellings.

    Rows are counted per exact spelling first, so the Unicode normalisation runs
    once per distinct name rather than once per row.
    """
    spellings = (clean.where(F.col("port_name").isNotNull())
                 .groupBy("port_name").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("canonical", canonical_name("port_name")))
    w = Window.partitionBy("canonical")
    return (spellings.withColumn("spellings", F.count(F.lit(1)).over(w))
            .where(F.col("spellings") >= 2)
            .select("canonical", "port_name", "rows"))


NAME_COLUMNS = ("port_name", "state", "border", "measure")


#: Most distinct spellings that a join broadcasts.
BROADCAST_SPELLINGS = 500_000


def standard_spellings(clean: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """Each stored value (``column``, ``stored``) with the ``standard`` spelling of its name.

    Values of a column are one name when their tidy forms are equal in lower case. Its
    standard spelling is the tidy form on most rows; of several, the first in code
    point order. All columns are counted in one pass.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("stored")) for c in columns])
    spellings = (clean.select(F.explode(values).alias("v")).select("v.*").where(F.col("stored").isNotNull())
                 .groupBy("column", "stored").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("tidy", tidy_name("stored")).withColumn("name", F.lower("tidy")))
    tidy = Window.partitionBy("column", "name", "tidy")
    best = Window.partitionBy("column", "name").orderBy(F.desc("tidy_rows"), "tidy")
    return (spellings.withColumn("tidy_rows", F.sum("rows").over(tidy))
            .withColumn("standard", F.first("tidy").over(best)).select("column", "stored", "standard"))


def standardise_names(clean: DataFrame, spellings: DataFrame, columns: tuple[str, ...] = NAME_COLUMNS) -> DataFrame:
    """The same rows with the standard spelling in each of ``columns``; null stays null.
    ``spellings`` is a stored table, broadcast only when its counted rows are few."""
    few, out = spellings.count() <= BROADCAST_SPELLINGS, clean
    for column in columns:
        names = spellings.where(F.col("column") == column).select(F.col("stored").alias(column), "standard")
        out = out.join(F.broadcast(names) if few else names, column, "left").withColumn(column, F.col("standard")).drop("standard")
    return out.select(*clean.columns)
