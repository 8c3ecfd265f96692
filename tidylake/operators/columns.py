"""Small column-level operators the jobs are built from: projection with
renames, struct field extraction, required columns, date parsing with a drop,
exact-name column removal, trailing-window filters, case-insensitive names,
ordering and previews."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the listed columns in order, renamed ``source -> target``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def extract_fields(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Add one column per dotted struct path; a NULL struct gives NULL fields."""
    return df.select("*", *[F.col(path).alias(name) for name, path in paths.items()])


def require_columns(df: DataFrame, cols: list[str], empty_is_missing: bool = False) -> DataFrame:
    """Drop rows where any listed column is NULL (or NaN); with
    ``empty_is_missing`` an empty string counts as missing too, as a CSV reader
    would give it."""
    out = df.dropna(subset=cols)
    if empty_is_missing:
        for c in cols:
            out = out.where(F.col(c) != "")
    return out


def drop_unparsed(df: DataFrame, col: str, parse: Callable[[Column], Column]) -> DataFrame:
    """Replace a text column by its parsed value and drop rows that did not parse.

    The value goes through a generator of one row, because the optimizer would otherwise
    parse the text twice, for the filter and for the result.
    """
    return df.withColumn(col, F.explode(F.array(parse(F.col(col))))).where(F.col(col).isNotNull())


def drop_if_present(df: DataFrame, col: str = "point") -> DataFrame:
    """Remove a column when a column of exactly that name (case included) exists."""
    return df.drop(col) if col in df.columns else df


def filter_trailing_days(df: DataFrame, col: str, as_of: str, days: int = 30) -> DataFrame:
    """Rows whose date lies from ``as_of`` minus ``days`` through ``as_of``."""
    end = F.to_date(F.lit(as_of))
    return df.where(F.col(col).between(F.date_sub(end, days), end))


def select_quoted(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns by names that may contain spaces, ignoring case:
    ``"port name"`` finds ``Port Name``."""
    lookup = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(f"`{lookup[n.lower()]}`") for n in names])


def sort_ascending(df: DataFrame, keys: list[str]) -> DataFrame:
    """Total ascending order, NULLs last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def sort_descending(df: DataFrame, key: str, ties: list[str] = ()) -> DataFrame:
    """Descending on ``key`` with NULLs last, ties broken ascending."""
    return df.orderBy(F.desc_nulls_last(key), *[F.asc_nulls_last(t) for t in ties])


def top_k(df: DataFrame, key: str, k: int, ties: list[str] = ()) -> DataFrame:
    """The ``k`` largest rows by ``key`` (planned as a per-partition top-k merge,
    not a global sort)."""
    return sort_descending(df, key, ties).limit(k)


def preview(df: DataFrame, n: int = 5) -> None:
    """Print the schema and a few rows with long values truncated."""
    df.printSchema()
    df.show(n, truncate=True)


def encode_json(struct: Column) -> Column:
    """A record as JSON text, keeping NULL fields."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
