"""Table reshaping: deduplication, unions by name, pivot and unpivot, spines, star
selects, frequency lists and NULL clean-up.

Column lists come from ``df.schema``; every operator is a plain DataFrame plan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def deduplicate(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each partition by ``order_by``. Spark keeps only the top row
    of every partition before the shuffle (a window group limit)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def union_relations(relations: Sequence[tuple[str, DataFrame]], column_override: Mapping[str, str] | None = None,
                    include: Sequence[str] | None = None, exclude: Sequence[str] | None = None,
                    source_column_name: str | None = "source_relation",
                    where: str | None = None) -> DataFrame:
    """UNION ALL by column name over ``(name, frame)`` pairs.

    Columns are those of the first relation in order, then new ones as they appear;
    names match without regard to case and keep the first spelling and type seen,
    unless ``column_override`` gives a type. A relation lacking a column gets NULL.
    Each row is tagged with its relation's name in ``source_column_name``.
    """
    include_l = {c.lower() for c in include} if include else None
    exclude_l = {c.lower() for c in exclude} if exclude else set()
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    columns: dict[str, tuple[str, T.DataType]] = {}
    for _, df in relations:
        for field in df.schema.fields:
            key = field.name.lower()
            if key in exclude_l or (include_l is not None and key not in include_l) or key in columns:
                continue
            columns[key] = (field.name, field.dataType)
    parts = []
    for name, df in relations:
        present = {f.name.lower(): f.name for f in df.schema.fields}
        exprs = []
        for key, (spelled, dtype) in columns.items():
            target = override.get(key, dtype)
            c = F.col(present[key]) if key in present else F.lit(None)
            exprs.append(c.cast(target).alias(spelled))
        if source_column_name:
            exprs.append(F.lit(name).alias(source_column_name))
        part = df.select(*exprs)
        if where:
            part = part.filter(F.expr(where))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern (``%`` and ``_``) as an anchored, case-insensitive regex."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
    return "(?i)^" + "".join(out) + "$"


def matching_names(names: Sequence[str], pattern: str, exclude: str | None = None) -> list[str]:
    """Names matching a LIKE pattern, minus those matching ``exclude``, sorted."""
    keep = re.compile(like_to_regex(pattern))
    drop = re.compile(like_to_regex(exclude)) if exclude else None
    return sorted(n for n in names if keep.match(n) and not (drop and drop.match(n)))


def pivot(df: DataFrame, by: Sequence[str], col: str, values: Sequence, agg: str = "sum", cmp: str = "=",
          prefix: str = "", suffix: str = "", then_value=1, else_value=0, quote_identifiers: bool = True,
          distinct: bool = False) -> DataFrame:
    """One conditional aggregate column per value: ``agg(case when col <cmp> value then
    then_value else else_value end)``. An absent cell is ``else_value`` (0 by default),
    not NULL. Without quoting, column names are slugified."""
    ops = {"=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v,
           ">": lambda c, v: c > v, "<=": lambda c, v: c <= v, ">=": lambda c, v: c >= v}
    aggs = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "count": F.count}
    distinct_aggs = {"sum": F.sum_distinct, "count": F.count_distinct, "max": F.max, "min": F.min,
                     "avg": lambda c: F.sum_distinct(c) / F.count_distinct(c)}
    exprs = []
    for v in values:
        case = F.when(ops[cmp](F.col(col), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        name = f"{prefix}{v}{suffix}" if quote_identifiers else slugify(f"{prefix}{v}{suffix}")
        fn = distinct_aggs[agg] if distinct else aggs[agg]
        exprs.append(fn(case).alias(name))
    return df.groupBy(*by).agg(*exprs)


def slugify(text: str) -> str:
    """Lower case, blanks and hyphens to ``_``, other marks removed, ``_`` before a leading digit."""
    slug = re.sub(r"[^a-z0-9_]+", "", re.sub(r"[ \-]+", "_", text.lower()))
    return f"_{slug}" if slug[:1].isdigit() else slug


def unpivot(df: DataFrame, cast_to: str = "string", exclude: Sequence[str] = (), remove: Sequence[str] = (),
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Wide to long: ``exclude`` columns are kept as ids, ``remove`` dropped, every other
    column becomes a ``(field_name, value)`` row, cast to ``cast_to``; NULLs are kept."""
    dropped = {c.lower() for c in remove}
    kept = {c.lower() for c in exclude}
    ids = [c for c in df.columns if c.lower() in kept]
    values = [c for c in df.columns if c not in ids and c.lower() not in dropped]
    casted = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in values])
    return casted.unpivot(ids, values, field_name, value_name)


def date_spine(spark: SparkSession, datepart: str, start: str, end: str) -> DataFrame:
    """One row per ``datepart`` from ``start`` (included) to ``end`` (excluded), as
    ``date_<datepart>``; generated by ``spark.range`` so it is split across tasks."""
    unit = datepart.upper()
    begin = F.to_timestamp_ntz(F.lit(start))
    finish = F.to_timestamp_ntz(F.lit(end))
    n = spark.range(1).select(F.timestamp_diff(unit, begin, finish).alias("n")).first()["n"]
    steps = spark.range(0, max(int(n), 0))
    out = steps.select(F.timestamp_add(unit, F.col("id"), begin).alias(f"date_{datepart.lower()}"))
    return out.filter(F.col(f"date_{datepart.lower()}") < finish)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1 to ``upper_bound`` as ``generated_number``."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def column_values(df: DataFrame, col: str, max_records: int, where: str | None = None) -> DataFrame:
    """The ``max_records`` most frequent values of ``col`` (ties by value), ranked.
    The top-k keeps k rows per task before merging; only those k rows are ranked."""
    src = df.filter(F.expr(where)) if where else df
    counts = src.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    top = counts.orderBy(*order).limit(max_records)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "value", "n")


def star(df: DataFrame, exclude: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns except ``exclude`` (matched without regard to case), renamed
    ``prefix + name + suffix``, in table order."""
    dropped = {c.lower() for c in exclude}
    return df.select(*[F.col(c).alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in dropped])


def nullcheck_table(df: DataFrame) -> DataFrame:
    """Every string column's exact empty string becomes NULL; nothing is trimmed."""
    exprs = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
             else F.col(f.name) for f in df.schema.fields]
    return df.select(*exprs)
