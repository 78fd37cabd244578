"""Data-quality checks. Each returns the violating rows (or groups) as a DataFrame,
so a check is itself a distributed query and can be counted, stored or joined.

:func:`quality_report` turns checks into one row each with a failure count and a
status; row-level checks on the same table are fused into a single aggregate so
the table is scanned once for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Checks of the pipeline
# ---------------------------------------------------------------------------


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL key values that occur more than once, with their count."""
    keyed = df.dropna(subset=list(cols))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is below 0; NULL passes."""
    return df.filter(F.col(col) < 0)


@dataclass(frozen=True)
class Check:
    """A named check: either a predicate that flags failing rows of ``table``, or a
    ready DataFrame of violations (``violations``) whose rows are counted, or whose
    ``weight`` column is summed when given."""

    name: str
    severity: str  # "error" or "warn"
    table: DataFrame | None = None
    failing: Column | None = None
    violations: DataFrame | None = None
    weight: str | None = None
    where: Column | None = None  # only rows meeting this condition are tested
    threshold: int = 0  # the check fails when more than this many rows fail


@dataclass(frozen=True)
class Rule:
    """A condition that every row of a stored table should meet: on the whole row, or on one
    ``column``, which ``expression`` then continues."""

    name: str
    table: str
    expression: str
    column: str | None = None


def _count_frame(check: Check) -> DataFrame:
    if check.violations is not None:
        df = check.violations if check.where is None else check.violations.filter(check.where)
        total = F.sum(F.col(check.weight)) if check.weight else F.count(F.lit(1))
        return df.agg(F.coalesce(total, F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit(check.name).alias("check_name"), F.lit(check.severity).alias("severity"), "failures",
            F.lit(check.threshold).cast("bigint").alias("_threshold"))
    raise ValueError(f"check {check.name} has no violations frame")


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``check_name, severity, failures, status, blocking``.

    ``status`` is ``pass`` when no more rows fail than the check's threshold (0 by
    default), else the severity. ``blocking`` is true on every row when any error check
    fails; a warning never blocks. Predicate checks that share a table are evaluated in
    one aggregate over it; a check's ``where`` limits the rows it tests.
    """
    frames: list[DataFrame] = []
    by_table: dict[int, list[Check]] = {}
    tables: dict[int, DataFrame] = {}
    for chk in checks:
        if chk.failing is not None:
            by_table.setdefault(id(chk.table), []).append(chk)
            tables[id(chk.table)] = chk.table
        else:
            frames.append(_count_frame(chk))
    for key, group in by_table.items():
        def tested(c: Check) -> Column:
            cond = F.coalesce(c.failing, F.lit(False))
            return cond if c.where is None else cond & F.coalesce(c.where, F.lit(False))
        counts = tables[key].agg(*[F.count_if(tested(c)).alias(f"c{i}") for i, c in enumerate(group)])
        stack = ", ".join(f"'{c.name}', '{c.severity}', c{i}, CAST({int(c.threshold)} AS BIGINT)"
                          for i, c in enumerate(group))
        frames.append(counts.selectExpr(
            f"stack({len(group)}, {stack}) as (check_name, severity, failures, _threshold)"))
    report = reduce(DataFrame.unionByName, frames).withColumn("failures", F.col("failures").cast("bigint"))
    failed = F.col("failures") > F.col("_threshold")
    status = F.when(failed, F.col("severity")).otherwise(F.lit("pass"))
    # The report holds one row per check, so this window spans a handful of rows.
    blocking = F.max(F.when((F.col("severity") == "error") & failed, True)
                     .otherwise(False)).over(Window.partitionBy())
    return report.select("check_name", "severity", "failures", status.alias("status"),
                         blocking.alias("blocking"))


# ---------------------------------------------------------------------------
# Generic checks
# ---------------------------------------------------------------------------


def accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside the optional bounds; NULL passes."""
    c = F.col(col)
    outside = F.lit(False)
    if min_value is not None:
        outside = outside | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        outside = outside | ((c > max_value) if inclusive else (c >= max_value))
    return df.filter(outside)


def at_least_one(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups without a single non-NULL ``col``, with their row count. Ungrouped, an
    empty table fails with a count of 0."""
    if by:
        grouped = df.groupBy(*by).agg(F.count(col).alias("_n_values"), F.count(F.lit(1)).alias("n_rows"))
    else:
        grouped = df.agg(F.count(col).alias("_n_values"), F.count(F.lit(1)).alias("n_rows"))
    return grouped.filter(F.col("_n_values") == 0).drop("_n_values")


def cardinality_equality(a: DataFrame, col_a: str, b: DataFrame, col_b: str,
                         names: tuple[str, str] = ("a", "b"), value_name: str = "value") -> DataFrame:
    """``(value, count)`` pairs found on one side only, tagged with that side.

    One full outer join of the two count tables on the value, null-safe, replaces
    two set differences and their two shuffles.
    """
    ca = a.groupBy(F.col(col_a).alias(value_name)).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(F.col(col_b).alias(value_name)).agg(F.count(F.lit(1)).alias("_nb"))
    both = ca.join(cb, ca[value_name].eqNullSafe(cb[value_name]), "full").select(
        F.coalesce(ca[value_name], cb[value_name]).alias(value_name), "_na", "_nb")
    differs = F.col("_na").isNull() | F.col("_nb").isNull() | (F.col("_na") != F.col("_nb"))
    side = F.explode(F.array(
        F.when(F.col("_na").isNotNull(), F.struct(F.lit(names[0]).alias("side"), F.col("_na").alias("n_rows"))),
        F.when(F.col("_nb").isNotNull(), F.struct(F.lit(names[1]).alias("side"), F.col("_nb").alias("n_rows"))),
    )).alias("_s")
    return (both.filter(differs).select(value_name, side).filter(F.col("_s").isNotNull())
            .select(F.col("_s.side").alias("side"), value_name, F.col("_s.n_rows").alias("n_rows")))


def _group_counts(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    by = list(by)
    if not by:
        # Whole-table counts: each side is one row, joined on a constant key.
        ca = a.agg(F.count(F.lit(1)).alias("count_a")).withColumn("_all", F.lit(1))
        cb = b.agg(F.count(F.lit(1)).alias("count_b")).withColumn("_all", F.lit(1))
        return ca.join(cb, "_all", "full").drop("_all")
    ca = a.groupBy(*by).agg(F.count(F.lit(1)).alias("count_a"))
    cb = b.groupBy(*by).agg(F.count(F.lit(1)).alias("count_b"))
    return ca.join(cb, by, "full")


def equal_rowcount(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Groups present on both sides whose row counts differ, with ``difference``.
    A group missing on one side passes; the check's failures are the summed difference."""
    counts = _group_counts(a, b, by)
    return (counts.filter(F.col("count_a").isNotNull() & F.col("count_b").isNotNull()
                          & (F.col("count_a") != F.col("count_b")))
            .withColumn("difference", F.abs(F.col("count_a") - F.col("count_b"))))


def fewer_rows_than(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``row_count_delta`` = excess of ``a`` over ``b`` when ``a`` has more,
    1 when equal, else 0; a group missing on either side gets 0. Fails when the
    deltas sum above 0."""
    counts = _group_counts(a, b, by)
    delta = (F.when(F.col("count_a").isNull() | F.col("count_b").isNull(), F.lit(0))
             .when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b"))
             .when(F.col("count_a") == F.col("count_b"), F.lit(1))
             .otherwise(F.lit(0)))
    return counts.withColumn("row_count_delta", delta.cast("bigint"))


def equality(a: DataFrame, b: DataFrame, compare_columns: Sequence[str] | None = None,
             exclude_columns: Sequence[str] | None = None, precision: int | None = None,
             round_fn=None) -> DataFrame:
    """Distinct rows of ``a`` missing from ``b`` (``a_minus_b``) and the reverse
    (``b_minus_a``), NULL equal to NULL. Numeric columns are rounded to ``precision``
    places first when it is given and non-zero.

    One grouped aggregate over both sides tagged by origin computes both set
    differences with a single shuffle.
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    cols = list(compare_columns or a.columns)
    if exclude_columns:
        lowered = {c.lower() for c in exclude_columns}
        cols = [c for c in cols if c.lower() not in lowered]

    def prepared(df: DataFrame, origin: str) -> DataFrame:
        exprs = []
        for c in cols:
            dtype = dict(df.dtypes)[c]
            if precision and dtype in ("double", "float") or (precision and dtype.startswith("decimal")):
                rounded = round_fn(F.col(c), precision) if round_fn else F.round(F.col(c), precision)
                exprs.append(rounded.alias(c))
            else:
                exprs.append(F.col(c))
        return df.select(*exprs, F.lit(origin).alias("_origin"))

    tagged = prepared(a, "a").unionByName(prepared(b, "b"))
    sides = tagged.groupBy(*cols).agg(F.max((F.col("_origin") == "a").cast("int")).alias("_in_a"),
                                      F.max((F.col("_origin") == "b").cast("int")).alias("_in_b"))
    which = F.when(F.col("_in_b") == 0, F.lit("a_minus_b")).when(F.col("_in_a") == 0, F.lit("b_minus_a"))
    return sides.filter((F.col("_in_a") == 0) | (F.col("_in_b") == 0)).select(which.alias("which_diff"), *cols)


def expression_is_true(df: DataFrame, expression: str | Column, column: str | None = None) -> DataFrame:
    """Rows for which the predicate is false; a NULL result passes.

    With ``column``, the text ``expression`` continues it: ``column="n", expression="<= 3"``.
    """
    if column is not None:
        expression = f"`{column}` {expression}"
    cond = F.expr(expression) if isinstance(expression, str) else expression
    return df.filter(~cond)


def mutually_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str] = (),
                              gaps: str = "allowed", zero_length_range_allowed: bool = False,
                              open_upper=None) -> DataFrame:
    """Ranges that are inverted, empty (unless allowed) or that overlap the next range.

    Within a partition, ranges are ordered by lower then upper bound. The upper
    bound is compared with the next lower bound using ``<=`` (gaps ``allowed``),
    ``=`` (``not_allowed``) or ``<`` (``required``). A NULL upper bound stands for
    ``open_upper`` when given. Returns the violating rows with ``lower_bound``,
    ``upper_bound`` and ``next_lower_bound``.
    """
    lo = F.col(lower)
    up = F.coalesce(F.col(upper), F.lit(open_upper)) if open_upper is not None else F.col(upper)
    bounded = df.select(*partition_by, lo.alias("lower_bound"), up.alias("upper_bound"))
    # Identical ranges are combined (with their count) before the window, so a pile of
    # copies never lands in one task; every copy but the last has its own range next.
    copies = bounded.groupBy(*partition_by, "lower_bound", "upper_bound").agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*partition_by).orderBy("lower_bound", "upper_bound")
    distinct = copies.withColumn("_next", F.lead("lower_bound").over(w))
    each = distinct.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    ranged = each.select(*partition_by, "lower_bound", "upper_bound",
                         F.when(F.col("_copy") < F.col("_copies"), F.col("lower_bound"))
                         .otherwise(F.col("_next")).alias("next_lower_bound"))
    ordered_ok = (F.col("lower_bound") <= F.col("upper_bound")) if zero_length_range_allowed \
        else (F.col("lower_bound") < F.col("upper_bound"))
    nxt = F.col("next_lower_bound")
    if gaps == "allowed":
        adjacent_ok = F.col("upper_bound") <= nxt
    elif gaps == "not_allowed":
        adjacent_ok = F.col("upper_bound") == nxt
    elif gaps == "required":
        adjacent_ok = F.col("upper_bound") < nxt
    else:
        raise ValueError("gaps must be allowed, not_allowed or required")
    valid = F.coalesce(ordered_ok, F.lit(False)) & (nxt.isNull() | F.coalesce(adjacent_ok, F.lit(False)))
    return ranged.filter(~valid)


def not_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Distinct values of ``col`` found on the deny list; NULL is never listed."""
    return df.select(col).filter(F.col(col).isin(list(values))).distinct()


def not_constant(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Groups with exactly one distinct non-NULL ``col``, with that value."""
    grouped = df.groupBy(*by).agg(F.max(col).alias("_most"), F.min(col).alias(col))
    return grouped.filter(F.col("_most") == F.col(col)).drop("_most")


def not_empty_string(df: DataFrame, col: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose ``col`` is the empty string, after trimming spaces when asked."""
    c = F.trim(F.col(col)) if trim_whitespace else F.col(col)
    return df.filter(c == "")


def not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                        by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL ``col`` is outside ``[at_least, at_most]``."""
    share = F.try_divide(F.count(col).cast("double"), F.count(F.lit(1)).cast("double")).alias("share")
    grouped = df.groupBy(*by).agg(share)
    return grouped.filter((F.col("share") < at_least) | (F.col("share") > at_most))


def relationships_where(child: DataFrame, col: str, parent: DataFrame, field: str,
                        from_condition: str | Column | None = None,
                        to_condition: str | Column | None = None) -> DataFrame:
    """Child rows with a non-NULL ``col`` matching no ``field`` of the parent, each side
    filtered first; repeated child rows all appear. An anti join, so the child is never
    multiplied by the parent."""
    def cond(c):
        return F.expr(c) if isinstance(c, str) else c
    kids = child.filter(F.col(col).isNotNull())
    if from_condition is not None:
        kids = kids.filter(cond(from_condition))
    parents = parent
    if to_condition is not None:
        parents = parents.filter(cond(to_condition))
    parents = parents.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return kids.join(parents, kids[col] == parents["_parent_key"], "left_anti")


def recency(df: DataFrame, field: str, datepart: str, interval: int, as_of: str,
            ignore_time_component: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Groups whose newest ``field`` is before ``as_of`` minus ``interval`` ``datepart``s.

    ``as_of`` is a parameter rather than the wall clock, so the check is repeatable.
    With ``ignore_time_component`` both sides are compared as dates. An empty input
    has no groups and passes.
    """
    threshold = F.timestamp_add(datepart, F.lit(-interval), F.to_timestamp_ntz(F.lit(as_of)))
    newest = F.max(field).alias("most_recent")
    grouped = df.groupBy(*by).agg(newest) if by else df.agg(newest).filter(F.col("most_recent").isNotNull())
    if ignore_time_component:
        thr = F.to_date(threshold)
        return grouped.select(*by, F.to_date("most_recent").alias("most_recent"), thr.alias("threshold")) \
            .filter(F.col("most_recent") < F.col("threshold"))
    return grouped.select(*by, "most_recent", threshold.alias("threshold")) \
        .filter(F.col("most_recent") < F.col("threshold"))


def sequential_values(df: DataFrame, col: str, interval: int = 1, datepart: str | None = None,
                      by: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``col`` is not the previous row's plus ``interval`` (in ``datepart``
    units for dates and timestamps), ordering each group by ``col``. The first row of a
    group passes; a repeated value fails. Returns ``by``, ``col`` and
    ``previous_<col>`` for every violating row.

    Repeated values are combined with their count before the window, so a pile of
    copies never lands in one task: every copy after the first has the same value before it.
    """
    prev_name = f"previous_{col}"
    copies = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col(col).isNotNull())
    w = Window.partitionBy(*by).orderBy(col)
    distinct = copies.withColumn("_before", F.lag(col).over(w))
    each = distinct.select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    rows = each.select(*by, col, F.when(F.col("_copy") > 1, F.col(col)).otherwise(F.col("_before")).alias(prev_name))
    p = F.col(prev_name)
    expected = F.timestamp_add(datepart, F.lit(interval), p) if datepart else p + F.lit(interval)
    if datepart:
        expected = expected.cast(dict(df.dtypes)[col])
    return rows.filter(p.isNotNull() & ~F.col(col).eqNullSafe(expected))


def unique_combination_of_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` that occur more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
