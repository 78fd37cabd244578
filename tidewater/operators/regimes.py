"""Reports over stored predictions: current regime, history, confidence and alerts.

Stored predictions can hold repeats and older copies of a day from earlier scoring
runs; :func:`reduce_predictions` keeps one row per entity and date first. Every
report is keyed by entity, and each entity's rows are bounded by its calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import largest_probability, round_half_away

PREDICTION_COLUMNS = ("regime_label", "regime_state", "prob_compression", "prob_elevated",
                      "prob_stress", "hy_oas", "stress_composite")
PROBABILITIES = ("prob_compression", "prob_elevated", "prob_stress")


def reduce_predictions(preds: DataFrame) -> DataFrame:
    """One row per entity and date: the latest ``scored_at``, then the greatest label.

    A single aggregate of ``max(struct)``: the struct orders by scoring time, then
    label, then the remaining columns, so repeated rows count once and the choice
    never depends on row order. It combines in every task before its shuffle, so
    repeated rows collapse where they are read and a heavily repeated entity spreads
    over dates; the per-entity windows after it see at most one row per scored day.
    """
    newest = F.max(F.struct("scored_at", *PREDICTION_COLUMNS)).alias("_p")
    reduced = preds.groupBy("entity", "date").agg(newest)
    return reduced.select("entity", "date", *[F.col(f"_p.{c}").alias(c) for c in PREDICTION_COLUMNS],
                          F.col("_p.scored_at").alias("scored_at"))


def regime_confidence(preds: DataFrame) -> DataFrame:
    """Each stored row's largest state probability, NULL read as 0."""
    return preds.select("entity", "date", "scored_at", "regime_label",
                        largest_probability(*PROBABILITIES).alias("confidence"))


def regime_change_alert(preds: DataFrame) -> DataFrame:
    """One alert per entity whose two latest scored days carry different labels."""
    reduced = reduce_predictions(preds)
    w = Window.partitionBy("entity").orderBy(F.col("date").desc())
    ranked = reduced.select("entity", "date", "regime_label", *PROBABILITIES,
                            F.row_number().over(w).alias("_rn"),
                            F.lead("regime_label").over(w).alias("previous_label"))
    changed = ranked.filter((F.col("_rn") == 1) & F.col("previous_label").isNotNull()
                            & (F.col("previous_label") != F.col("regime_label")))
    confidence = largest_probability(*PROBABILITIES)
    out = changed.select("entity", F.col("date").alias("change_date"), "previous_label",
                         F.col("regime_label").alias("current_label"), confidence.alias("confidence"))
    message = F.format_string("Credit regime shift: %s -> %s as of %s (confidence %.2f)",
                              F.col("previous_label"), F.col("current_label"),
                              F.date_format("change_date", "yyyy-MM-dd"), F.col("confidence"))
    return out.withColumn("message", message)


def current_regime(preds: DataFrame) -> DataFrame:
    """The latest scored day of each entity, probabilities and spread rounded to 3 places."""
    reduced = reduce_predictions(preds)
    last = reduced.groupBy("entity").agg(F.max(F.struct("date", "regime_label", *PROBABILITIES, "hy_oas")).alias("_l"))
    return last.select("entity", F.col("_l.date").alias("date"), F.col("_l.regime_label").alias("regime_label"),
                       *[round_half_away(F.col(f"_l.{c}"), 3).alias(c) for c in (*PROBABILITIES, "hy_oas")])


def regime_distribution(preds: DataFrame) -> DataFrame:
    """Days spent in each regime per entity."""
    return reduce_predictions(preds).groupBy("entity", "regime_label").agg(F.count(F.lit(1)).alias("n_days"))


def recent_predictions(preds: DataFrame, n: int = 5) -> DataFrame:
    """Each entity's ``n`` latest days, rank 1 for the latest. The rank filter lets Spark
    keep only the top rows of every partition before the shuffle."""
    reduced = reduce_predictions(preds)
    w = Window.partitionBy("entity").orderBy(F.col("date").desc())
    ranked = reduced.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("entity", "rank", "date", *PREDICTION_COLUMNS, "scored_at")


def regime_spells(preds: DataFrame) -> DataFrame:
    """Consecutive runs of one label per entity: spell number, label, first and last
    date and number of scored days.

    A new spell starts where the label differs from the previous date's; a running
    count of those starts numbers the spells. One window per entity, and the
    aggregate reuses its partitioning.
    """
    reduced = reduce_predictions(preds)
    w = Window.partitionBy("entity").orderBy("date")
    starts = reduced.select("entity", "date", "regime_label",
                            F.when(F.lag("regime_label").over(w).eqNullSafe(F.col("regime_label")), 0)
                            .otherwise(1).alias("_new"))
    numbered = starts.withColumn("spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("entity", "spell").agg(
        F.first("regime_label").alias("regime_label"), F.min("date").alias("start_date"),
        F.max("date").alias("end_date"), F.count(F.lit(1)).alias("n_days")).select(
        "entity", F.col("spell").cast("int").alias("spell"), "regime_label", "start_date", "end_date", "n_days")


def regime_transitions(preds: DataFrame) -> DataFrame:
    """Observed day-to-day label transitions per entity: counts and the share of each
    destination among all moves out of the same label (staying included)."""
    reduced = reduce_predictions(preds)
    w = Window.partitionBy("entity").orderBy("date")
    moves = reduced.select("entity", F.lag("regime_label").over(w).alias("from_label"),
                           F.col("regime_label").alias("to_label")).filter(F.col("from_label").isNotNull())
    counts = moves.groupBy("entity", "from_label", "to_label").agg(F.count(F.lit(1)).alias("n_moves"))
    total = F.sum("n_moves").over(Window.partitionBy("entity", "from_label"))
    return counts.withColumn("share", F.col("n_moves") / total)


def regime_duration_summary(preds: DataFrame) -> DataFrame:
    """Per entity and regime: how many spells, their mean and longest length in scored
    days, and the days spent in the regime overall."""
    spells = regime_spells(preds)
    return spells.groupBy("entity", "regime_label").agg(
        F.count(F.lit(1)).alias("n_spells"), F.avg("n_days").alias("mean_days"),
        F.max("n_days").alias("longest_days"), F.sum("n_days").alias("total_days"))


def regimes_by_rating(preds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Days, entities and mean high-yield spread per agency, rating in force and regime.

    The rating in force on a day is that of the agency's spell holding the day; of several,
    the one that began last, then the one that ends last. An entity has few spells, so the
    join stays within a small multiple of its days.
    """
    days = preds.groupBy("entity", "date").agg(F.max(F.struct("scored_at", "regime_label", "hy_oas")).alias("_p"))
    days = days.select("entity", "date", "_p.regime_label", "_p.hy_oas")
    spells = ratings.select("entity", "agency", "rating", "valid_from", "valid_to").distinct()
    held = days.join(spells, "entity").filter("valid_from <= date and (valid_to > date or valid_to is null)")
    latest = F.max(F.struct("valid_from", F.col("valid_to").isNull().alias("open"), "valid_to", "rating")).alias("_r")
    rated = held.groupBy("entity", "date", "agency", "regime_label", "hy_oas").agg(latest)
    return rated.groupBy("agency", F.col("_r.rating").alias("rating"), "regime_label").agg(
        F.count("*").alias("n_days"), F.count_distinct("entity").alias("n_entities"),
        F.avg(F.when(~F.isnan("hy_oas"), F.col("hy_oas"))).alias("mean_hy_oas"))


def sector_stress_breadth(preds: DataFrame, entities: DataFrame) -> DataFrame:
    """Share of each sector's scored entities that are in stress, per day.

    Sectors are compared in lower case without surrounding blanks; entities without one, or
    without a row in ``entities``, count as ``unknown``.
    """
    sector = F.lower(F.trim("sector"))
    named = entities.select("entity", F.when(sector != "", sector).alias("sector"))
    days = reduce_predictions(preds).select("entity", "date", "regime_label").join(named, "entity", "left")
    stressed = F.count_if(F.col("regime_label") == "stress")
    return days.groupBy(F.coalesce("sector", F.lit("unknown")).alias("sector"), "date").agg(
        F.count("*").alias("n_entities"), stressed.alias("n_stress"), (stressed / F.count("*")).alias("stress_share"))


def regime_agreement(preds: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored and fresh label of every entity and day found on either side, and whether they agree."""
    stored = reduce_predictions(preds).select("entity", "date", F.col("regime_label").alias("stored_label"))
    fresh = fresh.select("entity", "date", F.col("regime_label").alias("fresh_label"))
    return stored.join(fresh, ["entity", "date"], "full").withColumn("agrees", F.col("stored_label") == F.col("fresh_label"))
