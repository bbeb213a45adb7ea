"""Customer lifetime value (CLV) from fitted retention curves.

A fan lapses in the week that completes a run of inactive weeks. Each stored snapshot starts a survival observation
for its state (tier and at-risk flag), which ends at the next lapse or is right-censored at the end of the data.
A survival curve is fitted per state, and the area under it replaces both the assumed remaining years and the flat
at-risk discount. One season is treated as one year. Reactivations add no value, so the estimates are conservative.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    product,
    sequence,
    struct,
    when,
)

from fanpulse.config import (
    DEFAULT_MODEL,
    DEFAULT_VALUES,
    SIGNALS,
    TIERS,
    ScoringModel,
    ValueModel,
)
from fanpulse.functions.cleaning import to_boolean, finite_or_null
from fanpulse.functions.columns import total
from fanpulse.functions.engagement import is_flagged, lifetime_value, lookup_value
from fanpulse.functions.ratios import ratio_or_zero
from fanpulse.operators.scoring import in_weeks
from fanpulse.workspace import materialize

# Key of the curve pooled across all tiers, used for fans whose tier is unknown.
ANY_TIER = "Any"
STATE_KEY = ["curve_tier", "at_risk"]


@dataclass(frozen=True)
class RetentionModel:
    """Parameters for fitting retention curves and computing lifetime value.

    A week is active if any signal exceeds ``activity_floor``, and a lapse is ``quiet_weeks`` consecutive inactive
    weeks. Sparse states are shrunk toward the pooled hazard using ``prior_exposure`` pseudo-observations. Value is
    summed over ``horizon_years`` at an annual ``discount_rate``.
    """

    activity_floor: float = 0.25
    quiet_weeks: int = 3
    prior_exposure: float = 50.0
    horizon_years: int = 10
    discount_rate: float = 0.0


DEFAULT_RETENTION = RetentionModel()


def lapse_observations(
    snapshots: DataFrame,
    signals: DataFrame,
    retention: RetentionModel = DEFAULT_RETENTION,
    model: ScoringModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return one survival observation per snapshot.

    ``age`` is the number of weeks until the next lapse if ``lapsed``, or until the signals end if censored.
    """
    weekly_activity = (
        signals.filter(col("fan_id").isNotNull() & in_weeks(model.weeks))
        .groupBy("fan_id", "week")
        .agg(
            greatest(
                *[avg(finite_or_null(f"{signal}_signal")) for signal in SIGNALS]
            ).alias("level")
        )
    )
    # The collected list is bounded: it holds each week of the season at most once.
    active_weeks = collect_list(
        when(col("level") > retention.activity_floor, col("week"))
    )
    run_length = retention.quiet_weeks
    run_ends = sequence(
        F.min("week") + run_length - 1, lit(model.season_weeks + run_length)
    )
    lapse_weeks = F.filter(
        run_ends,
        lambda end: ~arrays_overlap(active_weeks, sequence(end - run_length + 1, end)),
    )
    lapses = materialize(
        weekly_activity.groupBy("fan_id").agg(
            lapse_weeks.alias("lapse_weeks"), F.max("week").alias("last_seen")
        )
    )

    next_lapse = array_min(
        F.filter("lapse_weeks", lambda lapse_week: lapse_week >= col("week"))
    )
    return (
        snapshots.join(lapses, "fan_id")
        .withColumns(
            {
                "next_lapse": next_lapse,
                "watched_until": lapses.select(F.max("last_seen")).scalar(),
            }
        )
        .filter(col("week").between(1, col("watched_until")))
        .select(
            "fan_id",
            "tier",
            is_flagged().alias("at_risk"),
            (least("next_lapse", "watched_until") - col("week")).alias("age"),
            to_boolean(col("next_lapse") <= col("watched_until")).alias("lapsed"),
        )
    )


def retention_curves(
    observations: DataFrame,
    retention: RetentionModel = DEFAULT_RETENTION,
    model: ScoringModel = DEFAULT_MODEL,
) -> DataFrame:
    """Estimate each state's Kaplan-Meier ``survival`` for every week of the horizon.

    Beyond the observed ages, the curve is extrapolated using the state's mean weekly hazard.
    """
    known_tier = when(col("tier").isin(*TIERS), col("tier"))
    event_counts = (
        observations.groupBy(known_tier.alias("tier"), "at_risk", "age")
        .agg(F.count("*").alias("n_ended"), count_if("lapsed").alias("n_lapsed"))
        .withColumn("curve_tier", explode(array_compact(array("tier", lit(ANY_TIER)))))
    )
    max_age = retention.horizon_years * model.season_weeks
    state_age_grid = (
        observations.sparkSession.range(0, max_age + 1, numPartitions=1)
        .select(
            col("id").cast("int").alias("age"),
            explode(lit([*TIERS, ANY_TIER])).alias("curve_tier"),
        )
        .withColumn("at_risk", explode(lit([False, True])))
    )

    state_window = Window.partitionBy(*STATE_KEY)
    age_window = Window.partitionBy("age")
    n_exposed = col("n_exposed")
    n_lapsed = col("n_lapsed")
    age = col("age")
    # Exclude age 0 from the mean hazard: it holds already inactive fans, who don't reflect the weekly lapse rate.
    hazard_counts = {
        name: when(n_exposed > 0, count).otherwise(
            F.sum(when(age > 0, count).otherwise(0)).over(state_window)
        )
        for name, count in (("trials", n_exposed), ("events", n_lapsed))
    }
    pooled_hazard = ratio_or_zero(
        *[
            F.sum(when(col("curve_tier") == ANY_TIER, col(name))).over(age_window)
            for name in ("events", "trials")
        ]
    )
    n_prior = retention.prior_exposure
    return (
        event_counts.unionByName(state_age_grid, allowMissingColumns=True)
        .groupBy(*STATE_KEY, "age")
        .agg(total("n_ended").alias("n_ended"), total("n_lapsed").alias("n_lapsed"))
        .withColumn(
            "n_exposed", F.sum("n_ended").over(state_window.orderBy(desc("age")))
        )
        .withColumns(hazard_counts)
        .withColumn(
            "hazard",
            ratio_or_zero(
                col("events") + n_prior * pooled_hazard, col("trials") + n_prior
            ),
        )
        .withColumn(
            "survival", product(1 - col("hazard")).over(state_window.orderBy("age"))
        )
        .select(*STATE_KEY, "age", "n_exposed", "n_lapsed", "hazard", "survival")
    )


def fitted_lifetime_values(
    snapshots: DataFrame,
    fans: DataFrame,
    signals: DataFrame,
    retention: RetentionModel = DEFAULT_RETENTION,
    model: ScoringModel = DEFAULT_MODEL,
    values: ValueModel = DEFAULT_VALUES,
) -> DataFrame:
    """Compute each fan's ``fitted_clv`` from its latest state's curve, along with the ``placeholder_clv`` it replaces.

    If a fan's plan has no price, the annual value is imputed with the mean of the other fans.
    """
    curves = retention_curves(
        lapse_observations(snapshots, signals, retention, model), retention, model
    )
    years_ahead = col("age") / model.season_weeks
    survival_years = when(col("age") > 0, col("survival") / model.season_weeks)
    retention_by_state = curves.groupBy(*STATE_KEY).agg(
        F.max(when(years_ahead == 1, col("survival"))).alias("one_year_retention"),
        F.sum(survival_years).alias("remaining_years"),
        F.sum(
            survival_years / F.pow(lit(1 + retention.discount_rate), years_ahead)
        ).alias("discounted_years"),
    )

    latest = snapshots.groupBy("fan_id").agg(
        max_by(struct("week", "tier", "at_risk"), "week").alias("latest")
    )
    price = lookup_value(values.annual_value, "plan_tier")
    fan_states = fans.join(latest, "fan_id", "left").select(
        "fan_id", "plan_tier", "latest.*"
    )
    fan_states = fan_states.withColumns(
        {
            "at_risk": is_flagged(),
            "curve_tier": when(col("tier").isin(*TIERS), col("tier")).otherwise(
                ANY_TIER
            ),
            "annual_value": coalesce(price, fans.select(avg(price)).scalar()),
        }
    )
    # Safe to broadcast: there are always ten states, regardless of input size.
    return fan_states.join(broadcast(retention_by_state), STATE_KEY).select(
        "fan_id",
        "plan_tier",
        col("week").alias("as_of_week"),
        "tier",
        "at_risk",
        "annual_value",
        "one_year_retention",
        "remaining_years",
        (col("annual_value") * col("discounted_years")).alias("fitted_clv"),
        lifetime_value(values).alias("placeholder_clv"),
    )
