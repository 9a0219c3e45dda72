"""Markov chain forecast of weekly active and dormant users."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.numbers import flag
from ledgerpulse.settings import DEFAULT_DATES, ReportingDates
from ledgerpulse.sources.bank import Bank, Source

# A user's state is the number of weeks since they were last active, capped at this value.
MAX_IDLE_WEEKS = 8


def _last_full_week(as_of: date) -> date:
    """Return the Monday of the last complete week before the as-of date."""
    return as_of - timedelta(days=as_of.weekday() + 7)


def _count_idle_periods(bank: Bank, last_monday: date) -> DataFrame:
    """Count active weeks by plan and by the number of `idle` weeks that follow them.

    `ended` is true if the user became active again, and false if the idle period lasts through
    the final week.
    """
    # The last week is 0, and earlier ones are negative.
    week_index = F.floor(F.datediff("created_date", F.lit(last_monday)) / 7)
    users = bank.users.select("user_id", "plan", week_index.alias("first_week"))
    events = bank.activity.select("user_id", "created_date").unionByName(
        bank.users.select("user_id", "created_date")
    )
    active_weeks = (
        events.select("user_id", week_index.alias("week"))
        .distinct()
        .join(users, "user_id")
        .where(F.col("week").between(F.col("first_week"), 0))
    )
    next_active_week = F.lead("week").over(
        Window.partitionBy("user_id").orderBy("week")
    )
    idle_weeks = F.coalesce(next_active_week, F.lit(1)) - F.col("week") - 1
    idle_periods = active_weeks.select(
        "plan", idle_weeks.alias("idle"), next_active_week.isNotNull().alias("ended")
    )
    return idle_periods.groupBy(*idle_periods.columns).count()


def _build_markov_chains(idle_periods: DataFrame) -> DataFrame:
    """Build a `states` array per plan with each state's current users and transition counts."""
    state = F.col("state")
    idle_weeks = F.col("idle")
    count = F.col("count")
    is_final_state = F.least(idle_weeks, F.lit(MAX_IDLE_WEEKS)) == state
    remaining_weeks = F.greatest(idle_weeks - state, F.lit(0))
    idle_transitions = F.when(state == MAX_IDLE_WEEKS, remaining_weeks).otherwise(
        flag(idle_weeks > state)
    )
    state_struct = F.struct("state", "users", "returns", "idles")
    return (
        idle_periods.withColumn(
            "state", F.explode(F.sequence(F.lit(0), F.lit(MAX_IDLE_WEEKS)))
        )
        .groupBy("plan", "state")
        .agg(
            F.sum(flag(is_final_state & ~F.col("ended")) * count)
            .cast("double")
            .alias("users"),
            F.sum(flag(is_final_state & F.col("ended")) * count).alias("returns"),
            F.sum(idle_transitions * count).alias("idles"),
        )
        .groupBy("plan")
        .agg(F.sort_array(F.collect_list(state_struct)).alias("states"))
    )


def _forecast_next_week(user_counts: Column) -> Column:
    """Advance the per-state `user_counts` one week using the plan's transitions in `states`."""
    states = F.col("states")

    def get_transition_probability(origin: Column, target: Column) -> Column:
        total_transitions = origin["returns"] + origin["idles"]
        next_idle_state = F.least(origin["state"] + 1, F.lit(MAX_IDLE_WEEKS))
        return (
            F.when(total_transitions == 0, flag(target == origin["state"]))
            .when(target == 0, origin["returns"] / total_transitions)
            .when(target == next_idle_state, origin["idles"] / total_transitions)
            .otherwise(0)
        )

    def sum_inflows(target: Column) -> Column:
        inflows = F.zip_with(
            user_counts,
            states,
            lambda count, origin: count * get_transition_probability(origin, target),
        )
        return F.aggregate(inflows, F.lit(0.0), lambda acc, inflow: acc + inflow)

    return F.transform(states["state"], sum_inflows)


def activity_forecast(
    spark: SparkSession,
    source: Source,
    *,
    dates: ReportingDates = DEFAULT_DATES,
    weeks: int = 52
) -> DataFrame:
    """Forecast the number of existing users by plan and idle weeks for each week ahead.

    Assumes that each plan's historical transition probabilities stay constant.
    """
    chains = _build_markov_chains(
        _count_idle_periods(Bank.open(spark, source), _last_full_week(dates.as_of))
    )
    weekly_forecasts = F.aggregate(
        F.sequence(F.lit(1), F.lit(weeks)),
        F.array(F.col("states")["users"]).cast("array<array<double>>"),
        lambda acc, _: F.array_append(acc, _forecast_next_week(F.element_at(acc, -1))),
    )
    return (
        chains.select(
            "plan", F.posexplode(weekly_forecasts).alias("weeks_ahead", "users")
        )
        .where(F.col("weeks_ahead") > 0)
        .select(
            "plan",
            "weeks_ahead",
            F.posexplode("users").alias("idle_weeks", "expected_users"),
        )
        .withColumns(
            {name: F.col(name).cast("long") for name in ("weeks_ahead", "idle_weeks")}
        )
    )
