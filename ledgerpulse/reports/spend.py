"""Domestic and international spend reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpulse.functions.dates import timestamp_ntz_literal, month_start
from ledgerpulse.functions.numbers import sum_money, ratio, sum_or_zero
from ledgerpulse.operators.plan_periods import build_plan_history
from ledgerpulse.operators.sequences import join_totals_as_of
from ledgerpulse.operators.spend import is_abroad, tag_international_transactions
from ledgerpulse.plans.customers import Customers
from ledgerpulse.sources.bank import Bank, Source


def _group_by_month(df: DataFrame, *extra_cols: Column | str) -> GroupedData:
    return df.groupBy(month_start("created_date").alias("month_start"), *extra_cols)


def spend_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all completed spend by month and by how the foreign-spend model classifies it.

    The model drops "no_country" and "unknown_code", and counts "assumed_international" as foreign
    only because one of the two countries is missing.
    """
    bank = Bank.open(spark, source)
    tagged_df = tag_international_transactions(
        bank.completed, bank.users, bank.country_code, bank.hot_spenders
    )
    outcome = (
        F.when(F.isnull("ea_merchant_country"), "no_country")
        .when(F.isnull("is_international"), "unknown_code")
        .when(F.isnull("country") | F.isnull("alpha_2_code"), "assumed_international")
        .when(is_abroad(), "international")
        .otherwise("national")
    )
    return _group_by_month(tagged_df, outcome.alias("outcome")).agg(
        F.count("*").alias("nb_transactions"), sum_money("amount_usd").alias("amount")
    )


def spend_corridors(spark: SparkSession, source: Source) -> DataFrame:
    """Rank foreign merchant countries by spend for each month and home country."""
    month = month_start("created_date").alias("month_start")
    foreign_df = Customers(spark, source).payments_by_country(month).where(is_abroad())
    # A user has one row per corridor and month, so counting rows counts distinct users.
    corridors_df = foreign_df.groupBy(
        "month_start", "country", "ea_merchant_country"
    ).agg(
        F.sum("nb_transactions").alias("nb_transactions"),
        F.count("user_id").alias("nb_users"),
        sum_or_zero("global_amount").alias("amount"),
    )
    origin_window = Window.partitionBy("month_start", "country")
    return corridors_df.withColumns(
        {
            "amount": F.col("amount").cast("double"),
            "amount_share": ratio("amount", F.sum("amount").over(origin_window)),
            "place": F.rank()
            .over(origin_window.orderBy(F.desc("amount")))
            .cast("long"),
        }
    )


def foreign_trips(
    spark: SparkSession, source: Source, *, max_pause_days: int = 3
) -> DataFrame:
    """Sessionize each user's payment days into trips, per foreign country.

    `home_transactions` counts domestic payments during the trip; a high count indicates
    shopping from home rather than travel.
    """
    daily_df = Customers(spark, source).payments_by_country(
        F.to_date("created_date").alias("day")
    )
    valid_df = daily_df.dropna(subset=["country", "day"])
    domestic_count = F.sum(F.when(is_abroad(), 0).otherwise(F.col("nb_transactions")))
    user_window = Window.partitionBy("user_id").orderBy("day")
    day_window = user_window.rangeBetween(Window.currentRow, Window.currentRow)
    foreign_df = valid_df.withColumns(
        {
            "home_through": domestic_count.over(user_window),
            "home_before": domestic_count.over(user_window)
            - domestic_count.over(day_window),
        }
    ).where(is_abroad())

    country_window = Window.partitionBy("user_id", "ea_merchant_country").orderBy("day")
    is_new_trip = F.datediff("day", F.lag("day").over(country_window)) > max_pause_days
    return (
        foreign_df.withColumn("trip", F.count_if(is_new_trip).over(country_window))
        .groupBy("user_id", "ea_merchant_country", "trip")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.sum("nb_transactions").alias("nb_transactions"),
            sum_money("global_amount").alias("amount"),
            (F.max("home_through") - F.min("home_before")).alias("home_transactions"),
        )
        .drop("trip")
    )


def spend_by_plan_held(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly spend and foreign share by the user's plan at transaction time."""
    customers = Customers(spark, source)
    bank = customers.bank
    valid_from = F.coalesce("valid_from", timestamp_ntz_literal(date.min)).alias(
        "created_date"
    )
    plan_changes_df = build_plan_history(bank.users, bank.table("user_updates")).select(
        "user_id", valid_from, F.struct(valid_from, "plan").alias("held")
    )
    payments_df = customers.tagged.dropna(subset=["user_id", "created_date"]).select(
        "user_id", "created_date", "amount_usd", "international_amount"
    )
    hot_keys = bank.hot_among("bank_transactions", "user_updates")
    with_plans_df = join_totals_as_of(
        payments_df, plan_changes_df, {"held": F.max}, hot_keys
    )
    return (
        _group_by_month(with_plans_df, F.col("held.plan").alias("plan"))
        .agg(
            F.count("*").alias("nb_transactions"),
            F.count_distinct("user_id").alias("nb_users"),
            sum_money("amount_usd").alias("global_amount"),
            sum_money("international_amount").alias("international_amount"),
        )
        .withColumn(
            "ratio_international", ratio("international_amount", "global_amount")
        )
    )
