"""Deploy the five models as persistent catalog views that require only Spark SQL.

The catalog stores views as SQL text, so the models are reimplemented as templates in `views`.
Business bands and column lists are substituted from the DataFrame model definitions.
"""

from collections.abc import Sequence
from pathlib import Path
from string import Template

from pyspark.sql import SparkSession

from ledgerpulse.functions import bands
from ledgerpulse.operators.scoring import MEAN_IMPUTED_FEATURES, SCORE_COMPONENTS
from ledgerpulse.operators.skew import MIN_HOT_KEY_ROWS
from ledgerpulse.plans import models
from ledgerpulse.plans.run import MODELS, RAW_TABLES
from ledgerpulse.settings import DEFAULT_DATES, HOT_KEY_ROWS, ReportingDates
from ledgerpulse.sources.bank import Bank
from ledgerpulse.sources.layout import store_table
from ledgerpulse.sources.publish import define_view, quote_identifier
from ledgerpulse.sources.schemas import SAVED_CHURN_SCHEMA, SCHEMAS, conform_to_schema

_VIEW_SQL_DIR = Path(__file__).parent / "views"


class ModelViews:
    """Views named `<model_schema>.<model>` over the raw tables in `source_schema`.

    The views are not materialized, and each references its upstream views by name. Engagement
    features read mean gaps from the `saved_churn` snapshot table, which only `save_churn` updates.
    The snapshot is written to `folder`, which defaults to the warehouse directory. Spark caches
    file listings per session, so when a source or the snapshot changes, any session that has
    already read it must run `REFRESH TABLE` on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_schema: str,
        model_schema: str,
        saved_churn: str | None = None,
        folder: str | None = None,
    ):
        self._spark = spark
        self.source_schema = source_schema
        self.model_schema = model_schema
        self.saved_churn = saved_churn or f"{model_schema}.saved_churn"
        self._folder = folder or spark.conf.get("spark.sql.warehouse.dir")

    def deploy(self, dates: ReportingDates = DEFAULT_DATES) -> None:
        """Validate sources, create or replace the views, and save a churn snapshot if missing."""
        Bank.in_catalog(self._spark, self.source_schema).tables(*RAW_TABLES)
        snapshot_exists = self._spark.catalog.tableExists(
            quote_identifier(self.saved_churn)
        )
        if snapshot_exists:
            conform_to_schema(
                self._spark.table(quote_identifier(self.saved_churn)),
                SAVED_CHURN_SCHEMA,
                self.saved_churn,
            )
        for name, statement in self.statements(dates).items():
            define_view(self._spark, f"{self.model_schema}.{name}", statement)
            if name == "churners" and not snapshot_exists:
                self.save_churn()

    def save_churn(self) -> None:
        """Atomically replace the churn snapshot with the current rows of the `churners` view."""
        churn_df = self._spark.table(quote_identifier(f"{self.model_schema}.churners"))
        store_table(churn_df, self.saved_churn, self._folder)

    def statements(self, dates: ReportingDates = DEFAULT_DATES) -> dict[str, str]:
        """Return the SQL query for each view, in dependency order."""
        substitutions = _build_shared_sql_fragments() | {
            "sources": quote_identifier(self.source_schema),
            "models": quote_identifier(self.model_schema),
            "saved_churn": quote_identifier(self.saved_churn),
            "as_of": f"DATE '{dates.as_of:%Y-%m-%d}'",
            "cutoff": f"DATE '{dates.cutoff:%Y-%m-%d}'",
            "age_year": f"{dates.age_year:d}",
            "large_account_rows": str(
                int(self._spark.conf.get(HOT_KEY_ROWS, str(MIN_HOT_KEY_ROWS)))
            ),
        }

        def render(name: str, **overrides: str) -> str:
            if name in substitutions:
                return substitutions[name]
            template = Template(
                (_VIEW_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            )
            fragments = {
                key: render(key)
                for key in template.get_identifiers()
                if key not in overrides
            }
            return template.substitute(fragments | overrides)

        substitutions["event_instants"] = render("instants", with_notifications="true")
        substitutions["action_instants"] = render(
            "instants", with_notifications="false"
        )
        return {name: render(name) for name in MODELS}


def _build_band_sql(
    column: str, limits: Sequence[tuple[float, object]], default: object
) -> str:
    cases = " ".join(
        f"WHEN {column} <= {limit} THEN {label!r}" for limit, label in limits
    )
    return f"CASE {cases} WHEN {column} IS NOT NULL THEN {default!r} END"


def _build_shared_sql_fragments() -> dict[str, str]:
    tiers = ", ".join(f"{plan!r}, {tier}L" for plan, tier in bands.PLAN_TIERS.items())
    fatigue = _build_band_sql("pairs", bands.FATIGUE_SCORES, bands.WORST_FATIGUE_SCORE)
    magnitude = _build_band_sql(
        "abs(hours_gained)", [(bands.NEAR_HOURS, 1), (bands.FAR_HOURS, 3)], 5
    )
    return {
        "is_completed": f"transactions_state = {bands.COMPLETED!r}",
        "generation": _build_band_sql(
            "birth_year", bands.GENERATIONS, bands.YOUNGEST_GENERATION
        ),
        "fatigue_score": f"bigint({fatigue})",
        "receptiveness_band": f"if(hours_gained < -{bands.NEAR_HOURS}, -1L, 1L) * {magnitude}",
        "plan_tier": f"try_element_at(map({tiers}), profile.plan)",
        "user_columns": ", ".join(SCHEMAS["bank_users"].names),
        "profile_columns": ", ".join(models.USER_DASH_COLUMNS),
        "churn_columns": ", ".join(models.CHURN_COLUMNS),
        "feature_columns": ", ".join(models.KPI_FEATURES),
        "segment_columns": ", ".join(models.SCORE_SEGMENTS),
        "feature_sums": ", ".join(map(_build_sums_sql, SCORE_COMPONENTS)),
        "feature_moments": ", ".join(map(_build_moments_sql, SCORE_COMPONENTS)),
        "raw_score": " + ".join(map(_build_z_score_sql, SCORE_COMPONENTS)),
    }


def _build_sums_sql(feature: str) -> str:
    decimal = f"CAST({feature} AS DECIMAL(16, 2))"
    return (
        f"struct(count({feature}) AS n, sum({decimal}) AS total, sum({decimal} * {decimal}) AS squares, "
        f"min({feature}) AS least, max({feature}) AS most) AS sums_of_{feature}"
    )


def _build_moments_sql(feature: str) -> str:
    sums = f"sums_of_{feature}"
    fields = ("n", "total", "squares")
    n, total, sum_of_squares = (
        f"double(sum({sums}.{field}) OVER ())" for field in fields
    )
    mean = f"try_divide({total}, {n})"
    has_variance = f"int(min({sums}.least) OVER () < max({sums}.most) OVER ())"
    variance = (
        f"try_divide({sum_of_squares} - {total} * {mean}, {n} - 1) * {has_variance}"
    )
    return f"struct({mean} AS mean, sqrt({variance}) AS deviation) AS {feature}"


def _build_z_score_sql(feature: str) -> str:
    fill_value = "0" if feature in MEAN_IMPUTED_FEATURES else "NULL"
    mean = f"moments.{feature}.mean"
    stddev = f"moments.{feature}.deviation"
    return (
        f"CASE WHEN {feature} IS NULL THEN {fill_value} WHEN {stddev} = 0 THEN 0 "
        f"ELSE try_divide({feature} - {mean}, {stddev}) END"
    )
