"""Declared schemas of the bank's raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_USER_COLUMNS = {
    "user_id": INTEGER,
    "birth_year": INTEGER,
    "country": TEXT,
    "city": TEXT,
    "created_date": TIME,
    "user_settings_crypto_unlocked": INTEGER,
    "plan": TEXT,
    "attributes_notifications_marketing_push": INTEGER,
    "attributes_notifications_marketing_email": INTEGER,
    "num_contacts": INTEGER,
    "num_referrals": INTEGER,
    "num_successful_referrals": INTEGER,
    "referred_by": INTEGER,
}

# Transaction columns in the daily export files, in field order.
EXPORTED_COLUMNS = {
    "transaction_id": INTEGER,
    "user_id": INTEGER,
    "created_date": TIME,
    "transactions_type": TEXT,
    "transactions_state": TEXT,
    "amount_usd": MONEY,
    "ea_merchant_country": TEXT,
}

_CORRECTIONS_SCHEMA = _build_schema(
    update_id=INTEGER,
    transaction_id=INTEGER,
    changed_at=TIME,
    transactions_state=TEXT,
    amount_usd=MONEY,
)

SCHEMAS = {
    "bank_users": _build_schema(**_USER_COLUMNS),
    "devices": _build_schema(user_id=INTEGER, devices_type=TEXT),
    "bank_transactions": _build_schema(
        **EXPORTED_COLUMNS, description=TEXT, loaded_at=TIME
    ),
    "notifications": _build_schema(
        user_id=INTEGER, created_date=TIME, reason=TEXT, channel=TEXT, loaded_at=TIME
    ),
    "country_code": _build_schema(alpha_3_code=TEXT, alpha_2_code=TEXT),
    "user_updates": _build_schema(
        update_id=INTEGER, changed_at=TIME, change_type=TEXT, **_USER_COLUMNS
    ),
    "transaction_updates": _CORRECTIONS_SCHEMA,
    "transaction_lines": _build_schema(line_id=INTEGER, file_name=TEXT, raw_line=TEXT),
    "line_updates": _CORRECTIONS_SCHEMA,
    "campaign_assignments": _build_schema(
        assignment_id=INTEGER,
        campaign=TEXT,
        user_id=INTEGER,
        assigned_at=TIME,
        arm=TEXT,
    ),
    "campaign_transactions": _build_schema(
        transaction_id=INTEGER,
        user_id=INTEGER,
        created_date=TIME,
        transactions_state=TEXT,
        amount_usd=MONEY,
    ),
}

# Required columns for model inputs that can be supplied precomputed instead of being derived.
PREPARED_SCHEMAS = {
    "total_timeline": _build_schema(
        user_id=INTEGER, created_date=TIME, transactions_type=TEXT, reason=TEXT
    ),
    "users_devices": _build_schema(
        **{
            name: dtype
            for name, dtype in _USER_COLUMNS.items()
            if name != "referred_by"
        },
        devices_type=TEXT,
    ),
    "transactions_devices": _build_schema(
        user_id=INTEGER, created_date=TIME, transactions_state=TEXT, amount_usd=MONEY
    ),
}

# Event table columns that can be dropped from copies used only by the models.
COLUMNS_UNUSED_BY_MODELS = ("transaction_id", "description", "channel", "loaded_at")

# Columns that the engagement features require from a previously saved churn table.
SAVED_CHURN_SCHEMA = _build_schema(
    user_id=INTEGER, avg_day_between_transaction=DoubleType()
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` against `schema` and select only the declared columns, in schema order.

    Reading Parquet with an explicit schema would silently fill missing columns with nulls, so the
    DataFrame's actual schema is compared instead. All mismatches are reported in a single error.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(*schema.names)


def fill_unused_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Add `COLUMNS_UNUSED_BY_MODELS` as typed nulls so `df` matches the event table's schema."""
    unused_fields = (
        field for field in SCHEMAS[table_name] if field.name in COLUMNS_UNUSED_BY_MODELS
    )
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in unused_fields}
    )
