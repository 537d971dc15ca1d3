"""Data model: declared schemas, keys, links, label sets and the table holder."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_L, _S, _D, _B = LongType(), StringType(), DateType(), BooleanType()


def _schema(*cols: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


# Declared schemas of the business tables, in declared column order.
# Every integer is 64-bit so sums and counts cannot overflow; only
# subscriptions.end_date and support_tickets.resolved_date may be null in a
# valid row (the third field), which the load job enforces.
SCHEMAS: dict[str, StructType] = {
    "users": _schema(
        ("user_id", _L, False),
        ("signup_date", _D, False),
        ("country", _S, False),
        ("acquisition_channel", _S, False),
        ("user_type", _S, False),
        ("status", _S, False),
    ),
    "plans": _schema(
        ("plan_id", _L, False),
        ("plan_name", _S, False),
        ("billing_cycle", _S, False),
        ("price", _L, False),
        ("is_active", _B, False),
    ),
    "subscriptions": _schema(
        ("subscription_id", _L, False),
        ("user_id", _L, False),
        ("plan_id", _L, False),
        ("start_date", _D, False),
        ("end_date", _D, True),
        ("subscription_status", _S, False),
        ("auto_renew", _B, False),
    ),
    "payments": _schema(
        ("payment_id", _L, False),
        ("subscription_id", _L, False),
        ("payment_date", _D, False),
        ("amount", _L, False),
        ("payment_status", _S, False),
        ("payment_method", _S, False),
    ),
    "cancellations": _schema(
        ("cancellation_id", _L, False),
        ("subscription_id", _L, False),
        ("cancellation_date", _D, False),
        ("cancellation_reason", _S, False),
        ("voluntary_flag", _B, False),
    ),
    "plan_changes": _schema(
        ("change_id", _L, False),
        ("subscription_id", _L, False),
        ("old_plan_id", _L, False),
        ("new_plan_id", _L, False),
        ("change_date", _D, False),
        ("change_type", _S, False),
    ),
    "usage_logs": _schema(
        ("usage_id", _L, False),
        ("user_id", _L, False),
        ("activity_date", _D, False),
        ("feature_used", _S, False),
        ("session_duration_minutes", _L, False),
    ),
    "support_tickets": _schema(
        ("ticket_id", _L, False),
        ("user_id", _L, False),
        ("issue_type", _S, False),
        ("created_date", _D, False),
        ("resolved_date", _D, True),
        ("ticket_status", _S, False),
    ),
}

# Raw INSERT-dump text, one row per line of a dump file.
SEED_LINES_SCHEMA = _schema(
    ("line_id", _L, False),
    ("file_name", _S, False),
    ("line_no", _L, False),
    ("line", _S, False),
)

# Dump lines that arrive in later batches, numbered in order of arrival.
LATER_LINES_SCHEMA = _schema(
    ("line_id", _L, False),
    ("batch_no", _L, False),
    ("file_name", _S, False),
    ("line_no", _L, False),
    ("line", _S, False),
)

# Business tables with no parent first, so loading in this order lets every
# child be checked against its parents' accepted rows.
LOAD_ORDER = (
    "plans",
    "users",
    "subscriptions",
    "payments",
    "cancellations",
    "plan_changes",
    "usage_logs",
    "support_tickets",
)

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Declared foreign keys as (child table, child column, parent table, reason).
# old_plan_id and new_plan_id name plans but carry no declared link.
FOREIGN_KEYS = (
    ("subscriptions", "user_id", "users", "missing_user"),
    ("subscriptions", "plan_id", "plans", "missing_plan"),
    ("payments", "subscription_id", "subscriptions", "missing_subscription"),
    ("cancellations", "subscription_id", "subscriptions", "missing_subscription"),
    ("plan_changes", "subscription_id", "subscriptions", "missing_subscription"),
    ("usage_logs", "user_id", "users", "missing_user"),
    ("support_tickets", "user_id", "users", "missing_user"),
)

# Longest text each declared string column may hold.
MAX_TEXT_LENGTH = {
    ("users", "country"): 50,
    ("users", "acquisition_channel"): 50,
    ("users", "user_type"): 20,
    ("users", "status"): 20,
    ("plans", "plan_name"): 50,
    ("plans", "billing_cycle"): 20,
    ("subscriptions", "subscription_status"): 20,
    ("payments", "payment_status"): 20,
    ("payments", "payment_method"): 20,
    ("cancellations", "cancellation_reason"): 50,
    ("plan_changes", "change_type"): 20,
    ("usage_logs", "feature_used"): 50,
    ("support_tickets", "issue_type"): 50,
    ("support_tickets", "ticket_status"): 30,
}

# Known spellings of the label columns.  Loading maps any case variant of
# these (after trailing spaces are dropped) to the spelling given here.
LABELS = {
    ("users", "acquisition_channel"): ("Organic", "Paid Ads", "Referral", "Partner"),
    ("users", "user_type"): ("Individual", "Business"),
    ("users", "status"): ("Active", "Inactive"),
    ("plans", "billing_cycle"): ("Monthly", "Yearly"),
    ("subscriptions", "subscription_status"): ("Active", "Cancelled", "Expired", "Paused"),
    ("payments", "payment_status"): ("Success", "Failed", "Refunded"),
    ("payments", "payment_method"): ("Card", "UPI", "Wallet", "Bank Transfer"),
    ("cancellations", "cancellation_reason"): (
        "Price",
        "Not Needed",
        "Features",
        "Competitor",
        "Support",
    ),
    ("plan_changes", "change_type"): ("Upgrade", "Downgrade"),
    ("usage_logs", "feature_used"): ("Dashboard", "API", "Reports", "Export", "Settings"),
    ("support_tickets", "issue_type"): ("Technical", "Billing", "Account", "Feature Request"),
    ("support_tickets", "ticket_status"): ("Open", "In Progress", "Resolved", "Closed"),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table under a data directory (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass
class Tables:
    """The eight business tables of one data directory, read lazily.

    Each attribute is read on first use through :func:`typed_scan`, so a query
    touches only the tables it needs and always sees the declared schema.
    Tables can also be given directly (for example in tests) as DataFrames.
    """

    spark: SparkSession
    data_dir: str | None = None
    given: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self.data_dir is None:
            raise KeyError(f"table {name!r} was not given and no data directory is set")
        from subscope.sources.scan import typed_scan

        df = typed_scan(self.spark, table_path(self.data_dir, name), name)
        self.given[name] = df
        return df

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users")

    @cached_property
    def plans(self) -> DataFrame:
        return self.table("plans")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def cancellations(self) -> DataFrame:
        return self.table("cancellations")

    @cached_property
    def plan_changes(self) -> DataFrame:
        return self.table("plan_changes")

    @cached_property
    def usage_logs(self) -> DataFrame:
        return self.table("usage_logs")

    @cached_property
    def support_tickets(self) -> DataFrame:
        return self.table("support_tickets")


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Tables of ``data_dir``, each read under its declared schema when used."""
    return Tables(spark, data_dir)
