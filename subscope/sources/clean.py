"""Cleaned copies of the stored tables: one row per key, one spelling per label.

Reports compare labels exactly as stored.  Over cleaned tables they miss no row
for a stray space or capital letter, and repeated deliveries count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from subscope.model import LABELS, PRIMARY_KEYS, SCHEMAS, Tables

# Labels that reports filter on or group by.
CLEANED = {
    "users": ("status",),
    "subscriptions": ("subscription_status",),
    "payments": ("payment_status", "payment_method"),
    "cancellations": ("cancellation_reason",),
    "plan_changes": ("change_type",),
    "usage_logs": ("feature_used",),
    "support_tickets": ("ticket_status",),
}

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def known_spelling(label: Column, known: tuple[str, ...]) -> Column:
    """The known label that differs only in the case of A-Z or in trailing
    spaces, or the label itself."""
    plain = F.translate(F.rtrim(label), UPPER, UPPER.lower())
    spellings = F.create_map(*(F.lit(x) for name in known for x in (name.lower(), name)))
    return F.coalesce(F.try_element_at(spellings, plain), label)


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows that share a key are copies, and the smallest stays.  Only rows of
    keys that occur more than once are compared and shuffled whole."""
    repeated = rows.groupBy(key).count().where("count > 1").select(F.col(key).alias("_k"))
    same = F.col(key).eqNullSafe(F.col("_k"))
    kept = rows.join(repeated, same, "left_semi").groupBy(key).agg(F.min(F.struct(*rows.columns)).alias("row"))
    return rows.join(repeated, same, "left_anti").unionByName(kept.select("row.*"))


def clean_tables(t: Tables, location: str) -> DataFrame:
    """Write a cleaned copy of every table to ``<location>/<table>.parquet``.

    Returns (table_name, rows_in, rows_out, relabelled) for the eight tables:
    rows stored, rows kept, and kept rows with a label that took its known
    spelling.  Nulls and unknown labels stay as they are, and so do the stored
    tables.  Cleaning cleaned tables again removes and relabels nothing.
    """
    found = []
    for name, schema in SCHEMAS.items():
        stored = t.table(name)
        labels = CLEANED.get(name, ())
        changed = F.lit(False)
        kept = one_row_per_key(stored, PRIMARY_KEYS[name])
        for column in labels:
            spelling = known_spelling(F.col(column), LABELS[name, column])
            changed = changed | F.coalesce(spelling != F.col(column), F.lit(False))
            kept = kept.withColumn(f"_{column}", spelling)
        # Counted by the tasks that write, so each row counts once even if
        # a lost executor's tasks run again.
        seen = Observation(name)
        counts = F.count(F.lit(1)).alias("rows_out"), F.count_if("_changed").alias("relabelled")
        kept = kept.withColumn("_changed", changed).observe(seen, *counts)
        columns = [F.col(f"_{c}" if c in labels else c).alias(c) for c in schema.fieldNames()]
        kept.select(columns).write.mode("errorifexists").parquet(f"{location}/{name}.parquet")
        found.append((name, stored.count(), seen.get["rows_out"], seen.get["relabelled"]))
    return t.spark.createDataFrame(found, "table_name string, rows_in long, rows_out long, relabelled long")
