"""INSERT-dump text: split lines into raw fields and convert them to types.

A dump holds one statement per line, ``insert into T (c1, ..., cn) values
(v1, ..., vn);``.  Only that one shape is accepted; this is a line splitter,
not a SQL parser.  All work is done with Spark's regular-expression and
higher-order array functions, so it runs inside whole-stage code generation
on the executors that read the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType

from subscope.model import LABELS, MAX_TEXT_LENGTH, SCHEMAS

# The one accepted statement shape; keywords in any case.  Groups: table,
# column list, value list.
STATEMENT = (
    r"(?i)^\s*insert\s+into\s+([A-Za-z_][A-Za-z0-9_]*)\s*\(([^()]*)\)"
    r"\s*values\s*\((.*)\)\s*;\s*$"
)
# One value: a single-quoted string with '' for a quote, a number, or
# null in any case.
VALUE = r"'(?:[^']|'')*+'|[+-]?[0-9]+(?:\.[0-9]+)?|(?i:null)"
VALUE_LIST = rf"^\s*(?:{VALUE})\s*(?:,\s*(?:{VALUE})\s*)*$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _declared_columns() -> Column:
    """Map of table name to its declared column list as ``c1,c2,...``."""
    pairs = []
    for name, schema in SCHEMAS.items():
        pairs += [F.lit(name), F.lit(",".join(schema.fieldNames()))]
    return F.create_map(*pairs)


def _skipped(line: Column) -> Column:
    text = F.trim(line)
    return (text == "") | text.startswith("--") | (F.upper(text) == "GO")


def ingest_insert_dump(seed_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split dump lines into raw text fields per target table.

    Blank lines, ``--`` comments and ``GO`` separators give no row.  Every
    other line gives (line_id, table_name, fields, reject_reason), where
    table_name is the file name without ``.sql``.  A line is well formed when
    it has the statement shape, names its own table, lists that table's
    declared columns in order and has exactly as many values; ``fields`` then
    holds the values as text (quotes removed, ``''`` made one quote, spaces
    inside quotes kept, bare null as null, the quoted ``'null'`` as the text
    ``null``).  Other lines get null fields and reason ``malformed``.
    """
    line = F.col("line")
    table = F.regexp_replace("file_name", r"\.sql$", "")
    head = F.regexp_extract(line, STATEMENT, 1)
    columns = F.regexp_extract(line, STATEMENT, 2)
    values = F.regexp_extract(line, STATEMENT, 3)
    column_list = F.array_join(
        F.transform(F.split(columns, ","), lambda c: F.lower(F.trim(c))), ","
    )
    tokens = F.regexp_extract_all(values, F.lit(f"({VALUE})"), 1)
    fields = F.transform(
        tokens,
        lambda x: F.when(
            x.startswith("'"),
            F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit("''"), F.lit("'")),
        ).when(F.lower(x) == "null", F.lit(None).cast("string")).otherwise(x),
    )
    expected = F.try_element_at(_declared_columns(), F.col("table_name"))
    well_formed = (
        line.rlike(STATEMENT)
        & (F.lower(head) == F.col("table_name"))
        & expected.isNotNull()
        & (column_list == expected)
        & values.rlike(VALUE_LIST)
        & (F.size(tokens) == F.size(F.split(expected, ",")))
    )
    return (
        seed_lines.where(~_skipped(line))
        .withColumn("table_name", table)
        .select(
            "line_id",
            "table_name",
            F.when(well_formed, fields).alias("fields"),
            F.when(well_formed, F.lit(None).cast("string"))
            .otherwise(F.lit("malformed"))
            .alias("reject_reason"),
            *keep,
        )
    )


def _label(table: str, column: str, text: Column) -> Column:
    """Known labels in their one spelling, matched ignoring case."""
    known = LABELS.get((table, column))
    if not known:
        return text
    out = None
    for label in known:
        cond = F.lower(text) == label.lower()
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(text)


def _convert(table: str, column: str, data_type, raw: Column) -> tuple[Column, Column]:
    """(typed value, conversion failed) for one raw text field."""
    if isinstance(data_type, LongType):
        typed = F.when(raw.rlike(WHOLE_NUMBER), raw.try_cast("long"))
    elif isinstance(data_type, DateType):
        typed = F.when(raw.rlike(ISO_DATE), F.try_to_date(raw, "yyyy-MM-dd"))
    elif isinstance(data_type, BooleanType):
        typed = F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False))
    elif isinstance(data_type, StringType):
        typed = _label(table, column, F.rtrim(raw))
    else:
        raise TypeError(f"{table}.{column}: unsupported type {data_type}")
    return typed, raw.isNotNull() & typed.isNull()


def conform_types(raw: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Convert the well-formed dump rows of ``table`` to its declared types.

    ``raw`` holds (line_id, fields) rows of one table.  Integers are an
    optional sign and digits within 64 bits; dates are ``yyyy-MM-dd`` naming a
    real day; flags are 0 or 1; text loses trailing spaces and known labels
    take their one spelling.  ``reject_reason`` is ``bad_value`` if a field
    does not convert, else ``missing_value`` if a required field is null,
    else ``too_long`` if text exceeds its declared length, else null.
    Typed columns are null where conversion failed.  Columns named in
    ``keep`` are carried along unchanged.
    """
    schema = SCHEMAS[table]
    typed_cols, failed, missing, too_long = [], [], [], []
    for i, f in enumerate(schema.fields):
        raw_value = F.get(F.col("fields"), i)
        typed, bad = _convert(table, f.name, f.dataType, raw_value)
        typed_cols.append(typed.alias(f.name))
        failed.append(bad)
        if not f.nullable:
            missing.append(typed.isNull())
        limit = MAX_TEXT_LENGTH.get((table, f.name))
        if limit is not None:
            too_long.append(F.coalesce(F.length(typed) > limit, F.lit(False)))

    def any_of(conds: list[Column]) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    reason = (
        F.when(any_of(failed), F.lit("bad_value"))
        .when(any_of(missing), F.lit("missing_value"))
        .when(any_of(too_long), F.lit("too_long"))
    )
    return raw.select("line_id", *typed_cols, reason.alias("reject_reason"), *keep)
