"""Typed scans, dump splitting, type conversion, key enforcement and
loading, checked on hand-made lines and against a line-by-line loader."""

import re
from datetime import date

import pytest
from conftest import nullable
from hypothesis import given, settings
from hypothesis import strategies as st

from subscope.model import LABELS, LOAD_ORDER, MAX_TEXT_LENGTH, PRIMARY_KEYS, SCHEMAS
from subscope.sources import dump, keys, load, scan

PAY_COLS = "payment_id, subscription_id, payment_date, amount, payment_status, payment_method"


def lines_df(spark, lines, file_name="payments.sql"):
    rows = [(i, file_name, i, line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_typed_scan_fails_on_missing_or_incompatible_columns(spark, scratch):
    spark.createDataFrame([(1, 2)], "payment_id bigint, subscription_id bigint").write.parquet(
        f"{scratch}/missing"
    )
    with pytest.raises(ValueError, match="missing column"):
        scan.typed_scan(spark, f"{scratch}/missing", "payments")
    spark.createDataFrame(
        [("1", 1, date(2024, 1, 1), 1, "a", "b")],
        "payment_id string, subscription_id bigint, payment_date date, amount bigint, "
        "payment_status string, payment_method string",
    ).write.parquet(f"{scratch}/wrong")
    with pytest.raises(ValueError, match="payment_id is stored as string"):
        scan.typed_scan(spark, f"{scratch}/wrong", "payments")


def test_typed_scan_returns_declared_columns_unchanged(spark, scratch):
    spark.createDataFrame(
        [(7, 1, 2, date(2024, 1, 1), 5, " Success ", None), (7, 1, 2, date(2024, 1, 1), 5, " Success ", None)],
        "extra int, payment_id int, subscription_id bigint, payment_date date, amount bigint, "
        "payment_status string, payment_method string",
    ).write.parquet(f"{scratch}/p")
    df = scan.typed_scan(spark, f"{scratch}/p", "payments")
    assert df.schema.fieldNames() == SCHEMAS["payments"].fieldNames()
    assert [tuple(r) for r in df.collect()] == [(1, 2, date(2024, 1, 1), 5, " Success ", None)] * 2


def test_ingest_splits_values_and_marks_bad_shapes(spark):
    # Dump lines made up for the test, including damaged ones.
    lines = [
        "",
        "   ",
        "-- batch 3",
        "go",
        f"insert into payments ({PAY_COLS}) values (1, '2', '2024-01-05', -7, 'It''s, odd ', null);",
        f"INSERT INTO payments ({PAY_COLS}) VALUES (2,3,'2024-01-05',0,'null','Card')  ;",
        f"insert into payments ({PAY_COLS}) values (3, 3, '2024-01-05', 0, 'Card');",
        f"insert into payments ({PAY_COLS}) values (3, 3, '2024-01-05', 0, 'Card', 'x', 'y');",
        f"insert into payments ({PAY_COLS}) values (4, 3, '2024-01-05', 0, 'Card', 'x'",
        f"insert into users ({PAY_COLS}) values (5, 3, '2024-01-05', 0, 'Card', 'x');",
        "insert into payments (payment_id) values (6);",
        f"insert into payments ({PAY_COLS}) values (7, abc, '2024-01-05', 0, 'Card', 'x');",
    ]
    rows = {r.line_id: r for r in dump.ingest_insert_dump(lines_df(spark, lines)).collect()}
    assert sorted(rows) == list(range(5, 13))
    assert rows[5].fields == ["1", "2", "2024-01-05", "-7", "It's, odd ", None]
    assert rows[5].reject_reason is None and rows[5].table_name == "payments"
    assert rows[6].fields == ["2", "3", "2024-01-05", "0", "null", "Card"]
    for bad in range(7, 13):
        assert rows[bad].reject_reason == "malformed" and rows[bad].fields is None


def test_conform_types_reasons(spark):
    # Dump lines made up for the test.
    values = [
        "(1, 2, '2024-01-05', '12', 'success ', 'bank transfer')",
        "(2, 2, '2024-02-30', 12, 'Success', 'Card')",
        "(3, 2, '2024-01-05', 99999999999999999999, 'Success', 'Card')",
        "(4, 2, '2024-01-05', 12, null, 'Card')",
        "(5, 2, '2024-01-05', 12, 'Success', 'a very long payment method text')",
        "(6, 2, '2024-01-05', ' 12', 'Success', 'null')",
        "(7, 2, '2024-01-05', 12, ' Failed', 'null')",
    ]
    lines = [f"insert into payments ({PAY_COLS}) values {v};" for v in values]
    raw = dump.ingest_insert_dump(lines_df(spark, lines))
    out = {r.line_id: r for r in dump.conform_types(raw, "payments").collect()}
    assert (out[1].amount, out[1].payment_status, out[1].payment_method, out[1].reject_reason) == (
        12,
        "Success",
        "Bank Transfer",
        None,
    )
    assert out[2].reject_reason == "bad_value" and out[2].payment_date is None
    assert out[3].reject_reason == "bad_value"
    assert out[4].reject_reason == "missing_value"
    assert out[5].reject_reason == "too_long"
    assert out[6].reject_reason == "bad_value"
    assert (out[7].payment_status, out[7].payment_method, out[7].reject_reason) == (" Failed", "null", None)


def test_primary_key_keeps_one_row_per_key(spark, scratch):
    rows = [
        (1, 10, date(2024, 1, 1), 5, "Success", "Card"),
        (1, 10, date(2024, 1, 1), 5, "Success", "Card"),
        (1, 10, date(2024, 1, 1), 5, "Success", "Card"),
        (2, 11, date(2024, 1, 1), 5, "Success", None),
        (2, 11, date(2024, 1, 1), 5, "Success", "Card"),
        (3, 12, date(2024, 1, 1), 5, None, "Card"),
    ]
    spark.createDataFrame(rows, nullable(SCHEMAS["payments"])).repartition(3).write.parquet(f"{scratch}/p")
    stored = keys.with_row_identity(scan.typed_scan(spark, f"{scratch}/p", "payments"))
    out = keys.enforce_primary_key(stored, "payment_id", "_row_id").drop("_row_id").collect()
    assert len(out) == len(rows)
    kept = [r for r in out if r.reject_reason is None]
    assert sorted(r.payment_id for r in kept) == [1, 2, 3]
    assert [r.payment_method for r in kept if r.payment_id == 2] == [None]
    assert {r.reject_reason for r in out if r.reject_reason} == {"duplicate_key"}


# A line-by-line loader written independently of the library: it applies
# the load rules to each line in file order, the way a database applies
# one INSERT after another.
_STATEMENT = re.compile(
    r"^\s*insert\s+into\s+([A-Za-z_][A-Za-z0-9_]*)\s*\(([^()]*)\)\s*values\s*\((.*)\)\s*;\s*$",
    re.I,
)


def _split_values(text):
    vals, i, n = [], 0, len(text)
    while True:
        while i < n and text[i].isspace():
            i += 1
        if i < n and text[i] == "'":
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == "'":
                    if i + 1 < n and text[i + 1] == "'":
                        buf.append("'")
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            vals.append("".join(buf))
        else:
            j = i
            while j < n and text[j] not in ", \t":
                j += 1
            token = text[i:j]
            if re.fullmatch(r"[+-]?[0-9]+", token):
                vals.append(token)
            elif token.lower() == "null":
                vals.append(None)
            else:
                return None
            i = j
        while i < n and text[i].isspace():
            i += 1
        if i == n:
            return vals
        if text[i] != ",":
            return None
        i += 1


def _convert(table, field, value):
    if value is None:
        return None, False
    t = field.dataType.simpleString()
    if t == "bigint":
        if not re.fullmatch(r"[+-]?[0-9]+", value) or not -(2**63) <= int(value) < 2**63:
            return None, True
        return int(value), False
    if t == "date":
        try:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                raise ValueError
            return date.fromisoformat(value), False
        except ValueError:
            return None, True
    if t == "boolean":
        return ({"1": True, "0": False}.get(value), value not in ("0", "1"))
    text = value.rstrip(" ")
    for label in LABELS.get((table, field.name), ()):
        if text.lower() == label.lower():
            return label, False
    return text, False


def brute_force_load(rows):
    by_table = {t: [] for t in LOAD_ORDER}
    for line_id, file_name, line_no, line in sorted(rows, key=lambda r: (r[1], r[2])):
        s = line.strip()
        if s == "" or s.startswith("--") or s.upper() == "GO":
            continue
        by_table.setdefault(file_name[:-4], []).append((line_no, line))
    accepted = {}
    counts = {}
    links = {
        "subscriptions": [("user_id", "users"), ("plan_id", "plans")],
        "payments": [("subscription_id", "subscriptions")],
        "cancellations": [("subscription_id", "subscriptions")],
        "plan_changes": [("subscription_id", "subscriptions")],
        "usage_logs": [("user_id", "users")],
        "support_tickets": [("user_id", "users")],
    }
    for table in LOAD_ORDER:
        schema = SCHEMAS[table]
        names = schema.fieldNames()
        good, rejected, seen = [], 0, set()
        for _no, line in by_table.get(table, []):
            m = _STATEMENT.match(line)
            cols = [c.strip().lower() for c in m.group(2).split(",")] if m else None
            vals = _split_values(m.group(3)) if m else None
            if not m or m.group(1).lower() != table or cols != names or vals is None or len(vals) != len(names):
                rejected += 1
                continue
            conv = [_convert(table, f, v) for f, v in zip(schema.fields, vals)]
            row = dict(zip(names, (c[0] for c in conv)))
            if any(c[1] for c in conv):
                rejected += 1
                continue
            if any(row[f.name] is None for f in schema.fields if not f.nullable):
                rejected += 1
                continue
            if any(
                len(row[col]) > limit for (tb, col), limit in MAX_TEXT_LENGTH.items() if tb == table
            ):
                rejected += 1
                continue
            if any(row[col] not in accepted[parent] for col, parent in links.get(table, [])):
                rejected += 1
                continue
            k = row[PRIMARY_KEYS[table]]
            if k in seen:
                rejected += 1
                continue
            seen.add(k)
            good.append(row)
        kept = good
        accepted[table] = {r[PRIMARY_KEYS[table]] for r in kept}
        counts[table] = (len(kept), rejected)
    return counts


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_load_matches_line_by_line_loader(spark, data_root, folder):
    lines = scan.typed_scan(spark, f"{data_root}/{folder}/seed_lines.parquet", "seed_lines")
    expected = brute_force_load([tuple(r) for r in lines.collect()])
    store = f"{spark.sparkContext.getCheckpointDir()}/load-{folder}-test"
    counts = {r.table_name: (r.accepted, r.rejected) for r in load.load_dataset(spark, lines, store).collect()}
    assert counts == expected
    # A second run finds the committed batch and returns the same counts.
    again = {r.table_name: (r.accepted, r.rejected) for r in load.load_dataset(spark, lines, store).collect()}
    assert again == counts
    assert load.read_store_table(spark, store, "payments").count() == counts["payments"][0]
    assert load.read_store_rejects(spark, store).count() == sum(v[1] for v in counts.values())


def test_stopped_load_is_invisible_and_rerun_completes(spark, data_root):
    lines = scan.typed_scan(spark, f"{data_root}/odd/seed_lines.parquet", "seed_lines")
    store = f"{spark.sparkContext.getCheckpointDir()}/load-stopped-test"
    # An attempt that stopped after writing part of its output: no commit.
    partial = f"{store}/batches/initial-stopped"
    lines.limit(0).write.parquet(f"{partial}/_parsed")
    spark.createDataFrame([], SCHEMAS["users"]).write.parquet(f"{partial}/users")
    assert load.read_store_table(spark, store, "users").count() == 0
    counts = {r.table_name: (r.accepted, r.rejected) for r in load.load_dataset(spark, lines, store).collect()}
    expected = brute_force_load([tuple(r) for r in lines.collect()])
    assert counts == expected
    assert load.read_store_table(spark, store, "users").count() == expected["users"][0]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_split_and_conversion_match_the_line_by_line_reader(spark, data_root, folder):
    lines = scan.typed_scan(spark, f"{data_root}/{folder}/seed_lines.parquet", "seed_lines")
    raw = dump.ingest_insert_dump(lines)
    got = {r.line_id: (r.table_name, r.fields, r.reject_reason) for r in raw.collect()}
    expected = {}
    for line_id, file_name, _no, line in (tuple(r) for r in lines.collect()):
        s = line.strip()
        if s == "" or s.startswith("--") or s.upper() == "GO":
            continue
        table = file_name[:-4]
        m = _STATEMENT.match(line)
        names = SCHEMAS[table].fieldNames() if table in SCHEMAS else None
        cols = [c.strip().lower() for c in m.group(2).split(",")] if m else None
        vals = _split_values(m.group(3)) if m else None
        ok = m and names and m.group(1).lower() == table and cols == names and vals is not None and len(vals) == len(names)
        expected[line_id] = (table, vals, None) if ok else (table, None, "malformed")
    assert got == expected

    typed = {r.line_id: r for r in dump.conform_types(
        raw.where("table_name = 'payments' AND reject_reason IS NULL"), "payments"
    ).collect()}
    schema = SCHEMAS["payments"]
    for line_id, (_t, vals, reason) in expected.items():
        if _t != "payments" or reason:
            continue
        conv = [_convert("payments", f, v) for f, v in zip(schema.fields, vals)]
        row = typed[line_id]
        for f, (value, bad) in zip(schema.fields, conv):
            assert row[f.name] == (None if bad else value)
        if any(bad for _, bad in conv):
            assert row.reject_reason == "bad_value"
        elif any(v is None for v, _ in conv):
            assert row.reject_reason == "missing_value"
        elif any(len(row[c]) > 20 for c in ("payment_status", "payment_method")):
            assert row.reject_reason == "too_long"
        else:
            assert row.reject_reason is None


def test_primary_key_with_a_third_of_rows_copies_of_one_key(spark, scratch):
    # Made-up payments: key 7 repeats as many identical copies plus variants.
    rows = [(i, i % 50, date(2024, 1, 1 + i % 28), i % 9, "Success", "Card") for i in range(1, 401)]
    rows += [(7, 3, date(2024, 5, 5), 10, "Failed", None)] * 150
    rows += [(7, 3, date(2024, 5, 5), 10, None, "Card"), (7, 2, date(2030, 1, 1), 0, "Success", "UPI")]
    spark.createDataFrame(rows, nullable(SCHEMAS["payments"])).repartition(7).write.parquet(f"{scratch}/hot")
    stored = keys.with_row_identity(scan.typed_scan(spark, f"{scratch}/hot", "payments"))
    out = keys.enforce_primary_key(stored, "payment_id", "_row_id").drop("_row_id").collect()
    assert len(out) == len(rows)
    kept = {}
    for r in out:
        if r.reject_reason is None:
            assert r.payment_id not in kept
            kept[r.payment_id] = tuple(r)[:6]
    assert len(kept) == len({r[0] for r in rows})

    def order_key(row):
        return tuple((v is not None, v) for v in row[1:])

    for key in kept:
        candidates = [r for r in rows if r[0] == key]
        assert kept[key] == min(candidates, key=order_key)


_TEXT = st.text(alphabet=st.sampled_from(list("ab ,'()null;-0é")), max_size=12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), _TEXT, st.one_of(st.none(), _TEXT)), min_size=1, max_size=15))
def test_dump_lines_round_trip(spark, values):
    # Made-up ticket rows, rendered the way a dump writes them.
    def quote(v):
        return "null" if v is None else "'" + v.replace("'", "''") + "'"

    cols = ", ".join(SCHEMAS["support_tickets"].fieldNames())
    lines = [
        f"insert into support_tickets ({cols}) values ({n}, {n}, {quote(a)}, '2024-01-01', null, {quote(b)});"
        for n, a, b in values
    ]
    out = {r.line_id: r for r in dump.ingest_insert_dump(lines_df(spark, lines, "support_tickets.sql")).collect()}
    for i, (n, a, b) in enumerate(values, 1):
        assert out[i].reject_reason is None
        assert out[i].fields == [str(n), str(n), a, "2024-01-01", None, b]


@pytest.mark.parametrize("table", ["payments", "subscriptions"])
def test_typed_scan_finds_a_file_without_a_column(spark, data_root, scratch, table):
    stored = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    for column in (None, stored.columns[0], stored.columns[3], stored.columns[-1]):
        folder = f"{scratch}/{column}"
        stored.repartition(3).write.parquet(f"{folder}/a")
        if column is None:
            assert scan.typed_scan(spark, f"{folder}/*", table).count() == stored.count()
            continue
        stored.limit(9).drop(column).write.parquet(f"{folder}/b")
        with pytest.raises(ValueError, match=column):
            scan.typed_scan(spark, f"{folder}/*", table)


def test_typed_scan_fails_on_a_file_with_another_type(spark, scratch):
    good = [(1, 2, date(2024, 1, 1), 5, "Success", "Card")]
    spark.createDataFrame(good, nullable(SCHEMAS["payments"])).write.parquet(f"{scratch}/mixed/a")
    spark.createDataFrame(
        [("x", 2, date(2024, 1, 1), 5, "Success", "Card")],
        "payment_id string, subscription_id bigint, payment_date date, amount bigint, "
        "payment_status string, payment_method string",
    ).write.parquet(f"{scratch}/mixed/b")
    with pytest.raises(Exception):
        scan.typed_scan(spark, f"{scratch}/mixed/*", "payments").collect()
    only_good = scan.typed_scan(spark, f"{scratch}/mixed/a", "payments")
    assert [tuple(r) for r in only_good.collect()] == good


def test_dump_with_only_comments_loads_nothing(spark, scratch):
    lines = [(1, "users.sql", 1, "-- nothing yet"), (2, "plans.sql", 1, "GO")]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no bigint, line string")
    rows = load.load_dataset(spark, df, f"{scratch}/store").collect()
    assert sorted(tuple(r) for r in rows) == sorted((t, 0, 0) for t in LOAD_ORDER)


def test_bare_decimal_is_split_and_rejected_by_type(spark):
    columns = ", ".join(SCHEMAS["payments"].fieldNames())
    line = f"insert into payments ({columns}) values (1, 2, '2024-01-05', 12.50, 'Success', 'Card');"
    df = spark.createDataFrame([(1, "payments.sql", 1, line)], "line_id bigint, file_name string, line_no bigint, line string")
    row = dump.ingest_insert_dump(df).first()
    assert row.reject_reason is None and row.fields[3] == "12.50"


def insert(table, *values):
    text = ", ".join("null" if v is None else str(v) if isinstance(v, int) else f"'{v}'" for v in values)
    return f"insert into {table} ({', '.join(SCHEMAS[table].fieldNames())}) values ({text});"


def test_a_rejected_line_takes_no_key(spark, scratch):
    # Made-up dump lines: each subscription first comes with an unknown user.
    sub = lambda key, user: insert("subscriptions", key, user, 1, "2024-01-01", None, "Active", 1)
    lines = [("plans.sql", insert("plans", 1, "Basic", "Monthly", 499, 1)), ("users.sql", insert("users", 7, "2024-01-01", "Chad", "Organic", "Business", "Active"))]
    lines += [("subscriptions.sql", sub(k, u)) for k in (1, 2) for u in (99, 7, 7, 98)]
    rows = [(i, f, i, line) for i, (f, line) in enumerate(lines, 1)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
    counts = {r.table_name: (r.accepted, r.rejected) for r in load.load_dataset(spark, df, f"{scratch}/keys").collect()}
    assert counts["subscriptions"] == (2, 6)
    reasons = [r.reject_reason for r in load.read_store_rejects(spark, f"{scratch}/keys").orderBy("line_id").collect()]
    assert reasons == ["missing_user", "duplicate_key", "missing_user"] * 2


def test_later_batches_load_in_order_and_once(spark, data_root, scratch):
    seed, later = (scan.typed_scan(spark, f"{data_root}/odd/{n}.parquet", n) for n in ("seed_lines", "later_lines"))
    counts = load.load_batches(spark, seed, later, f"{scratch}/store").collect()
    assert [r.batch for r in counts[::8]] == ["initial", "later-1", "later-2", "later-3"]
    tables = load.store_tables(spark, f"{scratch}/store")
    for name in SCHEMAS:
        assert tables.table(name).count() == sum(r.accepted for r in counts if r.table_name == name)
    assert not keys.enforce_foreign_keys(tables).count()
    # The missing plan comes with the second batch, a known plan keeps its price.
    assert {r.table_name: r.accepted for r in counts if r.batch == "later-2"}["plans"] == 1
    again = load.incremental_load(spark, later.where("batch_no = 2").drop("batch_no"), f"{scratch}/store", "later-2")
    assert sorted(map(tuple, again.collect())) == sorted(tuple(r)[1:] for r in counts if r.batch == "later-2")
    assert load.store_tables(spark, f"{scratch}/store").payments.count() == tables.payments.count()
