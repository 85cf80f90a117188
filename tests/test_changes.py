"""Form-post changes against a plain sequential replay, post by post, written in Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from jobledger.operators import changes as C
from jobledger.operators.entries import normalize_entry_times
from jobledger.sources.tables import load_table, read_tables

WS = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(folder, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def ordered_posts(folder, kinds):
    seen, out = set(), []
    for p in sorted(rows(folder, "form_posts"), key=lambda p: (p["received_at"], p["post_id"])):
        if p["kind"] not in kinds or p["post_id"] in seen:
            continue
        seen.add(p["post_id"])
        try:
            payload = json.loads(p["payload"])
        except (TypeError, ValueError):
            continue
        if isinstance(payload, dict):
            out.append((p, payload))
    return out


def text(v):
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def parse_number(s):
    if s is None or s.strip(WS) == "":
        return "blank", None
    t = s.strip(WS)
    if re.fullmatch(r"[+-]?\d*,\d*", t):
        t = t.replace(",", ".")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t):
        return "invalid", None
    return "ok", Decimal(t)


def q(value, places):
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def spark_set(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def model_set(table, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in table.values()), key=repr)


ACCOUNT_COLS = ["id", "name", "email", "phone", "street", "city", "postal_code", "country", "payment_terms", "notes"]


def test_account_changes_match_replay(spark, folder):
    table = {r["id"]: r for r in rows(folder, "accounts")}
    for p, payload in ordered_posts(folder, {"account_insert", "account_update", "account_delete"}):
        key = p["target_id"]
        if key is None:
            continue
        if p["kind"] == "account_insert":
            name = text(payload.get("name"))
            if key not in table and name is not None and name.strip(WS):
                table[key] = {"id": key, **{c: text(payload.get(c)) for c in ACCOUNT_COLS[1:]}}
        elif p["kind"] == "account_update":
            if key in table:
                for c in ACCOUNT_COLS[1:]:
                    if c in payload:
                        table[key][c] = text(payload[c])
        else:
            table.pop(key, None)
    got = C.apply_account_changes(load_table(spark, folder, "accounts"), load_table(spark, folder, "form_posts"))
    assert spark_set(got, ACCOUNT_COLS) == model_set(table, ACCOUNT_COLS)


JOB_COLS = ["id", "customer_id", "description", "status", "base_rate", "estimated_hours"]


def test_job_updates_match_replay(spark, folder):
    table = {r["id"]: dict(r) for r in rows(folder, "jobs")}
    rejected = set()
    for p, payload in ordered_posts(folder, {"job_update", "job_delete"}):
        key = p["job_id"]
        if key is None:
            continue
        if p["kind"] == "job_delete":
            table.pop(key, None)
            continue
        changes = {}
        bad = False
        for c in ("description", "status"):
            if c in payload:
                changes[c] = text(payload[c])
        for c, places in (("base_rate", 2), ("estimated_hours", None)):
            if c in payload:
                kind, value = parse_number(text(payload[c]))
                if kind == "invalid":
                    bad = True
                changes[c] = None if value is None else (q(value, places) if places else float(value))
        if bad:
            rejected.add(p["post_id"])
            continue
        if key in table:
            table[key].update(changes)
    got, rej = C.apply_job_updates(load_table(spark, folder, "jobs"), load_table(spark, folder, "form_posts"))
    assert spark_set(got, JOB_COLS) == model_set(table, JOB_COLS)
    assert {r.post_id for r in rej.collect()} == rejected


MATERIAL_COLS = ["id", "job_id", "material", "quantity", "unit", "timestamp", "price"]


def clean_material(payload):
    name = text(payload.get("material"))
    name = None if name is None else name.strip(WS)
    if not name:
        return None
    qk, qv = parse_number(text(payload.get("quantity")))
    pk, pv = parse_number(text(payload.get("price")))
    quantity = q(qv, 3) if qk == "ok" else Decimal("0.000")
    price = q(pv, 2) if pk == "ok" else Decimal("0.00")
    return name, quantity, price


def test_material_changes_match_replay(spark, folder):
    table = {r["id"]: dict(r) for r in rows(folder, "job_materials")}
    for p, payload in ordered_posts(folder, {"material_add", "material_update", "material_delete"}):
        key = p["target_id"]
        if key is None:
            continue
        row = table.get(key)
        if p["kind"] == "material_delete":
            if row is not None and row["job_id"] == p["job_id"]:
                del table[key]
            continue
        cleaned = clean_material(payload)
        if cleaned is None:
            continue
        name, quantity, price = cleaned
        if p["kind"] == "material_add":
            if row is None:
                table[key] = {
                    "id": key, "job_id": p["job_id"], "material": name, "quantity": quantity,
                    "unit": text(payload.get("unit")), "timestamp": p["received_at"], "price": price,
                }
        elif row is not None and row["job_id"] == p["job_id"]:
            row.update(material=name, quantity=quantity, price=price, unit=text(payload.get("unit")))
    got = C.apply_material_changes(load_table(spark, folder, "job_materials"), load_table(spark, folder, "form_posts"))
    assert spark_set(got, MATERIAL_COLS) == model_set(table, MATERIAL_COLS)


def test_clean_material_posts_rules(spark):
    # Made-up form posts for the test.
    posts = [
        (1, "material_add", '{"material": "  Glue ", "quantity": "1,5", "price": "2.345"}'),
        (2, "material_add", '{"material": "Tape", "quantity": "1.234,5", "price": "abc"}'),
        (3, "material_update", '{"material": "   ", "quantity": "1"}'),
        (4, "material_add", '{"material": "Nails", "quantity": "", "price": "nan"}'),
        (5, "material_add", '{"material": "cut off'),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1, 12, i), 1, k, 9, 100 + i, pl) for i, k, pl in posts],
        "post_id long, received_at timestamp, worker_id long, kind string, job_id long, target_id long, payload string",
    )
    got = {r.post_id: (r.material, float(r.quantity), float(r.price)) for r in C.clean_material_posts(df).collect()}
    assert got == {1: ("Glue", 1.5, 2.35), 2: ("Tape", 0.0, 0.0), 4: ("Nails", 0.0, 0.0)}


IMAGE_COLS = ["id", "job_id", "filename", "description", "timestamp", "location", "tags"]


def test_image_changes_match_replay(spark, folder):
    table = {r["id"]: {c: r[c] for c in IMAGE_COLS} for r in rows(folder, "job_images")}
    for p, payload in ordered_posts(folder, {"image_update", "image_delete"}):
        row = table.get(p["target_id"])
        if row is None or row["job_id"] != p["job_id"]:
            continue
        if p["kind"] == "image_delete":
            del table[p["target_id"]]
        else:
            for c in ("description", "tags"):
                if c in payload:
                    row[c] = text(payload[c])
    got = C.apply_image_changes(load_table(spark, folder, "job_images"), load_table(spark, folder, "form_posts"))
    assert spark_set(got, IMAGE_COLS) == model_set(table, IMAGE_COLS)


def test_notes_match_replay(spark, folder):
    table = {r["id"]: dict(r) for r in rows(folder, "job_notes")}
    for p, payload in ordered_posts(folder, {"note_append", "note_replace"}):
        note = text(payload.get("note"))
        note = None if note is None else note.strip(WS)
        if not note or p["target_id"] is None or p["job_id"] is None:
            continue
        if p["kind"] == "note_replace":
            table = {k: v for k, v in table.items() if v["job_id"] != p["job_id"]}
        table[p["target_id"]] = {"id": p["target_id"], "job_id": p["job_id"], "note": note, "timestamp": p["received_at"]}
    cols = ["id", "job_id", "note", "timestamp"]
    got = C.apply_notes(load_table(spark, folder, "job_notes"), load_table(spark, folder, "form_posts"))
    assert spark_set(got, cols) == model_set(table, cols)


def test_profile_merge_matches_replay(spark, folder):
    structs = {k: v for k, v in C.PROFILE_STRUCTS.items()}
    table = {}
    for r in rows(folder, "profiles"):
        table[r["worker_id"]] = {
            "worker_id": r["worker_id"],
            "business_name": r["business_name"],
            "last_modified": r["last_modified"],
            **{s: (dict(r[s]) if r[s] is not None else None) for s in structs},
        }
    for p, payload in ordered_posts(folder, {"profile_patch"}):
        prof = table.setdefault(
            p["worker_id"], {"worker_id": p["worker_id"], "business_name": None, "last_modified": None, **{s: None for s in structs}}
        )
        if "business_name" in payload:
            prof["business_name"] = text(payload["business_name"])
        for s, names in structs.items():
            obj = payload.get(s)
            if isinstance(obj, dict):
                present = [n for n in names if n in obj]
                if present:
                    merged = dict(prof[s] or {n: None for n in names})
                    for n in present:
                        merged[n] = obj[n]
                    prof[s] = merged
        prof["last_modified"] = p["received_at"]

    def flat(r):
        address, banking, prefs = r["address"] or {}, r["banking"] or {}, r["preferences"] or {}
        return (
            r["worker_id"], r["business_name"], address.get("city"), address.get("postal_code"), banking.get("iban"),
            prefs.get("time_offset_minutes"), norm(r["last_modified"]),
        )

    got = C.merge_profiles(load_table(spark, folder, "profiles"), load_table(spark, folder, "form_posts"))
    got_rows = sorted(
        (
            (r.worker_id, r.business_name, r.address.city if r.address else None, r.address.postal_code if r.address else None,
             r.banking.iban if r.banking else None, r.preferences.time_offset_minutes if r.preferences else None,
             norm(r.last_modified))
            for r in got.collect()
        ),
        key=repr,
    )
    assert got_rows == sorted((flat(r) for r in table.values()), key=repr)


LOCAL = re.compile(r"\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?\s*")


def local_to_utc(s, offset):
    if s is None:
        return None
    m = LOCAL.fullmatch(s)
    if not m:
        return None
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{m.group(3) or ':00'}")
    except ValueError:
        return None
    return t - dt.timedelta(minutes=offset)


def test_entry_corrections_match_replay(spark, folder):
    offsets = {r["worker_id"]: ((r["preferences"] or {}).get("time_offset_minutes") or 0) for r in rows(folder, "profiles")}
    jobs_of = {r["id"]: r["job_id"] for r in rows(folder, "time_entries")}
    edits = {}
    for p, payload in ordered_posts(folder, {"entry_edit"}):
        key = p["target_id"]
        if key not in jobs_of or jobs_of[key] != p["job_id"]:
            continue
        offset = offsets.get(p["worker_id"], 0)
        start = local_to_utc(text(payload.get("start_time")), offset)
        end_text = text(payload.get("end_time"))
        blank_end = end_text is None or end_text.strip(WS) == ""
        end = None if blank_end else local_to_utc(end_text, offset)
        if start is None or (not blank_end and end is None):
            continue
        edits[key] = (start, end)
    got = {
        r.id: (norm(r.start_utc), norm(r.end_utc))
        for r in C.correct_time_entries(
            load_table(spark, folder, "time_entries"), load_table(spark, folder, "form_posts"), load_table(spark, folder, "profiles")
        ).where("edited").collect()
    }
    assert got == edits


def test_new_job_forms(spark):
    # Made-up new-job forms for the test.
    forms = [
        (1, '{"customer_id": "5", "description": "Fix roof", "status": "Active", "base_rate": "45,5", "estimated_hours": "",'
            ' "material_name": ["Tile", " ", "Glue"], "material_quantity": ["", "2", ""], "material_price": ["3", "1", "2"]}'),
        (2, '{"customer_id": "x", "description": "Bad", "status": "Active"}'),
        (3, '{"customer_id": "6", "description": "Bad number", "status": "Pending", "base_rate": "4x"}'),
        (4, '{"customer_id": "7", "description": "Bad pair", "status": "Pending", "material_name": ["A"],'
            ' "material_quantity": ["1.234,5"], "material_price": ["1"]}'),
        (5, '{"customer_id": "8", "description": "Short lists", "status": "Pending", "material_name": ["A", "B"],'
            ' "material_quantity": ["1"], "material_price": ["1", "2", "3"]}'),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1, 12, i), 1, "job_create", None, 900 + i, pl) for i, pl in forms],
        "post_id long, received_at timestamp, worker_id long, kind string, job_id long, target_id long, payload string",
    )
    jobs, rejected = C.create_jobs(df)
    assert sorted(r.job_id for r in jobs.collect()) == [901, 905]
    assert sorted(r.post_id for r in rejected.collect()) == [2, 3, 4]
    first = jobs.where("job_id = 901").first()
    assert float(first.base_rate) == 45.5 and first.estimated_hours is None
    mats = sorted((r.job_id, r.position, r.material, float(r.quantity), float(r.price)) for r in C.create_job_materials(df).collect())
    assert mats == [(901, 1, "Tile", 1.0, 3.0), (901, 3, "Glue", 1.0, 2.0), (905, 1, "A", 1.0, 1.0)]


def test_delete_then_insert_again_starts_a_new_row(spark):
    # Made-up customer forms for the test: a row deleted and inserted again, updates around it.
    accounts = spark.createDataFrame(
        [(1, "Ann", "a@x", None, None, None, None, None, None, None)], ", ".join(f"{c} {'long' if c == 'id' else 'string'}" for c in ACCOUNT_COLS)
    )
    posts = [
        (1, "account_update", 1, '{"email": "new@x"}'),
        (2, "account_delete", 1, "{}"),
        (3, "account_update", 1, '{"email": "lost@x"}'),
        (4, "account_insert", 1, '{"name": "Ann again", "city": "Rome"}'),
        (5, "account_update", 1, '{"phone": "123"}'),
        (6, "account_insert", 2, '{"name": "   "}'),
        (7, "account_insert", 3, '{"name": "Bo"}'),
        (8, "account_delete", 3, "{}"),
    ]
    df = spark.createDataFrame(
        [(i, dt.datetime(2025, 1, 1, 12, i), 1, k, None, t, pl) for i, k, t, pl in posts],
        "post_id long, received_at timestamp, worker_id long, kind string, job_id long, target_id long, payload string",
    )
    got = {r.id: (r.name, r.email, r.phone, r.city) for r in C.apply_account_changes(accounts, df).collect()}
    assert got == {1: ("Ann again", None, "123", "Rome")}


def test_audit_trail_lists_every_correction(spark, folder):
    entries, posts, profiles = read_tables(spark, folder, "time_entries", "form_posts", "profiles")
    trail = C.correction_audit_trail(entries, posts, profiles).orderBy("entry_id", "edit_no").collect()
    corrected = {r.id: r for r in C.correct_time_entries(entries, posts, profiles).collect()}
    stored = {r.id: r for r in normalize_entry_times(entries).collect()}
    before = None
    for r in trail:
        first = before is None or before.entry_id != r.entry_id
        old = (stored[r.entry_id].start_utc, stored[r.entry_id].end_utc) if first else (before.new_start_utc, before.new_end_utc)
        assert (r.old_start_utc, r.old_end_utc, r.edit_no) == (*old, 1 if first else before.edit_no + 1)
        before = r
    last = {r.entry_id: (r.new_start_utc, r.new_end_utc) for r in trail}
    assert last == {i: (r.start_utc, r.end_utc) for i, r in corrected.items() if r.edited}
