"""Applying form submissions: the next version of every table from an ordered batch of posts.

Posts arrive as JSON objects of typed text. They are de-duplicated by
``post_id``, ordered by ``(received_at, post_id)``, and applied per target
row. Instead of replaying posts one by one, each row's outcome is computed set
at a time:

- a row lives in *generations*: the stored row (or the first valid insert)
  starts one, the first matching delete after it ends it, and the first valid
  insert after that starts the next;
- within the last generation every field takes the value of the last update
  that set it, else the generation's starting value.

Each generation step is a few joins and group-bys over the posts; rows are
edited a handful of times, so the loop ends after one or two steps. Step
results are cached, and every few steps checkpointed into the shared
checkpoint folder to cut lineage.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobledger.functions import times as T
from jobledger.functions.ordering import number_in_order
from jobledger.session import work_root

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"  # optional sign, digits, at most one '.'
COMMA_NUMBER_PATTERN = r"^[+-]?\d*,\d*$"  # one ',' used as the decimal point
LOCAL_TIME_PATTERN = r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?\s*$"


# ---------------------------------------------------------------- posts


def valid_posts(posts: DataFrame, kinds: list[str]) -> DataFrame:
    """Posts of the given kinds: repeats removed, JSON payload parsed once, position added.

    ``_m`` is the payload as a map of text values (nested objects and lists
    stay JSON text); it is NULL when the payload is not a valid JSON object,
    and such posts are dropped. ``_pos`` is the comparable application order
    (received_at, post_id). Posts already parsed by this function (they
    carry ``_m``) are only filtered by kind, so a caller can parse a batch
    once, cache it, and hand it to every change operator.
    """
    if "_m" in posts.columns:
        return posts.where(F.col("kind").isin(kinds))
    return (
        posts.where(F.col("kind").isin(kinds))
        .dropDuplicates(["post_id"])
        .withColumn("_m", F.when(is_one_object(F.col("payload")), F.from_json("payload", "map<string,string>", {"allowSingleQuotes": "false"})))
        .where(F.col("_m").isNotNull())
        .withColumn("_pos", F.struct(F.col("received_at").alias("at"), F.col("post_id").alias("id")))
    )


def is_one_object(payload: Column) -> Column:
    """Whether a text is one JSON object and nothing else but white space.

    ``from_json`` stops at the end of the first value; as an element of an
    array, text after the object makes the whole invalid or a second element.
    """
    text = F.btrim(payload, F.lit(T.WHITESPACE))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.startswith("{") & text.endswith("}") & alone, F.lit(False))


ALL_KINDS = [
    "account_insert", "account_update", "account_delete", "job_create", "job_update", "job_delete",
    "template_use", "invoice_number_request", "entry_edit", "material_add", "material_update",
    "material_delete", "note_append", "note_replace", "image_update", "image_delete", "profile_patch",
    "clock_reading", "timer_start",
]  # every kind of form submission


def field(name: str, payload: str = "_m") -> Column:
    """A payload value as text; NULL when absent or JSON null."""
    return F.try_element_at(F.col(payload), F.lit(name))


def has(name: str) -> Column:
    """Whether the payload has the key (a JSON null value counts as present)."""
    return F.map_contains_key(F.col("_m"), name)


def trim_ws(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_number(text: Column) -> tuple[Column, Column, Column]:
    """Typed-number text to ``(value as decimal(38,10), is_blank, is_invalid)``.

    Trimmed; one ',' is a decimal point (``1,5`` is 1.5); otherwise only an
    optional sign, digits and one '.'; so ``1.234,5``, ``abc``, ``4x`` and
    ``nan`` are invalid.
    """
    t = trim_ws(text)
    blank = text.isNull() | (t == "")
    dotted = F.when(t.rlike(COMMA_NUMBER_PATTERN), F.regexp_replace(t, ",", ".")).otherwise(t)
    ok = dotted.rlike(NUMBER_PATTERN)
    value = F.when(~blank & ok, dotted.try_cast("decimal(38,10)"))
    invalid = ~blank & value.isNull()
    return value, blank, invalid


def to_money(value: Column) -> Column:
    return F.round(value, 2).try_cast("decimal(12,2)")


def to_quantity(value: Column) -> Column:
    return F.round(value, 3).try_cast("decimal(12,3)")


# ---------------------------------------------------------------- generations


def apply_row_changes(
    base: DataFrame,
    changes: DataFrame,
    key: str,
    fields: list[str],
    guard: str | None = None,
    checkpoint_every: int = 4,
    updatable: list[str] | None = None,
) -> DataFrame:
    """Next version of a keyed table from ordered inserts, updates and deletes.

    ``changes`` has ``key``, ``_pos``, ``_op`` (insert, update, delete), a value
    column per field and a ``<field>__set`` flag per field (inserts set all).
    With ``guard``, an update or delete applies only when the change's
    ``_guard`` equals the row's ``guard`` column (for example a child row's
    ``job_id``); an insert sets the guard column from ``_guard``.
    ``updatable`` names the fields updates may change (default: all); the
    others come only from the row or insert that started the generation.

    Keys that are inserted again after a delete are followed one life at a
    time, for as many lives as they have; all others take one pass.
    """
    updatable = list(fields if updatable is None else updatable)
    work_root(base.sparkSession)
    cols = [key] + ([guard] if guard and guard not in fields else []) + fields
    start_pos = F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("id"))
    changes = changes.cache()
    inserts = changes.where(F.col("_op") == "insert")
    first_insert = _first_after(inserts, key, None)
    stored = base.select(*cols).withColumn("_gen_pos", start_pos)
    new_rows = first_insert.join(base.select(key), key, "left_anti")
    generations = stored.unionByName(_insert_rows(new_rows, key, fields, guard))
    deletes = changes.where(F.col("_op") == "delete").select(key, F.col("_pos").alias("_del_pos"))
    last_insert = inserts.groupBy(key).agg(F.max("_pos").alias("_pos"))
    first_delete = deletes.groupBy(key).agg(F.min("_del_pos").alias("_del_pos"))
    again = last_insert.join(first_delete, key).where(F.col("_pos") > F.col("_del_pos")).select(key).checkpoint()
    once = _apply_one_generation(
        base.select(*cols).join(again, key, "left_anti"), changes.join(again, key, "left_anti"), key, fields, guard, updatable
    )
    if again.isEmpty():
        return once
    generations = generations.join(again, key, "left_semi")
    changes = changes.join(again, key, "left_semi").checkpoint()
    inserts = changes.where(F.col("_op") == "insert")
    done = once
    for step in count():
        live = generations.select(key, "_gen_pos", *([F.col(guard).alias("_row_guard")] if guard else []))
        matched = changes.join(live, key).where(_after(F.col("_pos"), F.col("_gen_pos")))
        if guard:
            matched = matched.where(F.col("_guard").eqNullSafe(F.col("_row_guard")))
        ends = matched.where(F.col("_op") == "delete").groupBy(key).agg(F.min("_pos").alias("_end_pos"))
        updates = (
            matched.where(F.col("_op") == "update")
            .join(ends, key, "left")
            .where(F.col("_end_pos").isNull() | (F.col("_pos") < F.col("_end_pos")))
        )
        last = updates.groupBy(key).agg(
            *[F.max_by(F.struct(F.col(f).alias("v")), F.when(F.col(f"{f}__set"), F.col("_pos"))).alias(f"_{f}") for f in updatable]
        )
        applied = generations.join(last, key, "left").join(ends, key, "left")
        applied = applied.checkpoint()
        survivors = applied.where(F.col("_end_pos").isNull()).select(
            key,
            *([guard] if guard and guard not in fields else []),
            *[
                (F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f)) if f in updatable else F.col(f)).alias(f)
                for f in fields
            ],
        )
        done = done.unionByName(survivors)
        if step % checkpoint_every == checkpoint_every - 1:
            done = done.checkpoint()
        ended = applied.where(F.col("_end_pos").isNotNull()).select(key, "_end_pos")
        if ended.isEmpty():
            break
        reborn = _first_after(inserts.join(ended, key), key, "_end_pos")
        generations = _insert_rows(reborn, key, fields, guard).checkpoint()
        if generations.isEmpty():
            break
    return done


def _apply_one_generation(
    base: DataFrame, changes: DataFrame, key: str, fields: list[str], guard: str | None, updatable: list[str]
) -> DataFrame:
    """The common case, when no row is inserted again after a delete: one shuffle by key.

    Stored rows and changes are unioned and partitioned by key once; a window
    over each key finds where the row's life starts (the stored row, else the
    first insert) and ends (the first matching delete after that), and an
    aggregation on the same partitioning picks the last value of each field.
    """
    gen_cols = [key] + ([guard] if guard and guard not in fields else []) + fields
    none_pos = F.struct(F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("id"))
    stored = base.select(
        *gen_cols,
        none_pos.alias("_pos"),
        F.lit("base").alias("_op"),
        (F.col(guard) if guard else F.lit(None)).alias("_g"),
        *[F.lit(False).alias(f"{f}__set") for f in fields],
    )
    posted = changes.select(
        key,
        *([F.col("_guard").alias(guard)] if guard and guard not in fields else []),
        *[(F.col("_guard") if guard and f == guard else F.col(f)).alias(f) for f in fields],
        "_pos",
        "_op",
        (F.col("_guard") if guard else F.lit(None)).alias("_g"),
        *[F.col(f"{f}__set") for f in fields],
    )
    rows = stored.unionByName(posted)
    whole = Window.partitionBy(key)
    is_base = F.col("_op") == "base"
    has_base = F.max(is_base).over(whole)
    first_insert = F.min(F.when(F.col("_op") == "insert", F.col("_pos"))).over(whole)
    rows = rows.withColumn("_has_base", has_base).withColumn("_first_insert", first_insert)
    is_gen_row = is_base | (~F.col("_has_base") & (F.col("_op") == "insert") & (F.col("_pos") == F.col("_first_insert")))
    rows = rows.withColumn("_is_gen", is_gen_row).withColumn(
        "_gen_guard", F.first(F.when(F.col("_is_gen"), F.col("_g")), ignorenulls=True).over(whole)
    )
    gen_pos = F.when(~F.col("_has_base"), F.col("_first_insert"))
    after_start = gen_pos.isNull() | (F.col("_pos") > gen_pos)
    matches = F.col("_g").eqNullSafe(F.col("_gen_guard")) if guard else F.lit(True)
    live = F.col("_has_base") | F.col("_first_insert").isNotNull()
    rows = rows.withColumn("_applies", (F.col("_op") != "base") & after_start & matches & live)
    rows = rows.withColumn("_end", F.min(F.when(F.col("_applies") & (F.col("_op") == "delete"), F.col("_pos"))).over(whole))
    in_life = F.col("_applies") & (F.col("_op") == "update") & (F.col("_end").isNull() | (F.col("_pos") < F.col("_end")))
    agg = rows.groupBy(key).agg(
        F.max("_end").alias("_end"),
        F.max(F.col("_has_base") | F.col("_first_insert").isNotNull()).alias("_live"),
        F.max_by(F.struct(*[c for c in gen_cols if c != key]), F.when(F.col("_is_gen"), F.lit(1))).alias("_start"),
        *[F.max_by(F.struct(F.col(f).alias("v")), F.when(in_life & F.col(f"{f}__set"), F.col("_pos"))).alias(f"_{f}") for f in updatable],
    )
    kept = agg.where(F.col("_live") & F.col("_end").isNull())
    return kept.select(
        key,
        *([F.col(f"_start.{guard}").alias(guard)] if guard and guard not in fields else []),
        *[
            (F.when(F.col(f"_{f}").isNotNull(), F.col(f"_{f}.v")).otherwise(F.col(f"_start.{f}")) if f in updatable else F.col(f"_start.{f}")).alias(f)
            for f in fields
        ],
    )


def _after(pos: Column, start: Column) -> Column:
    return start.isNull() | start["at"].isNull() | (pos > start)


def _first_after(inserts: DataFrame, key: str, after_col: str | None) -> DataFrame:
    rows = inserts if after_col is None else inserts.where(F.col("_pos") > F.col(after_col))
    payload_cols = [c for c in inserts.columns if c not in (key, "_pos")]
    first = rows.groupBy(key).agg(F.min_by(F.struct(*payload_cols), F.col("_pos")).alias("_first"), F.min("_pos").alias("_pos"))
    return first.select(key, "_pos", *[F.col(f"_first.{c}").alias(c) for c in payload_cols])


def _insert_rows(first: DataFrame, key: str, fields: list[str], guard: str | None) -> DataFrame:
    out = [F.col(key)]
    if guard and guard not in fields:
        out.append(F.col("_guard").alias(guard))
    for f in fields:
        out.append(F.col("_guard").alias(f) if guard and f == guard else F.col(f))
    return first.select(*out, F.col("_pos").alias("_gen_pos"))


def _changes(posts: DataFrame, key: Column, op: Column, values: dict[str, Column], sets: dict[str, Column], guard: Column | None = None) -> DataFrame:
    cols = [key.alias("_k"), F.col("_pos"), op.alias("_op")]
    cols += [v.alias(f) for f, v in values.items()]
    cols += [sets[f].alias(f"{f}__set") for f in values]
    if guard is not None:
        cols.append(guard.alias("_guard"))
    return posts.where(key.isNotNull()).select(*cols)


# ---------------------------------------------------------------- accounts

ACCOUNT_FIELDS = ["name", "email", "phone", "street", "city", "postal_code", "country", "payment_terms", "notes"]


def apply_account_changes(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Customer inserts, updates and deletes applied in order; returns the next accounts table."""
    p = valid_posts(posts, ["account_insert", "account_update", "account_delete"])
    kind = F.col("kind")
    op = F.when(kind == "account_insert", "insert").when(kind == "account_update", "update").otherwise("delete")
    insert_ok = (kind != "account_insert") | (F.coalesce(trim_ws(field("name")), F.lit("")) != "")
    p = p.where(insert_ok)
    values = {f: field(f) for f in ACCOUNT_FIELDS}
    sets = {f: (kind == "account_insert") | has(f) for f in ACCOUNT_FIELDS}
    changes = _changes(p, F.col("target_id"), op, values, sets).withColumnRenamed("_k", "id")
    out = apply_row_changes(accounts, changes, "id", ACCOUNT_FIELDS)
    return out.select("id", *ACCOUNT_FIELDS)


# ---------------------------------------------------------------- jobs

JOB_EDIT_FIELDS = ["description", "status", "base_rate", "estimated_hours"]


def job_update_posts(posts: DataFrame) -> DataFrame:
    """Job edits and deletes with parsed numbers and a reject reason (NULL when accepted)."""
    p = valid_posts(posts, ["job_update", "job_delete"])
    rate, _, rate_bad = parse_number(field("base_rate"))
    est, _, est_bad = parse_number(field("estimated_hours"))
    is_update = F.col("kind") == "job_update"
    reason = (
        F.when(is_update & has("base_rate") & rate_bad, F.lit("invalid base_rate"))
        .when(is_update & has("base_rate") & rate.isNotNull() & to_money(rate).isNull(), F.lit("base_rate out of range"))
        .when(is_update & has("estimated_hours") & est_bad, F.lit("invalid estimated_hours"))
    )
    return p.withColumn("_rate", to_money(rate)).withColumn("_est", est.cast("double")).withColumn("reject_reason", reason)


def apply_job_updates(
    jobs: DataFrame, posts: DataFrame, created: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Job edits (description, status, rate, estimate) and deletions; returns (next jobs, rejected posts).

    ``created`` optionally holds jobs created by accepted new-job forms in the
    same batch (as from :func:`create_jobs`); they are inserted at their post's
    position, so only later edits and deletions reach them.
    """
    p = job_update_posts(posts)
    rejected = p.where(F.col("reject_reason").isNotNull()).select("post_id", "kind", "job_id", "reject_reason")
    ok = p.where(F.col("reject_reason").isNull())
    op = F.when(F.col("kind") == "job_update", "update").otherwise("delete")
    others = [c for c in jobs.columns if c != "id"]
    values = {c: F.lit(None).cast(jobs.schema[c].dataType) for c in others}
    values.update(
        description=field("description"), status=field("status"), base_rate=F.col("_rate"), estimated_hours=F.col("_est")
    )
    sets = {c: (has(c) if c in JOB_EDIT_FIELDS else F.lit(False)) for c in others}
    changes = _changes(ok, F.col("job_id"), op, values, sets).withColumnRenamed("_k", "id")
    if created is not None:
        new = created.select(
            F.col("job_id").alias("id"),
            F.struct(F.col("creation_date").alias("at"), F.col("post_id").alias("id")).alias("_pos"),
            F.lit("insert").alias("_op"),
            *[(F.col(c) if c in created.columns else F.lit(None)).cast(jobs.schema[c].dataType).alias(c) for c in others],
            *[F.lit(True).alias(f"{c}__set") for c in others],
        )
        changes = changes.unionByName(new)
    out = apply_row_changes(jobs, changes, "id", others, updatable=JOB_EDIT_FIELDS)
    return out.select(*jobs.columns), rejected


# ---------------------------------------------------------------- materials


def clean_material_posts(posts: DataFrame) -> DataFrame:
    """Material forms: trimmed name (blank dropped), quantity and price parsed, invalid or blank as 0."""
    p = valid_posts(posts, ["material_add", "material_update"])
    name = trim_ws(field("material"))
    q, _, _ = parse_number(field("quantity"))
    pr, _, _ = parse_number(field("price"))
    zero3 = F.lit(0).cast("decimal(12,3)")
    zero2 = F.lit(0).cast("decimal(12,2)")
    return (
        p.withColumn("material", name)
        .where(F.col("material").isNotNull() & (F.col("material") != ""))
        .withColumn("quantity", F.coalesce(to_quantity(q), zero3))
        .withColumn("price", F.coalesce(to_money(pr), zero2))
    )


MATERIAL_FIELDS = ["job_id", "material", "quantity", "unit", "timestamp", "price"]


def apply_material_changes(materials: DataFrame, posts: DataFrame) -> DataFrame:
    """Material additions, edits and deletions; edits and deletes must name the row's job."""
    cleaned = clean_material_posts(posts).select("post_id", "material", "quantity", "price")
    p = valid_posts(posts, ["material_add", "material_update", "material_delete"]).join(cleaned, "post_id", "left")
    kind = F.col("kind")
    p = p.where((kind == "material_delete") | F.col("material").isNotNull())
    op = F.when(kind == "material_add", "insert").when(kind == "material_update", "update").otherwise("delete")
    values = {
        "job_id": F.col("job_id"),
        "material": F.col("material"),
        "quantity": F.col("quantity"),
        "unit": field("unit"),
        "timestamp": F.col("received_at"),
        "price": F.col("price"),
    }
    is_add = kind == "material_add"
    sets = {
        "job_id": is_add,
        "material": F.lit(True),
        "quantity": F.lit(True),
        "unit": F.lit(True),
        "timestamp": is_add,
        "price": F.lit(True),
    }
    changes = _changes(p, F.col("target_id"), op, values, sets, guard=F.col("job_id")).withColumnRenamed("_k", "id")
    out = apply_row_changes(
        materials, changes, "id", MATERIAL_FIELDS, guard="job_id", updatable=["material", "quantity", "unit", "price"]
    )
    return out.select("id", *MATERIAL_FIELDS)


# ---------------------------------------------------------------- images


def apply_image_changes(images: DataFrame, posts: DataFrame) -> DataFrame:
    """Attachment description and tag edits and deletions, for rows of the named job."""
    p = valid_posts(posts, ["image_update", "image_delete"])
    op = F.when(F.col("kind") == "image_update", "update").otherwise("delete")
    fields = [c for c in images.columns if c not in ("id", "job_id")]
    values = {c: (field(c) if c in ("description", "tags") else F.lit(None)).cast(images.schema[c].dataType) for c in fields}
    sets = {c: has(c) if c in ("description", "tags") else F.lit(False) for c in fields}
    changes = _changes(p, F.col("target_id"), op, values, sets, guard=F.col("job_id")).withColumnRenamed("_k", "id")
    out = apply_row_changes(images, changes, "id", fields, guard="job_id", updatable=["description", "tags"])
    return out.select(*images.columns)


# ---------------------------------------------------------------- notes


def apply_notes(notes: DataFrame, posts: DataFrame) -> DataFrame:
    """Note appends and replacements: a replace discards the job's earlier notes, stored or posted.

    A post without an id or a job for the note does nothing.
    """
    p = (
        valid_posts(posts, ["note_append", "note_replace"])
        .withColumn("note", trim_ws(field("note")))
        .where(F.col("note").isNotNull() & (F.col("note") != "") & F.col("target_id").isNotNull() & F.col("job_id").isNotNull())
    )
    last_replace = p.where(F.col("kind") == "note_replace").groupBy("job_id").agg(F.max("_pos").alias("_replace_pos"))
    kept_posted = (
        p.join(last_replace, "job_id", "left")
        .where(F.col("_replace_pos").isNull() | (F.col("_pos") >= F.col("_replace_pos")))
        .select(F.col("target_id").alias("id"), "job_id", "note", F.col("received_at").alias("timestamp"))
    )
    kept_stored = notes.join(last_replace, "job_id", "left_anti").select("id", "job_id", "note", "timestamp")
    return kept_stored.unionByName(kept_posted)


# ---------------------------------------------------------------- entries


def time_corrections(parsed: DataFrame, posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Time edits that apply to an entry of ``parsed``, with the UTC times ``_start`` and ``_end`` that they set.

    Times are typed in the editor's local wall time. Each row keeps the
    entry's own times as ``start_utc`` and ``end_utc``.
    """
    p = valid_posts(posts, ["entry_edit"])
    offsets = profiles.select("worker_id", F.coalesce(F.col("preferences.time_offset_minutes"), F.lit(0)).alias("_offset"))
    p = p.join(offsets, "worker_id", "left").withColumn("_offset", F.coalesce(F.col("_offset"), F.lit(0)))
    end_txt = field("end_time")
    end_blank = T.is_blank(end_txt)
    offset_us = F.col("_offset").cast("long") * T.MICROS_PER_MINUTE
    p = (
        p.withColumn("_start", to_utc(local_wall_time(field("start_time")), offset_us))
        .withColumn("_end", F.when(end_blank, F.lit(None).cast("timestamp")).otherwise(to_utc(local_wall_time(end_txt), offset_us)))
        .where(F.col("_start").isNotNull() & (end_blank | F.col("_end").isNotNull()))
    )
    rows = parsed.select(F.col("id").alias("target_id"), F.col("job_id").alias("_row_job"), "start_utc", "end_utc")
    return p.join(rows, "target_id").where(F.col("job_id") == F.col("_row_job"))


def correction_audit_trail(entries: DataFrame, posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """What each manual time correction changed, by whom and when, numbered per entry.

    ``change_seconds`` is NULL when the entry had or gets an open or invalid time.
    """
    edits = time_corrections(T.with_entry_times(entries), posts, profiles)
    in_order = Window.partitionBy("target_id").orderBy("_pos")
    before = F.lag(F.struct(F.col("_start").alias("start"), F.col("_end").alias("end"))).over(in_order)
    stored = F.struct(F.col("start_utc").alias("start"), F.col("end_utc").alias("end"))
    trail = edits.select(
        "post_id", F.col("target_id").alias("entry_id"), F.col("worker_id").alias("edited_by"), F.col("received_at").alias("edited_at"),
        F.row_number().over(in_order).cast("long").alias("edit_no"), F.coalesce(before, stored).alias("old"), "_start", "_end",
    )
    length = lambda start, end: F.unix_micros(end) - F.unix_micros(start)
    change = length(F.col("_start"), F.col("_end")) - length(F.col("old.start"), F.col("old.end"))
    return trail.select(
        "post_id", "entry_id", "edited_by", "edited_at", "edit_no",
        F.col("old.start").alias("old_start_utc"), F.col("old.end").alias("old_end_utc"),
        F.col("_start").alias("new_start_utc"), F.col("_end").alias("new_end_utc"), (change / 1e6).alias("change_seconds"),
    )


def correct_time_entries(entries: DataFrame, posts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Manual corrections in the editor's local wall time, converted to UTC; the last applying edit wins."""
    parsed = T.with_entry_times(entries).select("id", "job_id", "start_utc", "end_utc")
    edits = time_corrections(parsed, posts, profiles).groupBy("target_id").agg(
        F.max_by(F.struct("_start", "_end"), F.col("_pos")).alias("_e")
    )
    out = parsed.join(edits, parsed["id"] == edits["target_id"], "left")
    edited = F.col("_e").isNotNull()
    return out.select(
        "id",
        F.when(edited, F.col("_e._start")).otherwise(F.col("start_utc")).alias("start_utc"),
        F.when(edited, F.col("_e._end")).otherwise(F.col("end_utc")).alias("end_utc"),
        edited.alias("edited"),
    )


def entries_with_corrections(entries: DataFrame, corrected: DataFrame) -> DataFrame:
    """Next version of the time entry table: every stored column plus corrected UTC times.

    Edited entries get their new times also as ISO text (``...Z``), so that
    text and typed columns agree; unedited entries keep their text as stored.
    """
    j = entries.join(corrected, "id", "inner")
    return j.withColumns(
        {
            "start_time": F.when(F.col("edited"), T.iso_text(F.col("start_utc"))).otherwise(F.col("start_time")),
            "end_time": F.when(F.col("edited"), T.iso_text(F.col("end_utc"))).otherwise(F.col("end_time")),
        }
    )


def local_wall_time(text: Column) -> Column:
    """``yyyy-MM-dd[T ]HH:mm[:ss]`` wall-clock text as epoch microseconds read as UTC; NULL if invalid."""
    canonical = F.concat(
        F.regexp_extract(text, LOCAL_TIME_PATTERN, 1),
        F.lit("T"),
        F.regexp_extract(text, LOCAL_TIME_PATTERN, 2),
        F.when(F.regexp_extract(text, LOCAL_TIME_PATTERN, 3) == "", F.lit(":00")).otherwise(
            F.regexp_extract(text, LOCAL_TIME_PATTERN, 3)
        ),
        F.lit("Z"),
    )
    return F.when(text.rlike(LOCAL_TIME_PATTERN), F.unix_micros(canonical.try_cast("timestamp")))


def to_utc(local_us: Column, offset_us: Column) -> Column:
    """Local wall time minus the worker's offset, truncated to whole seconds."""
    us = local_us - offset_us
    whole = us - F.pmod(us, F.lit(T.MICROS_PER_SECOND))
    return F.timestamp_micros(whole)


# ---------------------------------------------------------------- profiles

PROFILE_STRUCTS = {
    "address": ["street", "city", "postal_code", "country"],
    "contact": ["email", "phone"],
    "tax_info": ["is_small_business", "vat_id"],
    "banking": ["account_holder", "iban", "bic"],
    "preferences": ["time_offset_minutes"],
}


def merge_profiles(profiles: DataFrame, posts: DataFrame) -> DataFrame:
    """Profile patches merged one level deep per worker; untouched settings stay, last patch stamps the time."""
    p = valid_posts(posts, ["profile_patch"])
    flat: dict[str, tuple[Column, Column, str]] = {"business_name": (field("business_name"), has("business_name"), "string")}
    types = dict(tax_info={"is_small_business": "boolean"}, preferences={"time_offset_minutes": "int"})
    for struct, names in PROFILE_STRUCTS.items():
        obj = F.from_json(field(struct), "map<string,string>")
        for n in names:
            dtype = types.get(struct, {}).get(n, "string")
            value = F.try_element_at(obj, F.lit(n))
            value = value.try_cast(dtype) if dtype != "string" else value
            flat[f"{struct}__{n}"] = (value, F.coalesce(F.map_contains_key(obj, n), F.lit(False)), dtype)
    patches = p.select(
        "worker_id",
        "_pos",
        "received_at",
        *[v.alias(k) for k, (v, _, _) in flat.items()],
        *[s.alias(f"{k}__set") for k, (_, s, _) in flat.items()],
    )
    last = patches.groupBy("worker_id").agg(
        F.max("received_at").alias("_patched_at"),
        *[F.max_by(F.struct(F.col(k).alias("v")), F.when(F.col(f"{k}__set"), F.col("_pos"))).alias(f"_{k}") for k in flat],
    )
    base = profiles.select(
        "worker_id",
        "business_name",
        *[F.col(f"{s}.{n}").alias(f"{s}__{n}") for s, names in PROFILE_STRUCTS.items() for n in names],
        *[F.col(s).isNotNull().alias(f"{s}__stored") for s in PROFILE_STRUCTS],
        "last_modified",
    )
    j = base.join(last, "worker_id", "full")
    merged = {k: F.when(F.col(f"_{k}").isNotNull(), F.col(f"_{k}.v")).otherwise(F.col(k)) for k in flat}
    structs = []
    for s_name, names in PROFILE_STRUCTS.items():
        touched = F.coalesce(F.col(f"{s_name}__stored"), F.lit(False))
        for n in names:
            touched = touched | F.col(f"_{s_name}__{n}").isNotNull()
        value = F.struct(*[merged[f"{s_name}__{n}"].alias(n) for n in names])
        structs.append(F.when(touched, value).alias(s_name))
    return j.select(
        "worker_id",
        merged["business_name"].alias("business_name"),
        *structs,
        F.coalesce(F.col("_patched_at"), F.col("last_modified")).alias("last_modified"),
    )


# ---------------------------------------------------------------- activity


def refresh_job_activity(jobs: DataFrame, commands: DataFrame, posts: DataFrame) -> DataFrame:
    """Status and last activity from timer starts and notes: a start makes a job Active."""
    starts = commands.where(F.col("action").isin("start", "resume")).select(
        "job_id", F.col("ts").alias("at"), F.lit(True).alias("is_start")
    )
    noted = (
        valid_posts(posts, ["note_append", "note_replace"])
        .where(F.coalesce(trim_ws(field("note")), F.lit("")) != "")
        .select("job_id", F.col("received_at").alias("at"), F.lit(False).alias("is_start"))
    )
    events = starts.unionByName(noted).groupBy("job_id").agg(F.max("at").alias("_last"), F.max("is_start").alias("_started"))
    j = jobs.join(events, jobs["id"] == events["job_id"], "left")
    return j.select(
        "id",
        F.when(F.col("_started"), F.lit("Active")).otherwise(F.col("status")).alias("status"),
        F.coalesce(F.col("_last"), F.col("last_active")).alias("last_active"),
    )


def jobs_with_activity(jobs: DataFrame, activity: DataFrame) -> DataFrame:
    """Next version of jobs with refreshed status and last activity."""
    a = activity.select("id", F.col("status").alias("_status"), F.col("last_active").alias("_last"))
    return (
        jobs.join(a, "id", "left")
        .withColumn("status", F.coalesce(F.col("_status"), F.col("status")))
        .withColumn("last_active", F.col("_last"))
        .select(*jobs.columns)
    )


# ---------------------------------------------------------------- clock


def clock_offsets(posts: DataFrame) -> DataFrame:
    """Per worker, the offset in whole minutes (toward zero) of the latest valid clock reading."""
    p = valid_posts(posts, ["clock_reading"])
    user = T.parse_iso_instant(field("user_time"))
    system = T.parse_iso_instant(field("system_time"))
    readings = p.withColumn("_u", user).withColumn("_s", system).where(F.col("_u").isNotNull() & F.col("_s").isNotNull())
    latest = readings.groupBy("worker_id").agg(
        F.max_by(F.struct("post_id", "_u", "_s"), F.col("_pos")).alias("_r")
    )
    diff = F.unix_micros(F.col("_r._u")) - F.unix_micros(F.col("_r._s"))
    minutes = F.when(diff >= 0, F.floor(diff / F.lit(T.MICROS_PER_MINUTE))).otherwise(F.ceil(diff / F.lit(T.MICROS_PER_MINUTE)))
    return latest.select("worker_id", minutes.cast("int").alias("offset_minutes"), F.col("_r.post_id").alias("reading_post_id"))


# ---------------------------------------------------------------- new jobs

INTEGER_PATTERN = r"^[+-]?\d+$"


def _text_list(name: str) -> Column:
    return F.coalesce(F.from_json(field(name), "array<string>"), F.array().cast("array<string>"))


def job_create_posts(posts: DataFrame) -> DataFrame:
    """New-job forms, parsed: typed numbers, paired material lists, and a reject reason (NULL if accepted).

    Lists are paired by position up to the shortest list; pairs with a blank
    name are dropped; a blank quantity means 1, a blank price 0. Any invalid
    number in the kept fields rejects the whole form.
    """
    p = valid_posts(posts, ["job_create"])
    cust_txt = trim_ws(field("customer_id"))
    rate, _, rate_bad = parse_number(field("base_rate"))
    est, _, est_bad = parse_number(field("estimated_hours"))
    names, qtys, prices = _text_list("material_name"), _text_list("material_quantity"), _text_list("material_price")
    n = F.least(F.size(names), F.size(qtys), F.size(prices))
    pairs = F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.struct(
                i.alias("position"),
                F.element_at(names, i).alias("name"),
                F.element_at(qtys, i).alias("q"),
                F.element_at(prices, i).alias("p"),
            ),
        ),
    ).otherwise(F.array().cast("array<struct<position:int,name:string,q:string,p:string>>"))
    kept = F.filter(pairs, lambda x: F.coalesce(trim_ws(x["name"]), F.lit("")) != "")

    def bad_pair(x: Column) -> Column:
        _, _, q_bad = parse_number(x["q"])
        _, _, p_bad = parse_number(x["p"])
        return q_bad | p_bad

    reason = (
        F.when(~cust_txt.rlike(INTEGER_PATTERN) | cust_txt.try_cast("long").isNull(), F.lit("invalid customer_id"))
        .when(rate_bad | (rate.isNotNull() & to_money(rate).isNull()), F.lit("invalid base_rate"))
        .when(est_bad, F.lit("invalid estimated_hours"))
        .when(F.exists(kept, bad_pair), F.lit("invalid material number"))
    )
    return p.select(
        "post_id",
        F.col("target_id").alias("job_id"),
        cust_txt.try_cast("long").alias("customer_id"),
        field("description").alias("description"),
        field("status").alias("status"),
        to_money(rate).alias("base_rate"),
        est.cast("double").alias("estimated_hours"),
        F.col("received_at").alias("creation_date"),
        F.lit(False).alias("is_template"),
        kept.alias("_materials"),
        reason.alias("reject_reason"),
    )


def create_jobs(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Jobs created from accepted new-job forms, and the rejected forms with a reason."""
    parsed = job_create_posts(posts)
    accepted = parsed.where(F.col("reject_reason").isNull())
    jobs = accepted.select(
        "job_id", "customer_id", "description", "status", "base_rate", "estimated_hours", "creation_date", "is_template",
        "post_id",
    )
    rejected = parsed.where(F.col("reject_reason").isNotNull()).select("post_id", "job_id", "reject_reason")
    return jobs, rejected


def create_job_materials(posts: DataFrame) -> DataFrame:
    """Material rows created with accepted new-job forms, one per kept (name, quantity, price) pair."""
    accepted = job_create_posts(posts).where(F.col("reject_reason").isNull())
    pairs = accepted.select("post_id", "job_id", F.col("creation_date").alias("timestamp"), F.explode("_materials").alias("m"))
    q, q_blank, _ = parse_number(F.col("m.q"))
    pr, p_blank, _ = parse_number(F.col("m.p"))
    return pairs.select(
        "post_id",
        "job_id",
        F.col("m.position").cast("int").alias("position"),
        trim_ws(F.col("m.name")).alias("material"),
        F.when(q_blank, F.lit(1).cast("decimal(12,3)")).otherwise(to_quantity(q)).alias("quantity"),
        F.when(p_blank, F.lit(0).cast("decimal(12,2)")).otherwise(to_money(pr)).alias("price"),
        "timestamp",
    )


def instantiate_templates(jobs: DataFrame, materials: DataFrame, posts: DataFrame) -> DataFrame:
    """One new job per template-use form and distinct customer, copying the template's fields and materials."""
    p = valid_posts(posts, ["template_use"])
    ids = F.coalesce(F.from_json(field("customer_ids"), "array<long>"), F.array().cast("array<long>"))
    uses = p.select("post_id", "received_at", F.col("job_id").alias("template_job_id"), F.explode(F.array_distinct(ids)).alias("customer_id"))
    uses = uses.where(F.col("customer_id").isNotNull())
    templates = jobs.where(F.col("is_template")).select(
        F.col("id").alias("template_job_id"), "description", "base_rate", "estimated_hours"
    )
    counts = materials.groupBy(F.col("job_id").alias("template_job_id")).agg(F.count(F.lit(1)).alias("material_count"))
    return (
        uses.join(templates, "template_job_id", "inner")
        .join(counts, "template_job_id", "left")
        .withColumn("material_count", F.coalesce(F.col("material_count"), F.lit(0)).cast("long"))
    )


def copied_materials(new_jobs: DataFrame, materials: DataFrame) -> DataFrame:
    """The materials of the new jobs, copied from their templates, with fresh ids.

    ``new_jobs`` has ``id``, ``template_job_id`` and ``creation_date``.
    """
    copies = new_jobs.select(F.col("id").alias("new_job_id"), F.col("template_job_id").alias("job_id"), F.col("creation_date")).join(
        materials, "job_id", "inner"
    )
    copies = copies.select(
        F.col("new_job_id").alias("job_id"), F.col("id").alias("source_id"), "material", "quantity", "unit",
        F.col("creation_date").alias("timestamp"), "price",
    )
    return with_fresh_ids(copies, materials, ["job_id", "source_id"]).select(*materials.columns)


#: Ids from here on are given by the library. Forms name the rows they create by lower ids.
OWN_IDS = 1 << 52


def with_fresh_ids(rows: DataFrame, existing: DataFrame, order: list[str]) -> DataFrame:
    """Add an ``id`` to new rows, numbered in ``order`` (its first column buckets the work).

    The ids are above all ids in use and above those that later forms can name.
    """
    numbered = number_in_order(
        rows.drop("id"),
        [F.col(c).asc() for c in order],
        [("_bucket", F.floor(F.col(order[0]) / 1000), F.col("_bucket").asc())],
        name="_n",
    )
    top = max(existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0], OWN_IDS)
    return numbered.withColumn("id", F.lit(top) + F.col("_n")).drop("_n")
