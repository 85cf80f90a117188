"""Form-post jobs: write the next version of each table from a batch of form submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.operators import changes as C
from jobledger.operators import replay as R
from jobledger.operators import timers as TM
from jobledger.session import new_run_dir, stored
from jobledger.sources.tables import read_tables


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back: the written table, not a recomputation."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def apply_account_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next accounts table after customer inserts, updates and deletes."""
    accounts, posts = read_tables(spark, data_dir, "accounts", "form_posts")
    target = out_dir or new_run_dir(spark, "apply_account_changes")
    return _write_and_read(spark, C.apply_account_changes(accounts, posts), f"{target}/accounts")


def apply_job_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next jobs table after edits and deletions, and the log of rejected posts."""
    jobs, posts = read_tables(spark, data_dir, "jobs", "form_posts")
    target = out_dir or new_run_dir(spark, "apply_job_updates")
    updated, rejected = C.apply_job_updates(jobs, posts)
    rejected.write.parquet(f"{target}/rejected_posts")
    out = _write_and_read(spark, updated, f"{target}/jobs")
    return out.select("id", "customer_id", "description", "status", "base_rate", "estimated_hours")


def clean_material_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = read_tables(spark, data_dir, "form_posts")
    return C.clean_material_posts(posts).select("post_id", "material", "quantity", "price")


def apply_material_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    materials, posts = read_tables(spark, data_dir, "job_materials", "form_posts")
    target = out_dir or new_run_dir(spark, "apply_material_changes")
    return _write_and_read(spark, C.apply_material_changes(materials, posts), f"{target}/job_materials")


def apply_image_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    images, posts = read_tables(spark, data_dir, "job_images", "form_posts")
    target = out_dir or new_run_dir(spark, "apply_image_changes")
    changed = _write_and_read(spark, C.apply_image_changes(images, posts), f"{target}/job_images")
    return changed.select("id", "job_id", "filename", "description", "tags")


def create_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append jobs from new-job forms to a new jobs version; log rejected forms."""
    jobs, posts = read_tables(spark, data_dir, "jobs", "form_posts")
    target = out_dir or new_run_dir(spark, "create_jobs")
    created, rejected = C.create_jobs(posts)
    rejected.write.parquet(f"{target}/rejected_posts")
    created = _write_and_read(spark, created, f"{target}/created_jobs")
    appended = created.select(F.col("job_id").alias("id"), *[c for c in created.columns if c not in ("job_id", "post_id")])
    jobs.unionByName(appended, allowMissingColumns=True).write.parquet(f"{target}/jobs")
    return created.drop("post_id")


def create_job_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = read_tables(spark, data_dir, "form_posts")
    return C.create_job_materials(posts).drop("post_id")


def instantiate_templates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy templates to new jobs for the named customers; append the jobs and their materials."""
    jobs, materials, posts = read_tables(spark, data_dir, "jobs", "job_materials", "form_posts")
    target = out_dir or new_run_dir(spark, "instantiate_templates")
    uses = _write_and_read(spark, C.instantiate_templates(jobs, materials, posts), f"{target}/template_uses")
    new_jobs = C.with_fresh_ids(uses, jobs, ["post_id", "customer_id"]).withColumns(
        {"status": F.lit("Active"), "is_template": F.lit(False), "creation_date": F.col("received_at")}
    )
    columns = [c for c in jobs.columns if c in new_jobs.columns]
    jobs.unionByName(new_jobs.select(*columns), allowMissingColumns=True).write.parquet(f"{target}/jobs")
    materials.unionByName(C.copied_materials(new_jobs, materials)).write.parquet(f"{target}/job_materials")
    return uses.select("post_id", "customer_id", "template_job_id", "description", "base_rate", "estimated_hours", "material_count")


def correct_time_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    entries, posts, profiles = read_tables(spark, data_dir, "time_entries", "form_posts", "profiles")
    target = out_dir or new_run_dir(spark, "correct_time_entries")
    corrected = _write_and_read(spark, C.correct_time_entries(entries, posts, profiles), f"{target}/corrections")
    C.entries_with_corrections(entries, corrected).write.parquet(f"{target}/time_entries")
    return corrected


def correction_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per manual time correction, with the times before and after it."""
    return C.correction_audit_trail(*read_tables(spark, data_dir, "time_entries", "form_posts", "profiles"))


def apply_notes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    notes, posts = read_tables(spark, data_dir, "job_notes", "form_posts")
    target = out_dir or new_run_dir(spark, "apply_notes")
    return _write_and_read(spark, C.apply_notes(notes, posts), f"{target}/job_notes")


def merge_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    profiles, posts = read_tables(spark, data_dir, "profiles", "form_posts")
    target = out_dir or new_run_dir(spark, "merge_profiles")
    merged = _write_and_read(spark, C.merge_profiles(profiles, posts), f"{target}/profiles")
    return merged.select(
        "worker_id",
        "business_name",
        F.col("address.city").alias("city"),
        F.col("address.postal_code").alias("postal_code"),
        F.col("banking.iban").alias("iban"),
        F.col("preferences.time_offset_minutes").alias("time_offset_minutes"),
        "last_modified",
    )


def refresh_job_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    jobs, commands, posts = read_tables(spark, data_dir, "jobs", "timer_commands", "form_posts")
    target = out_dir or new_run_dir(spark, "refresh_job_activity")
    activity = _write_and_read(spark, C.refresh_job_activity(jobs, commands, posts), f"{target}/activity")
    C.jobs_with_activity(jobs, activity).write.parquet(f"{target}/jobs")
    return activity


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    (posts,) = read_tables(spark, data_dir, "form_posts")
    return C.clock_offsets(posts)


def apply_timer_starts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply posted timer starts to the stored entries and write their next version."""
    entries, posts = read_tables(spark, data_dir, "time_entries", "form_posts")
    target = out_dir or new_run_dir(spark, "apply_timer_starts")
    applied = _write_and_read(spark, TM.apply_timer_starts(entries, C.valid_posts(posts, ["timer_start"])), f"{target}/timers")
    TM.entries_with_timer_starts(entries, applied).write.parquet(f"{target}/time_entries")
    return applied


def replay_job_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the next jobs table after every post that touches jobs, applied one after another."""
    jobs, posts = read_tables(spark, data_dir, "jobs", "form_posts")
    target = out_dir or new_run_dir(spark, "replay_job_posts")
    replayed = _write_and_read(spark, R.replay_job_posts(jobs, R.job_events(jobs, posts)), f"{target}/replayed_jobs")
    R.next_jobs(jobs, replayed).select(*jobs.columns).write.parquet(f"{target}/jobs")
    return replayed.drop("created_at", "template_job_id")


def job_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version that each job's description, status, rate and estimate went through."""
    jobs, posts = read_tables(spark, data_dir, "jobs", "form_posts")
    target = out_dir or new_run_dir(spark, "job_history")
    return _write_and_read(spark, R.job_history(R.job_events(jobs, posts)), f"{target}/job_history")


def rejected_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log of all posts that can't be applied, with their payload, so that they can be entered again."""
    jobs, all_posts = read_tables(spark, data_dir, "jobs", "form_posts")
    target = out_dir or new_run_dir(spark, "rejected_posts")
    posts = stored(C.valid_posts(all_posts, C.ALL_KINDS), "form-posts")
    log = _write_and_read(spark, R.rejected_posts(all_posts, posts, R.job_events(jobs, posts)), f"{target}/rejected_posts")
    return log.drop("payload")


def apply_form_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every form post in order and write the next version of each table.

    Everything that touches jobs is replayed post by post: edits, new jobs,
    templates, timer starts, notes and invoice numbers. Time corrections come
    before timer starts. Returns one row per written table with its rows before
    and after, and for ``jobs`` the number of all rejected posts;
    ``rejected_posts`` lists them with reason and payload.
    """
    names = ["accounts", "jobs", "time_entries", "job_materials", "job_notes", "job_images", "profiles", "form_posts"]
    t = dict(zip(names, read_tables(spark, data_dir, *names)))
    # Parse and de-duplicate the posts once; every change operator reuses them.
    posts = stored(C.valid_posts(t["form_posts"], C.ALL_KINDS), "form-posts")
    target = out_dir or new_run_dir(spark, "apply_form_posts")
    events = R.job_events(t["jobs"], posts)
    jobs_next = stored(R.next_jobs(t["jobs"], R.replay_job_posts(t["jobs"], events)), "form-jobs")
    created = events.where("op = 'create'").select("post_id")
    posted = C.create_job_materials(posts).join(created, "post_id", "left_semi").withColumn("unit", F.lit(None).cast("string"))
    posted = C.with_fresh_ids(posted, t["job_materials"], ["job_id", "position"])
    materials = stored(t["job_materials"].unionByName(posted.select(*t["job_materials"].columns)), "form-materials")
    template_materials = C.copied_materials(jobs_next.where("origin = 'template'"), materials)
    rejected = R.rejected_posts(t["form_posts"], posts, events)
    starts = posts.where("kind = 'timer_start'")
    corrected = C.entries_with_corrections(t["time_entries"], C.correct_time_entries(t["time_entries"], posts, t["profiles"]))
    corrected = stored(corrected.select(*t["time_entries"].columns), "form-entries")
    written = {
        "accounts": C.apply_account_changes(t["accounts"], posts),
        "jobs": jobs_next.select(*t["jobs"].columns),
        "time_entries": TM.entries_with_timer_starts(corrected, TM.apply_timer_starts(corrected, starts)),
        "job_materials": C.apply_material_changes(materials.unionByName(template_materials), posts),
        "job_notes": C.apply_notes(t["job_notes"], posts),
        "job_images": C.apply_image_changes(t["job_images"], posts),
        "profiles": C.merge_profiles(t["profiles"], posts),
    }
    for name, df in written.items():
        df.write.parquet(f"{target}/{name}")
    rejected.write.parquet(f"{target}/rejected_posts")
    # All row counts in one job: one small aggregate per table, unioned.
    counts = None
    for name in written:
        part = (
            t[name].select(F.lit(name).alias("table"), F.lit("before").alias("side"))
            .unionByName(spark.read.parquet(f"{target}/{name}").select(F.lit(name).alias("table"), F.lit("after").alias("side")))
        )
        counts = part if counts is None else counts.unionByName(part)
    tally = counts.groupBy("table").agg(
        F.count_if(F.col("side") == "before").alias("rows_before"), F.count_if(F.col("side") == "after").alias("rows_after")
    )
    rejected_jobs = spark.read.parquet(f"{target}/rejected_posts").select(
        F.lit("jobs").alias("table"), F.count(F.lit(1)).alias("rejected_posts")
    )
    return (
        tally.join(rejected_jobs, "table", "left")
        .select("table", "rows_before", "rows_after", F.coalesce(F.col("rejected_posts"), F.lit(0)).alias("rejected_posts"))
    )



CLEAN_MATERIAL_POSTS_SQL = """
WITH p AS (SELECT DISTINCT post_id, payload FROM form_posts
           WHERE kind IN ('material_add', 'material_update') AND json_valid(payload)
             AND json_type(payload) = 'OBJECT'),
f AS (SELECT post_id, regexp_replace(payload ->> 'material', '^\\s+|\\s+$', '', 'g') AS material,
             regexp_replace(payload ->> 'quantity', '^\\s+|\\s+$', '', 'g') AS q,
             regexp_replace(payload ->> 'price', '^\\s+|\\s+$', '', 'g') AS p FROM p),
g AS (SELECT *, CASE WHEN regexp_matches(q, '^[+-]?\\d*,\\d*$') THEN replace(q, ',', '.') ELSE q END AS qd,
                CASE WHEN regexp_matches(p, '^[+-]?\\d*,\\d*$') THEN replace(p, ',', '.') ELSE p END AS pd FROM f)
SELECT post_id, material,
  coalesce(CASE WHEN regexp_matches(qd, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') THEN try_cast(round(CAST(qd AS DECIMAL(38,10)), 3) AS DECIMAL(12,3)) END, 0) AS quantity,
  coalesce(CASE WHEN regexp_matches(pd, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') THEN try_cast(round(CAST(pd AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END, 0) AS price
FROM g WHERE material IS NOT NULL AND material <> ''
"""

APPLY_NOTES_SQL = """
WITH p AS (SELECT DISTINCT post_id, received_at, kind, job_id, target_id, payload FROM form_posts
           WHERE kind IN ('note_append', 'note_replace') AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
n AS (SELECT *, regexp_replace(payload ->> 'note', '^\\s+|\\s+$', '', 'g') AS note FROM p),
k AS (SELECT * FROM n WHERE note IS NOT NULL AND note <> '' AND target_id IS NOT NULL AND job_id IS NOT NULL),
r AS (SELECT job_id, max((received_at, post_id)) AS rp FROM k WHERE kind = 'note_replace' GROUP BY job_id)
SELECT id, job_id, note, timestamp FROM job_notes WHERE job_id NOT IN (SELECT job_id FROM r WHERE job_id IS NOT NULL)
UNION ALL
SELECT k.target_id, k.job_id, k.note, k.received_at FROM k LEFT JOIN r ON r.job_id = k.job_id
WHERE r.rp IS NULL OR (k.received_at, k.post_id) >= r.rp
"""

CLOCK_OFFSETS_SQL = """
WITH p AS (SELECT DISTINCT post_id, received_at, worker_id, payload FROM form_posts
           WHERE kind = 'clock_reading' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
t AS (SELECT *, payload ->> 'user_time' AS ut, payload ->> 'system_time' AS st FROM p),
v AS (SELECT *, CASE WHEN regexp_matches(ut, '{P}') THEN try_cast(regexp_extract(ut, '{P}', 1) || 'T' ||
          coalesce(nullif(regexp_extract(ut, '{P}', 2), ''), '00:00') || coalesce(nullif(regexp_extract(ut, '{P}', 3), ''), ':00') ||
          coalesce(nullif(regexp_extract(ut, '{P}', 4), ''), '+00:00') AS TIMESTAMPTZ) END AS u,
        CASE WHEN regexp_matches(st, '{P}') THEN try_cast(regexp_extract(st, '{P}', 1) || 'T' ||
          coalesce(nullif(regexp_extract(st, '{P}', 2), ''), '00:00') || coalesce(nullif(regexp_extract(st, '{P}', 3), ''), ':00') ||
          coalesce(nullif(regexp_extract(st, '{P}', 4), ''), '+00:00') AS TIMESTAMPTZ) END AS s FROM t),
w AS (SELECT worker_id, arg_max(post_id, (received_at, post_id)) AS pid,
             arg_max(epoch_us(u) - epoch_us(s), (received_at, post_id)) AS d
      FROM v WHERE u IS NOT NULL AND s IS NOT NULL GROUP BY worker_id)
SELECT worker_id, CAST(trunc(d / 60000000) AS INTEGER) AS offset_minutes, pid AS reading_post_id FROM w
""".replace("{P}", __import__("jobledger.functions.times", fromlist=["x"]).ISO_INSTANT_PATTERN)

REFRESH_JOB_ACTIVITY_SQL = """
WITH ev AS (
  SELECT job_id, ts AS ev_at, true AS is_start FROM timer_commands WHERE action IN ('start', 'resume')
  UNION ALL
  SELECT job_id, received_at, false FROM form_posts
  WHERE kind IN ('note_append', 'note_replace') AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND coalesce(regexp_replace(payload ->> 'note', '^\\s+|\\s+$', '', 'g'), '') <> ''
),
a AS (SELECT job_id, max(ev_at) AS last, bool_or(is_start) AS started FROM ev GROUP BY job_id)
SELECT j.id, CASE WHEN a.started THEN 'Active' ELSE j.status END AS status, coalesce(a.last, j.last_active) AS last_active
FROM jobs j LEFT JOIN a ON a.job_id = j.id
"""
