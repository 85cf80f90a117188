"""Uploaded files, share archives, typed loading, snapshots and SQL registration."""

from __future__ import annotations

import datetime as dt
import glob
import os
import zipfile

from pyspark.sql import functions as F

from jobledger.operators import attachments as A
from jobledger.operators import shares as S
from jobledger.plans import attachments as PA
from jobledger.plans import shares as PH
from jobledger.plans import sources as PS
from jobledger.session import local_path
from jobledger.sources.files import read_upload_folder
from jobledger.sources.tables import load_table
from jobledger.sources.typed import compared_rows
from tests.oracle import spark_rows

FILE_COLS = "path string, modification_time timestamp, length long, content binary"
MTIME = dt.datetime(2025, 3, 8, 18, 23, 54, 431870)


def files(spark, names):
    return spark.createDataFrame([(p, MTIME, len(p), p.encode()) for p in names], FILE_COLS)


def test_scan_rules(spark):
    df = files(spark, ["file:/up/job_12/a.JPG", "file:/up/job_12/a.pdf.exe", "file:/up/job_12/noext", "file:/up/misc/b.png"])
    got = {r.path.rsplit("/", 1)[1]: (r.job_id, r.extension, r.accepted) for r in A.scan_attachments(df).collect()}
    assert got["a.JPG"] == (12, "jpg", True)
    assert got["a.pdf.exe"] == (12, "exe", False)
    assert got["noext"] == (12, "", False)
    assert got["b.png"] == (None, "png", False)


def test_catalog_names(spark):
    df = files(spark, ["file:/up/job_7/scan.PDF", "file:/up/job_7/photo.jpeg", "file:/up/job_8/x.png"])
    jobs = spark.createDataFrame([(7, "2025-0042"), (8, None)], "id long, invoice_number string")
    got = {r.path.rsplit("/", 1)[1]: (r.kind, r.mime_type, r.catalog_name) for r in A.catalog_attachments(df, jobs).collect()}
    assert got["scan.PDF"] == ("pdf", "application/pdf", "doc_2503081823544318.pdf")
    assert got["photo.jpeg"] == ("image", "image/jpeg", "0042-2503081823544318.jpeg")
    assert got["x.png"] == ("image", "image/png", "job8-2503081823544318.png")


def test_ingest_is_idempotent(spark, sf_tiny, scratch):
    store = os.path.join(scratch, "store")
    first = PA.ingest_attachments(spark, sf_tiny, out_dir=os.path.join(scratch, "run1"), store_dir=store)
    first_rows = sorted(first.collect())
    names = {(r.job_id, r.catalog_name) for r in first_rows if r.accepted}
    stored = sorted(glob.glob(os.path.join(local_path(store), "job_*", "*")))
    second = PA.ingest_attachments(spark, sf_tiny, out_dir=os.path.join(scratch, "run2"), store_dir=store)
    again = sorted(glob.glob(os.path.join(local_path(store), "job_*", "*")))
    assert first_rows == sorted(second.collect())
    assert stored == again
    assert len(stored) == len(names)
    written = spark.read.parquet(os.path.join(scratch, "run2", "stored"))
    assert written.where("written").count() == 0


def test_upload_folder_reader(spark, scratch):
    folder = os.path.join(local_path(scratch), "uploads", "job_3")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.png"), "wb") as f:
        f.write(b"\x89PNG made-up bytes")
    df = read_upload_folder(spark, os.path.join(local_path(scratch), "uploads"))
    row = A.scan_attachments(df).first()
    assert (row.job_id, row.accepted, row.length) == (3, True, 18)


def test_share_rules(spark):
    requests = spark.createDataFrame(
        [
            ("t1", 1, [], None, dt.datetime(2025, 1, 1)),
            ("t2", 1, [11, 11, 99], 2, dt.datetime(2025, 1, 1)),
            ("t3", 5, [], None, dt.datetime(2025, 1, 1)),
            ("t4", 2, [11], None, dt.datetime(2025, 1, 1)),
        ],
        "token string, job_id long, image_ids array<long>, expiry_hours int, created_at timestamp",
    )
    jobs = spark.createDataFrame([(1, 1), (2, 1), (5, 1)], "id long, customer_id long")
    accounts = spark.createDataFrame([(1, "Ann")], "id long, name string")
    images = spark.createDataFrame([(10, 1, "a.jpg"), (11, 1, "b.jpg")], "id long, job_id long, filename string")
    manifest = S.share_manifest(requests, jobs, accounts, images)
    got = {r.token: (r.status, r.images, r.customer_name) for r in manifest.collect()}
    assert got == {
        "t1": ("ok", [10, 11], "Ann"),
        "t2": ("ok", [11], "Ann"),
        "t3": ("rejected", [], None),
        "t4": ("rejected", [], None),
    }
    expires = {r.token: r.expires for r in manifest.collect()}
    accesses = spark.createDataFrame(
        [(1, "t1", expires["t1"]), (2, "t1", expires["t1"] + dt.timedelta(seconds=1)), (3, "t9", expires["t1"]), (4, "t3", MTIME)],
        "access_id long, token string, accessed_at timestamp",
    )
    out = {r.access_id: r.outcome for r in S.resolve_shares(accesses, manifest).collect()}
    assert out == {1: "ok", 2: "expired", 3: "not_found", 4: "not_found"}


def test_bundles_unpack_to_their_manifests(spark, sf_small, scratch):
    summary = PH.bundle_shares(spark, sf_small, out_dir=scratch)
    archives = {os.path.basename(p): p for p in glob.glob(os.path.join(local_path(scratch), "archives", "*", "*.zip"))}
    rows = summary.collect()
    assert len(archives) == len(rows)
    files = load_table(spark, sf_small, "attachment_files").select("path", "content").collect()
    by_name = {}
    for f in files:
        by_name.setdefault(f.path.rsplit("/", 1)[1], []).append(bytes(f.content))
    for r in rows:
        with zipfile.ZipFile(archives[r.archive_name]) as z:
            infos = z.infolist()
            assert len(infos) == r.file_count
            assert sum(i.file_size for i in infos) == r.total_bytes
            for i in infos:
                assert z.read(i.filename) in by_name[i.filename]


def test_typed_load_manifest(spark, odd_dir, scratch):
    manifest = {r.table: r for r in PS.load_typed_tables(spark, odd_dir, out_dir=scratch).collect()}
    entries = manifest["time_entries"]
    assert entries.rows_out == entries.rows_in - entries.rows_quarantined > 0
    assert entries.rows_quarantined == spark.read.parquet(f"{scratch}/time_entries_quarantine").count()
    assert all(m.rows_quarantined == 0 for name, m in manifest.items() if name != "time_entries")
    typed = spark.read.parquet(f"{scratch}/time_entries")
    assert typed.where(F.col("break_duration").isNull()).count() == 0
    assert typed.where(F.col("start_utc").isNull()).count() == 0
    again = {r.table: tuple(r) for r in PS.load_typed_tables(spark, odd_dir, out_dir=os.path.join(scratch, "again")).collect()}
    assert again == {k: tuple(v) for k, v in manifest.items()}


def test_snapshot_round_trip(spark, odd_dir, scratch):
    rows = {r.table: r for r in PS.snapshot_tables(spark, odd_dir, as_of="2026-01-01T00:00:00Z", out_dir=scratch).collect()}
    assert {r.label for r in rows.values()} == {"20260101_000000"}
    for name in ("timer_commands", "form_posts"):
        original = load_table(spark, odd_dir, name)
        copy = spark.read.parquet(f"{scratch}/20260101_000000/{name}")
        assert rows[name].rows == original.count()
        assert original.exceptAll(copy).count() == 0 and copy.exceptAll(original).count() == 0


def test_sql_functions(spark, sf_tiny):
    PS.register_sql_views(spark, sf_tiny)
    row = spark.sql(
        "SELECT time_diff_hours('2025-03-14T12:00:00+00:00', '2025-03-14T14:00:00+01:00') AS a, "
        "time_diff_hours('2025-03-14T12:00:00', 'now') AS b, current_iso_time() AS c"
    ).first()
    assert row.a == 1.0 and row.b == 0.0 and row.c.startswith("2026-01-01T00:00:00")


def test_tables_read_from_json_and_csv_copies(spark, sf_tiny, scratch):
    from jobledger.sources.tables import load_table as load

    jobs = load(spark, sf_tiny, "jobs")
    jobs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(os.path.join(scratch, "jobs.json"))
    accounts = load(spark, sf_tiny, "accounts")
    accounts.write.option("header", "true").option("escape", '"').csv(os.path.join(scratch, "accounts.csv"))
    assert sorted(load(spark, scratch, "jobs", fmt="json").collect()) == sorted(jobs.collect())
    assert load(spark, scratch, "accounts", fmt="csv").count() == accounts.count()


def test_week_reports_from_typed_tables_prune_months(spark, sf_small, scratch):
    from jobledger.plans import reports as PR

    PS.load_typed_tables(spark, sf_small, out_dir=scratch)
    raw = PR.week_entries(spark, sf_small)
    typed = PR.week_entries(spark, sf_small, typed_dir=scratch)
    assert sorted(raw.collect()) == sorted(typed.select(*raw.columns).collect())
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "start_month" in plan and "PartitionFilters" in plan
    assert "GreaterThanOrEqual(start_utc" in plan
    for job in (PR.week_breakdown, PR.weekly_summary, PR.monthly_summary, PR.daily_job_hours, PR.customer_revenue_ranking):
        assert spark_rows(job(spark, sf_small)) == spark_rows(job(spark, sf_small, typed_dir=scratch))


def test_restored_tables_are_compared_row_by_row(spark, odd_dir, scratch):
    report = {r.table: r for r in PS.restore_snapshot(spark, odd_dir, out_dir=f"{scratch}/restore").collect()}
    assert len(report) == 12 and all(r.verified for r in report.values())
    assert report["jobs"].rows_restored == spark.read.parquet(f"{odd_dir}/jobs.parquet").count()


def test_lost_repeated_and_altered_rows_are_found(spark):
    schema = "id long, data binary, tags array<string>"
    expected = spark.createDataFrame([(1, b"a", ["x"]), (1, b"a", ["x"]), (2, None, None), (3, b"c", [])], schema)
    found = spark.createDataFrame([(1, b"a", ["x"]), (2, None, None), (3, b"d", [])], schema)
    assert tuple(compared_rows(expected, found).first()) == (3, 2, 1, False)
    assert tuple(compared_rows(expected, expected).first()) == (4, 0, 0, True)
    assert tuple(compared_rows(expected.limit(0), expected.limit(0)).first()) == (0, 0, 0, True)


def test_catalogue_and_files_are_reconciled(spark):
    images = spark.createDataFrame(
        [(1, 7, "a.jpg"), (2, 7, "doc.pdf"), (3, 7, "gone.PDF"), (4, 8, "doc.pdf")], "id long, job_id long, filename string"
    )
    paths = ["/u/job_7/a.jpg", "/v/job_7/a.jpg", "/u/job_7/doc.pdf", "/u/job_7/thumbnails/doc.pdf", "/u/job_8/new.png", "/u/x.png"]
    rows = A.reconcile_attachments(images, spark.createDataFrame([(p,) for p in paths], "path string")).collect()
    assert {(r.image_id, r.path, r.status, r.thumbnail_path) for r in rows} == {
        (1, "/u/job_7/a.jpg", "ok", "job_7/thumbnails/a.jpg"),
        (1, "/v/job_7/a.jpg", "ok", "job_7/thumbnails/a.jpg"),
        (2, "/u/job_7/doc.pdf", "ok", "job_7/thumbnails/doc.pdf"),
        (3, None, "missing_file", "job_7/gone.PDF"),
        (4, None, "missing_file", "job_8/doc.pdf"),
        (None, "/u/job_8/new.png", "uncatalogued", "job_8/thumbnails/new.png"),
    }


def test_links_to_the_same_images_share_one_bundle(spark, scratch):
    from datetime import datetime

    from jobledger.operators import shares as S

    at = datetime(2025, 1, 1)
    requests = spark.createDataFrame([("a", 1, []), ("b", 1, []), ("c", 1, [2, 1]), ("d", 1, [1, 2, 2])], "token string, job_id long, image_ids array<long>")
    images = spark.createDataFrame([(i, 1, f"{i}.txt") for i in (1, 2, 3)], "id long, job_id long, filename string")
    files = spark.createDataFrame([(f"/up/job_1/{i}.txt", 1, str(i).encode()) for i in (1, 2, 3)], "path string, length long, content binary")
    resolved = spark.createDataFrame([(t, "ok", at) for t in "abcd"], "token string, outcome string, accessed_at timestamp")
    manifest = requests.selectExpr("token", "'ok' AS status")
    archives, members = S.bundle_contents(resolved, manifest, requests, images, files)
    assert {r.token: r.bundle for r in archives.collect()} == {"a": "a", "b": "a", "c": "c", "d": "c"}
    assert sorted((r.bundle, r.filename) for r in members.collect()) == [("a", "1.txt"), ("a", "2.txt"), ("a", "3.txt"), ("c", "1.txt"), ("c", "2.txt")]
    written = {r.token: r.archive_path for r in S.write_archives(archives, members, files, scratch + "/z").collect()}
    for token, names in {"a": "123", "b": "123", "c": "12", "d": "12"}.items():
        with zipfile.ZipFile(local_path(written[token])) as z:
            assert {n: z.read(n) for n in z.namelist()} == {f"{n}.txt": n.encode() for n in names}
