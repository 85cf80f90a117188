"""Jobs, their history and the rejected posts against a loop over the posts in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from jobledger.operators import changes as C
from jobledger.plans import changes as PX
from tests.test_changes import WS, folder, norm, ordered_posts, parse_number, q, rows, text

EDITED = ["description", "status", "base_rate", "estimated_hours"]
KINDS = {
    "job_create", "job_update", "job_delete", "template_use", "timer_start", "note_append", "note_replace", "invoice_number_request",
}


def numbers(payload, names):
    """Typed rate and estimate of a form, or None if one is invalid."""
    out = {}
    for name in names:
        how, value = parse_number(text(payload.get(name)))
        if how == "invalid":
            return None
        out[name] = None if value is None else q(value, 2) if name == "base_rate" else float(value)
    return out


def created_values(payload):
    customer = (text(payload.get("customer_id")) or "").strip(WS)
    typed = numbers(payload, ["base_rate", "estimated_hours"])
    if not customer.lstrip("+-").isdigit() or typed is None:
        return None
    materials = zip(*[payload.get(f"material_{k}") or [] for k in ("name", "quantity", "price")])
    for name, *amounts in materials:
        if (name or "").strip(WS) and "invalid" in [parse_number(text(a))[0] for a in amounts]:
            return None
    return {"customer_id": int(customer), "description": text(payload.get("description")), "status": text(payload.get("status")), **typed}


def replay(stored, posts):
    """Final jobs, versions and rejected posts, by one loop over all posts."""
    jobs, versions, rejected = {}, [], {}

    def record(job, at):
        """Close the running version if its values changed, and begin the next."""
        values = tuple(job[f] for f in EDITED)
        running = job.get("version")
        if running and running["values"] == values:
            return
        if running:
            running["to"] = at
        name = job["origin"], job["origin_id"], job["customer_id"]
        job["version"] = {"name": name, "from": at, "to": None, "values": values}
        versions.append(job["version"])

    for row in stored:
        jobs[row["id"]] = row | {"origin": "stored", "origin_id": row["id"]}
        record(jobs[row["id"]], None)
    for p, payload in posts:
        kind, at, job = p["kind"], p["received_at"], jobs.get(p["job_id"])
        if kind == "job_create":
            values = created_values(payload)
            if values is None:
                rejected[p["post_id"]] = "bad_number"
            elif p["target_id"] is not None and p["target_id"] not in jobs:
                new = {"origin": "created", "origin_id": p["target_id"], "last_active": None, "invoice_number": None, "is_template": False}
                jobs[p["target_id"]] = new | values
                record(jobs[p["target_id"]], at)
        elif kind == "job_update":
            typed = numbers(payload, [f for f in EDITED[2:] if f in payload])
            if typed is None:
                rejected[p["post_id"]] = "bad_number"
            elif job:
                job.update({f: text(payload[f]) for f in EDITED[:2] if f in payload} | typed)
                record(job, at)
        elif kind == "template_use" and not (job and job["is_template"]):
            rejected[p["post_id"]] = "unknown_template"
        elif kind == "invoice_number_request" and not job:
            rejected[p["post_id"]] = "unknown_job"
        elif not job:
            continue
        elif kind == "job_delete":
            job["version"]["to"] = at
            del jobs[p["job_id"]]
        elif kind == "template_use":
            for customer in {int(c) for c in payload.get("customer_ids") or [] if c is not None}:
                new = {"origin": "template", "origin_id": p["post_id"], "customer_id": customer, "status": "Active", "is_template": False}
                jobs["new", p["post_id"], customer] = job | new | {"last_active": None, "invoice_number": None, "version": None}
                record(jobs["new", p["post_id"], customer], at)
        elif kind == "timer_start":
            job.update(status="Active", last_active=at)
            record(job, at)
        elif kind.startswith("note"):
            if (text(payload.get("note")) or "").strip(WS):
                job["last_active"] = at
        elif job["invoice_number"] is None:
            year = at.astimezone(dt.timezone.utc).year if at.tzinfo else at.year
            taken = sum((j["invoice_number"] or "").startswith(f"{year}-") for j in jobs.values())
            job["invoice_number"] = f"{year}-{taken + 1:04d}"
    return jobs, versions, rejected


FINAL = ["origin", "origin_id", "customer_id", *EDITED, "last_active", "invoice_number"]


def test_written_jobs_follow_the_replay_and_keep_their_ids(spark, folder, scratch):
    """The next batch of forms can't name a job that the library made."""
    PX.apply_form_posts(spark, folder, f"{scratch}/run").collect()
    final, _, _ = replay(rows(folder, "jobs"), ordered_posts(folder, KINDS))
    written = spark.read.parquet(f"{scratch}/run/jobs").collect()
    state = lambda j: tuple(norm(j[c]) for c in ["customer_id", *EDITED, "last_active", "invoice_number"])
    named = {j["origin_id"]: state(j) for j in final.values() if j["origin"] != "template"}
    assert {j.id: state(j) for j in written if j.id < C.OWN_IDS} == named
    copies = [j for j in written if j.id >= C.OWN_IDS]
    assert Counter(map(state, copies)) == Counter(state(j) for j in final.values() if j["origin"] == "template")
    assert len({j.id for j in written}) == len(written)
    materials = spark.read.parquet(f"{scratch}/run/job_materials")
    assert materials.count() == materials.select("id").distinct().count()
