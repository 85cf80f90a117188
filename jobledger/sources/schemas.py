"""Declared schemas of the record tables.

Every table is read with its schema spelled out; nothing is inferred, so a
malformed file fails at read time instead of changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
QUANTITY = DecimalType(12, 3)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("street", StringType()),
    ("city", StringType()),
    ("postal_code", StringType()),
    ("country", StringType()),
    ("payment_terms", StringType()),
    ("notes", StringType()),
)

JOBS = _struct(
    ("id", LongType()),
    ("customer_id", LongType()),
    ("description", StringType()),
    ("status", StringType()),
    ("creation_date", TimestampType()),
    ("deadline", TimestampType()),
    ("base_rate", MONEY),
    ("custom_rate", MONEY),
    ("estimated_hours", DoubleType()),
    ("total_hours", DoubleType()),
    ("last_active", TimestampType()),
    ("invoice_number", StringType()),
    ("is_template", BooleanType()),
    ("template_name", StringType()),
)

TIME_ENTRIES = _struct(
    ("id", LongType()),
    ("job_id", LongType()),
    ("worker_id", LongType()),
    ("start_time", StringType()),
    ("end_time", StringType()),
    ("entry_type", StringType()),
    ("notes", StringType()),
    ("materials_used", StringType()),
    ("adjusted_by", StringType()),
    ("adjustment_reason", StringType()),
    ("location", StringType()),
    ("break_duration", LongType()),
)

TIMER_COMMANDS = _struct(
    ("id", LongType()),
    ("worker_id", LongType()),
    ("job_id", LongType()),
    ("action", StringType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
)

JOB_MATERIALS = _struct(
    ("id", LongType()),
    ("job_id", LongType()),
    ("material", StringType()),
    ("quantity", QUANTITY),
    ("unit", StringType()),
    ("timestamp", TimestampType()),
    ("price", MONEY),
)

JOB_NOTES = _struct(
    ("id", LongType()),
    ("job_id", LongType()),
    ("note", StringType()),
    ("timestamp", TimestampType()),
)

JOB_IMAGES = _struct(
    ("id", LongType()),
    ("job_id", LongType()),
    ("filename", StringType()),
    ("description", StringType()),
    ("timestamp", TimestampType()),
    ("location", StringType()),
    ("tags", StringType()),
)

ATTACHMENT_FILES = _struct(
    ("path", StringType()),
    ("modification_time", TimestampType()),
    ("length", LongType()),
    ("content", BinaryType()),
)

SHARE_REQUESTS = _struct(
    ("token", StringType()),
    ("job_id", LongType()),
    ("image_ids", ArrayType(LongType(), True)),
    ("expiry_hours", IntegerType()),
    ("created_at", TimestampType()),
)

SHARE_ACCESSES = _struct(
    ("access_id", LongType()),
    ("token", StringType()),
    ("accessed_at", TimestampType()),
)

ADDRESS = _struct(
    ("street", StringType()),
    ("city", StringType()),
    ("postal_code", StringType()),
    ("country", StringType()),
)
CONTACT = _struct(("email", StringType()), ("phone", StringType()))
TAX_INFO = _struct(("is_small_business", BooleanType()), ("vat_id", StringType()))
BANKING = _struct(
    ("account_holder", StringType()),
    ("iban", StringType()),
    ("bic", StringType()),
)
PREFERENCES = _struct(("time_offset_minutes", IntegerType()))

PROFILES = _struct(
    ("worker_id", LongType()),
    ("business_name", StringType()),
    ("address", ADDRESS),
    ("contact", CONTACT),
    ("tax_info", TAX_INFO),
    ("banking", BANKING),
    ("preferences", PREFERENCES),
    ("last_modified", TimestampType()),
)

JOB_SURVEYS = _struct(
    ("id", LongType()),
    ("job_id", LongType()),
    ("surveyed_at", TimestampType()),
    ("work_type", StringType()),
    ("area_m2", DoubleType()),
    ("difficulty", IntegerType()),
    ("access", StringType()),
)

FORM_POSTS = _struct(
    ("post_id", LongType()),
    ("received_at", TimestampType()),
    ("worker_id", LongType()),
    ("kind", StringType()),
    ("job_id", LongType()),
    ("target_id", LongType()),
    ("payload", StringType()),
)

#: The records that are loaded, backed up and restored together.
TABLES: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "jobs": JOBS,
    "time_entries": TIME_ENTRIES,
    "timer_commands": TIMER_COMMANDS,
    "job_materials": JOB_MATERIALS,
    "job_notes": JOB_NOTES,
    "job_images": JOB_IMAGES,
    "attachment_files": ATTACHMENT_FILES,
    "share_requests": SHARE_REQUESTS,
    "share_accesses": SHARE_ACCESSES,
    "profiles": PROFILES,
    "form_posts": FORM_POSTS,
}

#: Every table that can be read.
READABLE = TABLES | {"job_surveys": JOB_SURVEYS}
