"""Runnable jobs: each reads the record tables from a folder and runs one operator.

Every function here takes ``(spark, data_dir)`` plus keyword parameters with
documented defaults, reads only the tables it needs with their declared
schemas, and returns the result DataFrame without collecting it.
"""

# The fixed clock reports are evaluated at unless the caller passes another one.
DEFAULT_AS_OF = "2026-01-01T00:00:00+00:00"
