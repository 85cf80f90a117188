"""jobledger: job, time-tracking and billing analytics on Spark.

Record tables go in through :mod:`jobledger.sources`, column expressions live
in :mod:`jobledger.functions`, ``DataFrame -> DataFrame`` operators in
:mod:`jobledger.operators`, runnable jobs over a folder of tables in
:mod:`jobledger.plans`, and incremental jobs in :mod:`jobledger.streaming`.
"""

__version__ = "0.1.0"
