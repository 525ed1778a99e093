"""talentlake: labour-market analytics on Spark.

Bronze job, skill and resume documents are flattened into typed raw tables
(``sources``), cleaned into silver tables and aggregated into gold tables and
reports (``plans``). Reusable DataFrame building blocks live in ``operators``
and column-expression helpers in ``functions``; live posting feeds are handled
with Structured Streaming in ``streaming``.

Every public query function takes a ``SparkSession`` and the folder that holds
the input tables and returns a lazy ``DataFrame``.
"""

__version__ = "0.1.0"
