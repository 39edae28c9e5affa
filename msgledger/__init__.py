"""msgledger: bank and payment text messages turned into per-user spending ledgers on Spark.

The library is a set of functions from DataFrames or Columns to DataFrames or Columns:

* ``functions``  column expressions: amounts, tokens, keyword tests, periods, times, rendering
* ``sources``    table, CSV and upload-body readers and writers
* ``operators``  table operations: preparation, labels, scoring, features, model, ledger,
                 summaries and device sync
* ``plans``      whole jobs over a data folder, one function per job
* ``streaming``  Structured Streaming versions of ingestion, scoring and request answering

Every operator works on all users at once; one user is a filter.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
