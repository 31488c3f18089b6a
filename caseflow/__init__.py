"""caseflow: Spark jobs for regional outbreak reports and relief-supply movements.

The package turns landed message topics, web pages and history responses into
typed reports, running ledgers and keyed result tables.  Every operator is a
plain ``DataFrame -> DataFrame`` function that works on batch tables and, where
noted, on Structured Streaming frames; I/O lives in :mod:`caseflow.sources` and
:mod:`caseflow.streaming`.
"""

__version__ = "0.1.0"
