"""Spark data jobs for the back office of a field-survey firm.

The jobs ingest files from offices into tables, price exported survey jobs with rate cards and
store the results, and score report reviewers on errors and time spent.
"""

__version__ = "0.1.0"
