"""Structured Streaming versions of the batch pipelines.

Corrections to timecards and exports arrive weeks late, so these jobs use no watermarks and never drop
late data. Results are independent of row order and micro-batch boundaries, and a stopped job resumes
from its checkpoint without losing or duplicating rows.
"""
