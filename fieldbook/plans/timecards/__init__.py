"""Timecard reports: validation, time coverage and the job review workflow."""
