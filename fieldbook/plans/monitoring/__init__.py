"""Monitoring reports built from the audit and error logs of import runs.

An audit event is keyed by run id and sequence number. Events may be logged twice but are counted once.
"""
