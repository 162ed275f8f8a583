"""Estimates and models that replace manually set values: review times, workload, lateness and shoppers.

The models use only aggregations and joins, with sums computed on integer or decimal types, so
training scales to tables of any size and predictions are deterministic.
"""
