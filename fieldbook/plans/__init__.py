"""The jobs, by subject.

A module offers transformations on DataFrames, and entry points that take a session and the folder
that holds the tables. Entry points that change a table work on a copy of it unless they are given
a warehouse. Each package's ``sql`` module states the same results in plain DuckDB SQL, for tests.
"""
