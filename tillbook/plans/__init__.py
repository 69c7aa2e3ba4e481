"""Batch reports and jobs, each a function of a session and a source.

A module ending in ``_sql`` states its neighbour's results in plain DuckDB SQL; the tests hold the two equal.
"""
