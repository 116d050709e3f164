"""Relational operators over trip events, alerts, metrics and topic records.

Each operator is a pure function from DataFrames to a DataFrame; nothing runs
until the caller triggers an action or a write.
"""
