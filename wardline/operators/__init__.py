"""Reusable DataFrame -> DataFrame operators.

Each operator is parameterised by column names and thresholds, so it applies to
any table of intervals (stays) and point events (orders, doses, cases).
"""
