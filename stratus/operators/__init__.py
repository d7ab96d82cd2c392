"""Reusable DataFrame operators: filters, keyed aggregates, runs, spatial joins."""
