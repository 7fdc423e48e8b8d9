"""Analyses that only read.

Each takes a session and a `source`. Those about figures and current entities accept a warehouse,
whose stored tables they then read, as well as raw tables. Those about runs or single snapshots
need the raw tables. An analysis that lacks a table fails and names it.
"""
