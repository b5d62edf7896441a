"""Sinks: catalog tables, staged rebuilds and CSV reports."""
