"""Outputs: tables in shared storage and per-roster-file CSV reports."""
