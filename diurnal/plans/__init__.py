"""Whole jobs, stored tables, incremental runs and ready-made queries."""
