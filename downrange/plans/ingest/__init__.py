"""Ingest raw deliveries (JSON responses and CSV files) into typed tables, and audit them.

Loads are idempotent: deliveries already in the target table are skipped without being parsed. The
quarantine is written before the target, so a failure in between causes no data loss or duplicates.
"""
