"""Scans and sinks: raw tables, Bronze landing, snapshots, files, JDBC."""
