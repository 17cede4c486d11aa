"""Readers and writers: tables, order CSV exports, snapshots, JDBC."""
