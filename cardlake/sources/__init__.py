"""Readers and writers: landed feeds, JSON Lines, JDBC and HTTP endpoints."""
