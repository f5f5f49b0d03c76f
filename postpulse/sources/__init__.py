"""Readers and writers: tables, the raw topic, JSON lines and streams."""
