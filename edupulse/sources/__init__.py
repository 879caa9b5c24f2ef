"""Readers and writers: raw log lines, message topics, warehouse tables."""
