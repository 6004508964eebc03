"""Readers and writers: input tables, the message topic, stored tables and reports."""
