"""Readers: stored tables, day snapshots, feed pages, raw JSON layouts and
storage listings."""
