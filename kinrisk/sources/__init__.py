"""Readers, writers and restartable storage."""
