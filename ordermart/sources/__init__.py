"""Readers and writers for the raw operational layer."""
