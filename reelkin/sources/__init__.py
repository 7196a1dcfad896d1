"""Readers and writers for tables, files, stores and saved models."""
