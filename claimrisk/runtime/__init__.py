"""Spark runtime utilities: session settings, shared scratch storage, file access and concurrent actions."""
