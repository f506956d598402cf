"""Read input tables and raw files, and publish reports and stored tables."""
