"""Structured Streaming jobs: continuous ingest, incremental migration, and
live reports, each restartable from its checkpoint without double counting."""
