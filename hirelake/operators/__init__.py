"""DataFrame-to-DataFrame operators: reports, profiles, validation, conflict
resolution, ingest, migration and snapshots."""
