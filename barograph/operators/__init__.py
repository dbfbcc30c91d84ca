"""DataFrame-to-DataFrame steps: flat rows, reports, audits, parsing, validation, keys, migration, sync, search."""
