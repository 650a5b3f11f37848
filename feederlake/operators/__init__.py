"""DataFrame-to-DataFrame operators: normalization, merges, redaction, analytics, geometry, tiles, audits."""
