"""DataFrame-to-DataFrame operators: ingest steps, reports, audits and profiles."""
