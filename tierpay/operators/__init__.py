"""DataFrame-to-DataFrame operators: bonus metrics, reports, audits, analytics."""
