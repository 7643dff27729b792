"""DataFrame-to-DataFrame operators over logs, metrics and traces."""
