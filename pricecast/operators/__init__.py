"""DataFrame-to-DataFrame operators, each keyed by ``series_id``."""
