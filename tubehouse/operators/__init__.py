"""DataFrame-to-DataFrame operators: extraction, validation, keyed loads, reports."""
