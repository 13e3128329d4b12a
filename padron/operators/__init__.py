"""DataFrame operators used by the curation and report plans."""
