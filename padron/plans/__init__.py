"""Curation pipelines, reports, audits and whole jobs."""
