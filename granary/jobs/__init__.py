"""End-to-end jobs: landing, registry enrichment, label load and the refresh."""
