"""Jobs that modify a site: registration, ingestion, recovery and table maintenance."""
