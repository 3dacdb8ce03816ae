"""Read-only reports on feeds, landing files, the audit trail, archives and target tables."""
