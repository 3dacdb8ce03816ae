"""Wharfline loads file feeds into Parquet tables on Apache Spark, driven by a control table."""

from wharfline.model import Run
from wharfline.plans.admission import TypeRules
from wharfline.plans.ingestion import dry_run, ingest, run_audit
from wharfline.site import Site

__all__ = [
    "Run",
    "Site",
    "TypeRules",
    "dry_run",
    "ingest",
    "run_audit",
]
