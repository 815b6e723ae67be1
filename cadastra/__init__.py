"""Land-registry analytics on Spark.

The registry (applications, services, transactions, titles, rights, parcels,
documents, parties, map features, code lists, users) is read from Parquet and
every job is a DataFrame-to-DataFrame plan over whole tables: versioning and
point-in-time snapshots, integrity audits, enrichment, workload and
registration reports, spatial joins, map extraction and search, and the
validation rule catalogue.
"""

from cadastra.session import build_session, scratch_dir
from cadastra.sources.registry import Registry, open_registry

__all__ = ["build_session", "scratch_dir", "Registry", "open_registry"]
