"""Reusable DataFrame operators: joins, versioning, audits and loads."""
