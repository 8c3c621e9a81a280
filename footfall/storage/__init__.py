"""Shared-storage helpers: idempotent writes, versioned tables and scratch space."""
