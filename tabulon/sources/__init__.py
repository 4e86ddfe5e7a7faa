"""Readers, writers, table snapshots and write audits."""
