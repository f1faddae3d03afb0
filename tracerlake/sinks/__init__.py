"""Writes at the edge: catalog tables, load batches, snapshots and views."""
