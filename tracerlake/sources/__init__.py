"""Readers for warehouse tables, landed responses and service requests."""
