"""Readers and parsers for the monitoring data: stored tables, response
bodies, and the signed results service."""
