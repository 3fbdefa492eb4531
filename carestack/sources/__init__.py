"""Scans and sinks: exports, snapshot folders, file listings and the catalog."""
