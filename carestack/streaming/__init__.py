"""Structured Streaming jobs: continuous ingest, hourly counts, history
upserts and fact appends.  Each keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off."""
