"""Structured Streaming jobs: the raw zone folded into the published table as
snapshots arrive, and stored pages extracted into the raw zone as they arrive."""
