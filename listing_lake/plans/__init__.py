"""Composite jobs: the daily transform and publish, a full rebuild, page ingest,
the day-by-day schedule, and one runnable job per query over a data folder."""
