"""Where the lake's data lives: the raw zone of daily snapshots, the published
table in the session catalog, and stored result pages."""
