"""DataFrame-to-DataFrame stages of the lake: validation and curation, the
insert-only merge, market analytics and crawl monitoring."""
