"""clickgraph: a PySpark engine for web click data.

Clicks travel as JSON payloads on a message topic. The library decodes them,
archives the raw stream, counts traffic between referrers and pages, ranks
pages with a click-weighted PageRank, keeps live per-referrer counts with
Structured Streaming and answers the lookups a dashboard needs. Every step is
a function from DataFrames to a DataFrame, so batch and streaming jobs share
the same transforms.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
