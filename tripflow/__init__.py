"""tripflow: Spark-native analytics for origin-to-destination trip records.

The package loads raw trip records and a zone lookup, types them leniently,
attaches zone attributes to both ends of every trip and answers volume,
earnings, ranking, time-of-day, waiting-time, anomaly and zone-graph questions
with Spark's DataFrame API.

Layout:
    functions  column expressions (lenient parsing, labels, exact money sums)
    sources    table loading, CSV report sink, object-store options, CSV line ingest
    operators  reusable DataFrame operators (enrichment, ranking, graph, anomalies, ...)
    plans      the named analyses and the jobs that run them over a data folder
    streaming  Structured Streaming versions of the ingest and the running reports
"""

__version__ = "0.1.0"
