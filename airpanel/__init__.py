"""Spark panel analytics for county air quality and respiratory health.

The package turns daily air-quality readings into yearly county statistics, cleans the
health-outcome tables, joins exposure with outcome into a model panel, fits regressions and
boosted trees, scores new years, and serves the slices a dashboard draws.

Layout:
    sources/    typed readers and writers (explicit schemas, partitioned sinks)
    functions/  column expressions (name cleaning, year spans, tolerant numbers, t-test tails)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs taking (spark, data_dir)
    streaming/  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
