"""Retail sales analytics on Spark.

Raw invoice-line exports are landed as a bronze table, cleaned into the silver
fact table ``sales_clean`` and aggregated into gold tables; on top of those sit
quality audits, windowed analyses, named metrics, ad-hoc Spark SQL, report
rendering and a chunked, embedded Markdown index with cosine search.

Every operator is a function from DataFrames to a DataFrame; the modules under
``plans`` compose them over a folder of tables and ``streaming`` runs the
incremental variants with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
