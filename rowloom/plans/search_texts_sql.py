"""DuckDB reference queries for ``search_texts``."""

from rowloom.plans.shared_sql import embedded

EMBED_SEARCH_QUERIES = f"""
    SELECT query_id, vector IS NOT NULL AS searchable, vector AS embedding
    FROM ({embedded("SELECT query_id, text FROM search_queries")})
"""

PRECISE_SEARCH_VECTORS = f"""
    SELECT query_id, vector AS embedding
    FROM ({embedded("SELECT query_id, text FROM search_queries", "DOUBLE")})
    WHERE vector IS NOT NULL
"""
