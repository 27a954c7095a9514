"""DuckDB reference queries for ``question_export``."""

from rowloom.plans.questions_sql import NUMBERED_QUESTIONS
from rowloom.plans.shared_sql import embedded

QUESTION_EMBED_EXPORT = f"""
    SELECT ordinal // 500 AS chunk_id,
           row_number() OVER (PARTITION BY ordinal // 500 ORDER BY ordinal)::INTEGER AS line_no,
           id::VARCHAR AS id, vector AS embedding
    FROM ({embedded(NUMBERED_QUESTIONS)}) WHERE vector IS NOT NULL
"""

QUESTION_EXPORT_BACKFILL = f"""
    SELECT id::VARCHAR AS id, vector AS embedding FROM ({embedded(NUMBERED_QUESTIONS)})
    WHERE length(text) <= 8000 AND vector IS NOT NULL
"""
