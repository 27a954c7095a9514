"""DuckDB reference queries for ``questions``."""

from rowloom.plans.search_texts_sql import PRECISE_SEARCH_VECTORS
from rowloom.plans.shared_sql import chunk_text_sql, dot, embedded, top_k_sql
from rowloom.plans.vectors_sql import VALID_LINES

NUMBERED_QUESTIONS = """
    SELECT *, title || chr(10) || body AS text,
           row_number() OVER (ORDER BY views DESC NULLS LAST, id, title NULLS LAST, body NULLS LAST)
               - 1 AS ordinal
    FROM (
        SELECT id, title, body, max(view_count) AS views FROM questions WHERE score > 0 GROUP BY ALL
    )
"""

QUESTION_PAGE_QUERY = f"""
    SELECT ordinal // 500 * 500 AS page_offset, (ordinal % 500)::INTEGER AS row_no, id, title, body
    FROM ({NUMBERED_QUESTIONS}) WHERE ordinal < 1000
"""

QUESTION_CHUNK_PLAN = f"""
    SELECT ordinal, id, views, ordinal // 500 AS chunk_id,
           (ordinal % 500 // 5)::INTEGER AS request_no, length(text)::INTEGER AS n_chars
    FROM ({NUMBERED_QUESTIONS})
"""

QUESTION_BODY_CHUNKS = chunk_text_sql(
    "SELECT DISTINCT id, body AS text FROM questions", 500
)

QUESTION_VECTOR_COVERAGE = f"""
    SELECT id,
           if(wanted IS NULL, 'unwanted', if(n IS NULL, 'missing', 'embedded')) AS status,
           coalesce(n, 0) AS n_lines, views
    FROM (
        SELECT id::VARCHAR AS id, max(view_count) AS views, true AS wanted
        FROM questions WHERE score > 0 GROUP BY 1
    ) FULL JOIN (SELECT id, count(*) AS n FROM ({VALID_LINES}) GROUP BY id) USING (id)
"""

_MAX_TEXT_PER_ID = (
    f"SELECT id, max(text) AS text FROM ({NUMBERED_QUESTIONS}) GROUP BY id"
)

QUESTION_TEXT_SCORES = f"""
    SELECT query_id, id, round({dot("embedding", "vector")}, 6) AS score,
           'https://qa.example/questions/' || id AS url
    FROM ({embedded(_MAX_TEXT_PER_ID, "DOUBLE")}), ({PRECISE_SEARCH_VECTORS})
    WHERE vector IS NOT NULL
"""

QUESTION_TEXT_SEARCH = top_k_sql(QUESTION_TEXT_SCORES, "score DESC, id", 10)

_TITLES = f"SELECT ordinal, id, title AS text FROM ({NUMBERED_QUESTIONS})"

QUESTION_TITLE_SPOT_CHECK = f"""
    WITH titles AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY ordinal) - 1 AS ordinal)
        FROM ({embedded(_TITLES, "DOUBLE")})
        WHERE vector IS NOT NULL
    ),
    probe AS (
        SELECT id AS probe_id, vector AS probe_vector
        FROM (SELECT * FROM titles ORDER BY ordinal LIMIT 100) ORDER BY md5('0:' || ordinal) LIMIT 1
    )
    SELECT (row_number() OVER (ORDER BY score DESC, ordinal) - 1)::INTEGER AS rank,
           probe_id, id, text AS title, score
    FROM (SELECT *, round({dot("probe_vector", "vector")}, 6) AS score FROM titles, probe)
    QUALIFY rank < 20
"""
