"""DuckDB reference queries for ``documents``."""

from rowloom.plans.shared_sql import chunk_text_sql, embedded

DOCUMENT_VECTOR_TABLE_BUILD = embedded("SELECT doc_id, source, text FROM documents")

_REQUESTS = f"""
    SELECT *, bool_or(refused) OVER (PARTITION BY request_no) AS request_failed
    FROM (
        SELECT *, (row_number() OVER (ORDER BY doc_id) - 1) // 5 AS request_no,
               coalesce(length(text) > 8000, true) AS refused
        FROM ({DOCUMENT_VECTOR_TABLE_BUILD})
    )
"""

EMBED_FAILURE_ISOLATION = f"""
    SELECT doc_id, request_no,
           CASE WHEN request_failed THEN 'failed' WHEN vector IS NULL THEN 'empty' ELSE 'ok' END
               AS status,
           if(request_failed, NULL, vector) AS embedding,
           CASE WHEN bool_or(text IS NULL) OVER (PARTITION BY request_no)
                THEN 'ValueError: the request holds a null text'
                WHEN request_failed
                THEN 'ValueError: the request holds a text of over 8000 characters' END AS error
    FROM ({_REQUESTS})
"""

EMBED_RETRY_FAILED = f"""
    SELECT doc_id, request_no, if(request_failed, 2, 1) AS attempts,
           CASE WHEN refused THEN 'failed' WHEN vector IS NULL THEN 'empty' ELSE 'ok' END AS status,
           if(refused, NULL, vector) AS embedding
    FROM ({_REQUESTS})
"""

DOCUMENT_CHUNKS_OVERLAP = chunk_text_sql("SELECT doc_id, text FROM documents", 500, 50)

DOCUMENT_REQUEST_BATCHES = """
    SELECT source, batch_no, list(doc_id ORDER BY doc_id) AS doc_ids,
           list(text ORDER BY doc_id) AS texts
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1) // 16 AS batch_no
        FROM documents WHERE text IS NOT NULL
    )
    GROUP BY source, batch_no
"""

EMBEDDING_QUOTA_ESTIMATE = """
    SELECT source, count(text) AS n_texts, coalesce(sum(length(text)), 0)::BIGINT AS total_chars,
           ceil(n_texts / 500)::BIGINT AS n_chunks, ceil(n_texts / 5)::BIGINT AS n_requests,
           ceil(n_requests / 60)::BIGINT AS min_minutes
    FROM documents GROUP BY source
"""
