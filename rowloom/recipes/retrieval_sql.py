"""DuckDB reference queries for ``retrieval``."""

from rowloom.plans.chat_sql import CHAT_ASSEMBLE
from rowloom.plans.pages_sql import page_documents_sql
from rowloom.plans.search_sql import PASSAGE_SCORES
from rowloom.plans.shared_sql import chunk_text_sql, dot, embedded, top_k_sql, usable
from rowloom.plans.vectors_sql import USABLE_PASSAGES

HTML_TO_DOCUMENT = f"""
    SELECT fetch_id AS page_id, url, title, lang, text
    FROM ({page_documents_sql("SELECT page_id AS fetch_id, url, html FROM pages")})
"""

FILTER_TITLE_CONTAINS = f"""
    SELECT page_id, url, title FROM ({HTML_TO_DOCUMENT}) WHERE contains(title, 'the')
"""

CHUNK_TEXT = chunk_text_sql("SELECT doc_id, text FROM documents", 500)

EMBED_TEXTS = f"""
    SELECT id, text AS title, if(vector IS NULL, 'empty', 'ok') AS status, vector
    FROM ({embedded("SELECT id, title AS text FROM questions")})
"""

FILTER_SUCCESSFUL = (
    "SELECT id, title FROM questions WHERE regexp_matches(title, '[^[:space:]]')"
)

EMBED_QUERIES = f"""
    SELECT call_id AS query_id, vector
    FROM ({embedded("SELECT DISTINCT call_id, messages[-1].content AS text FROM chat_calls")})
    WHERE vector IS NOT NULL
"""

VECTOR_TABLE_BUILD = embedded(
    f"SELECT doc_id || ':' || chunk_no AS id, text FROM ({CHUNK_TEXT})"
)

VECTOR_JSONL_SINK = f"""
    SELECT vec_id::VARCHAR AS id, embedding FROM embeddings
    WHERE {usable("embedding", "len(embedding)")}
"""

PROBE_SIMILARITY_SCORES = f"""
    SELECT probe.record_id AS probe_id, p.record_id,
           round({dot("probe.vector", "p.vector")}, 6) + 0 AS score
    FROM ({USABLE_PASSAGES}) p,
         (FROM ({USABLE_PASSAGES}) ORDER BY md5('0:' || record_id) LIMIT 1) probe
"""

NEIGHBOR_PAYLOAD_JOIN = f"""
    SELECT query_id, rank, record_id, score, text
    FROM ({top_k_sql(PASSAGE_SCORES, "score DESC, record_id", 20)})
"""

RANK_MATCHES = f"SELECT * EXCLUDE (text) FROM ({NEIGHBOR_PAYLOAD_JOIN})"

CHAT_COMPLETE = f"""
    SELECT conv_id, if(awaits_reply, 'ok', 'failed') AS status,
           if(awaits_reply, n_messages || ': ' || messages[-1].content, NULL) AS reply
    FROM ({CHAT_ASSEMBLE})
"""
