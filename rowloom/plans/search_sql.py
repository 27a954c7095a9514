"""DuckDB reference queries for ``search``, using brute-force scoring for exact results."""

from rowloom.plans.shared_sql import dot, top_k_sql, squared_distance, usable
from rowloom.plans.vectors_sql import LATEST_LINES, USABLE_PASSAGES

PASSAGE_SCORES = f"""
    SELECT query_id, q.text AS question, record_id, id, site, p.text,
           {dot("passage_vector", "vector")} AS product, round(product, 6) + 0 AS score,
           round({squared_distance("passage_vector", "vector")}, 6) AS distance
    FROM ({USABLE_PASSAGES}) p, search_queries q WHERE {usable("passage_vector", 64)}
"""

LINE_SCORES = f"""
    SELECT query_id, id, round({dot("question_vector", "embedding")}, 6) + 0 AS score
    FROM ({LATEST_LINES}), search_queries WHERE {usable("question_vector", 768)}
"""

KNN_EXACT_DOT = top_k_sql(LINE_SCORES, "score DESC, id", 20)

KNN_EXACT_L2 = f"""
    SELECT query_id, rank, record_id, id, site, text, distance
    FROM ({top_k_sql(PASSAGE_SCORES, "distance, record_id", 4)})
"""

SIMILARITY_RANGE_JOIN = f"""
    SELECT query_id, record_id, score FROM ({PASSAGE_SCORES}) WHERE score > 0.7::DOUBLE
"""

QUERY_SCORE_STATS = f"""
    SELECT query_id, count(*) AS n_scores, avg(product) AS mean_score,
           stddev_pop(product) AS std_score, min(product) AS min_score, max(product) AS max_score
    FROM ({PASSAGE_SCORES}) GROUP BY query_id
"""

SEARCH_METRIC_AGREEMENT = f"""
    SELECT *, len(list_intersect(dot_ids, l2_ids))::INTEGER AS n_shared,
           dot_ids[1] = l2_ids[1] AS same_best
    FROM (
        SELECT query_id, list(record_id ORDER BY score DESC, record_id)[:4] AS dot_ids,
               list(record_id ORDER BY distance, record_id)[:4] AS l2_ids
        FROM ({PASSAGE_SCORES}) GROUP BY query_id
    )
"""

RETRIEVAL_CHAT_REQUESTS = f"""
    SELECT query_id, record_ids,
           [{{role: 'system', content: 'You are a helpful assistant.'}},
            {{role: 'user', content: array_to_string(texts || [question], chr(10) || chr(10))}}]
               AS messages
    FROM (
        SELECT query_id, question, list(record_id ORDER BY distance, record_id)[:4] AS record_ids,
               list(text ORDER BY distance, record_id)[:4] AS texts
        FROM ({PASSAGE_SCORES}) WHERE text IS NOT NULL AND question IS NOT NULL
        GROUP BY query_id, question
    )
"""
