"""DuckDB reference queries for the ``indexes`` jobs that have exact results."""

from rowloom.plans.search_sql import PASSAGE_SCORES
from rowloom.plans.shared_sql import top_k_sql
from rowloom.plans.vectors_sql import USABLE_PASSAGES, VALID_LINES

ANN_INDEX_REUSE = f"""
    SELECT query_id, rank, record_id, score, ['live'] AS index_names
    FROM ({top_k_sql(PASSAGE_SCORES, "score DESC, record_id", 10)})
"""

INDEX_COUNT_RECONCILE = f"""
    WITH counts(index_name, expected, actual) AS (
        SELECT 'questions', (SELECT count(DISTINCT id) FROM questions WHERE score > 0),
               (SELECT count(DISTINCT id) FROM ({VALID_LINES}))
        UNION ALL
        SELECT 'passages', (SELECT count(*) FROM passages),
               (SELECT count(*) FROM ({USABLE_PASSAGES}))
    )
    SELECT *, expected - actual AS shortfall
    FROM (
        SELECT * FROM counts
        UNION ALL SELECT 'total', sum(expected)::BIGINT, sum(actual)::BIGINT FROM counts
    )
"""
