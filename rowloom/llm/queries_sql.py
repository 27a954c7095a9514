"""DuckDB SQL equivalents of the ``queries`` that can be expressed in SQL."""

from rowloom.plans.shared_sql import dot, trim_sql

_WORDS = "regexp_extract_all({}, '[^[:space:]]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

_LINES = """
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
"""


def _word_windows_sql(text_expr: str) -> str:
    """Build SQL for the sliding window of up to five words starting at each word."""
    return f"""
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS words, count(*) OVER ahead AS n
        FROM (
            SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
            FROM (SELECT doc_id, {_WORDS.format(text_expr)} AS found FROM documents)
        )
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        )
    """


WARC_ROUND_TRIP = """
    SELECT page_id, payload_bytes, payload_digest,
           if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM (
        SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
               min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    )
"""

LINE_DEDUP = f"""
    WITH keyed AS (SELECT *, {_LOWER.format(trim_sql("line"))} AS line_key FROM ({_LINES})),
    common AS (
        SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
        GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
           sha256(coalesce(
               string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id),
               ''
           )) AS kept_sha256
    FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id
"""

QUALITY_MEASURES = f"""
    WITH repeated AS (
        SELECT doc_id, place FROM ({_word_windows_sql("text")}) WHERE n = 5
        QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
    ),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_covered
        FROM repeated, range(5) AS steps(step) GROUP BY doc_id
    ),
    doubled AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS n_doubled
        FROM ({_LINES}) WHERE regexp_matches(line, '[^[:space:]]') GROUP BY doc_id
    )
    SELECT doc_id, len({_WORDS.format("whole")}) AS n_words,
           length(regexp_replace(whole, '[[:space:]]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_doubled, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
    LEFT JOIN covered USING (doc_id) LEFT JOIN doubled USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, words FROM ({_word_windows_sql(_LOWER.format("text"))})
        WHERE n = 5 OR place = 1
    ),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(words) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    links AS MATERIALIZED (
        SELECT a, b
        FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
            FROM shingles x JOIN shingles y USING (words) GROUP BY ALL
        )
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n_shingles, min(other) AS component_id
    FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

EXACT_TOP_K = f"""
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS steps
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               coalesce({dot("q.steps", "c.steps")}, 0) AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
    )
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score::BIGINT AS score
    FROM scores QUALIFY rank <= 20
"""
