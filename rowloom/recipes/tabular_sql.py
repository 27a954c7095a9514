"""DuckDB reference queries for ``tabular``."""

from rowloom.plans.movies_sql import RATINGS_ENRICHED_EXPORT
from rowloom.plans.people_sql import CLEANED_COLUMNS
from rowloom.plans.questions_sql import NUMBERED_QUESTIONS
from rowloom.plans.shared_sql import as_int

LOCAL_TABLE = """
    SELECT gender, count(*) AS n,
           CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS label
    FROM people GROUP BY gender
"""

SQL_TEMPLATE_SCAN = "SELECT DISTINCT id, title, body FROM questions WHERE score > 0"

PARQUET_OVERWRITE = f"SELECT {CLEANED_COLUMNS} FROM people"

PREVIEW_SCHEMA = f"""
    SELECT unnest([0, 1, 2]) AS position, unnest(['age', 'gender', 'full_name']) AS name,
           unnest(['int', 'string', 'string']) AS type,
           unnest([count(age), count(gender), count(full_name)]) AS n_filled
    FROM ({PARQUET_OVERWRITE})
"""

PROJECT_COLUMNS = "SELECT id, title, body FROM questions"

DERIVE_COLUMN = "SELECT *, title || chr(10) || body AS text FROM questions"

DROP_COLUMNS = "SELECT age, gender FROM people"

FILTER_COMPARE = "SELECT * FROM questions WHERE score > 0"

FILTER_AFTER_TIME = (
    "SELECT event_id, ts FROM events WHERE ts > TIMESTAMP '2024-01-15 15:35:00'"
)

JOIN_USING = """
    SELECT movie_id, user_id, rating, rated_at, title, genres
    FROM ratings JOIN movies USING (movie_id)
"""

JOIN_THREE_WAY = RATINGS_ENRICHED_EXPORT

JOIN_ALIGNED = (
    "SELECT doc_id, text, embedding FROM documents JOIN embeddings ON doc_id = vec_id"
)

GROUP_AVG = "SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id"

SUM_COUNT_AVERAGE = """
    SELECT sum(view_count)::BIGINT AS total, count(view_count) AS n, avg(view_count) AS average
    FROM questions
"""

GLOBAL_MEAN = f"SELECT avg({as_int('age')}) AS mean_age FROM people"

GLOBAL_STDDEV_POP = (
    "SELECT stddev_pop(rating) AS std_rating FROM ratings WHERE NOT isnan(rating)"
)

DISTINCT_ROWS = f"SELECT id, title, body, views FROM ({NUMBERED_QUESTIONS})"

SORT_DESC = f"{DISTINCT_ROWS} ORDER BY ordinal"

LIMIT_ROWS = f"{SORT_DESC} LIMIT 1000"

_BY_POPULARITY = (
    f"SELECT id, title, body, ordinal FROM ({NUMBERED_QUESTIONS}) ORDER BY ordinal"
)

PAGINATED_ROWS = f"{_BY_POPULARITY} LIMIT 500 OFFSET 250"

CHUNKED_SCAN = f"SELECT *, ordinal // 500 AS chunk_id FROM ({_BY_POPULARITY})"

ASSIGN_BATCHES = """
    SELECT doc_id, source,
           (row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1) // 5 AS batch_no
    FROM documents
"""

TOP_K = """
    SELECT id, max(score) AS score FROM questions
    GROUP BY id ORDER BY 2 DESC NULLS LAST, id LIMIT 20
"""

SAMPLE_QUERY_ROW = f"""
    SELECT * FROM ({_BY_POPULARITY} LIMIT 100) ORDER BY md5('0:' || ordinal) LIMIT 1
"""

UNION_BATCHES = f"""
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'question', id, text FROM ({DERIVE_COLUMN})
"""
