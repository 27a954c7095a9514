"""DuckDB reference queries for ``columns``."""

from rowloom.plans.movies_sql import FIRST_YEAR
from rowloom.plans.numeric_sql import ARRAY_ARITHMETIC_REPORT
from rowloom.plans.shared_sql import as_int, json_object, json_string
from rowloom.plans.vectors_sql import USABLE_PASSAGES

CAST_INT = f"SELECT age, {as_int('age')} AS years FROM people"

RECODE_VALUES = """
    SELECT gender,
           CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS label
    FROM people
"""

CONCAT_STRINGS = "SELECT first_name || ' ' || last_name AS full_name FROM people"

SPLIT_GET_ITEM = (
    "SELECT movie_id, string_split(genres, '|')[2] AS second_genre FROM movies"
)

EXTRACT_YEAR = f"SELECT movie_id, title, {FIRST_YEAR} AS release_year FROM movies"

FORMAT_ID_URL = "SELECT id, 'https://qa.example/questions/' || id AS url FROM questions"

TIMESTAMP_SHIFT = "SELECT event_id, ts + INTERVAL 1 MINUTE AS shifted FROM events"

TIMESTAMP_FORMAT = (
    "SELECT event_id, strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS ts_text FROM events"
)

LINSPACE_SERIES = """
    SELECT point_no, low + point_no * (high - low) / greatest(n - 1, 1) AS x
    FROM (
        SELECT min(rating) AS low, max(rating) AS high, count(*) AS n,
               unnest(range(count(*))) AS point_no
        FROM ratings WHERE isfinite(rating)
    )
"""

MATH_SIN = """
    SELECT pair_id, list_transform(b, lambda x: sin(if(isinf(x), 'nan'::DOUBLE, x))) AS sines
    FROM array_pairs
"""

CEIL_DIVIDE = """
    SELECT source, ceil(count(*) / 16)::BIGINT AS n_batches FROM documents GROUP BY source
"""

ARRAY_ADD = f"SELECT pair_id, sums FROM ({ARRAY_ARITHMETIC_REPORT})"

ARRAY_MULTIPLY = f"SELECT pair_id, products FROM ({ARRAY_ARITHMETIC_REPORT})"

DOT_PRODUCT = f"""
    SELECT pair_id, list_reduce(products, lambda total, x: total + x, 0::DOUBLE) AS product
    FROM ({ARRAY_MULTIPLY})
"""

ARRAY_MEAN_STD = f"""
    SELECT record_id AS id, list_avg(vector::DOUBLE[]) AS mean,
           list_stddev_pop(vector::DOUBLE[]) AS std
    FROM ({USABLE_PASSAGES})
"""

VECTOR_DIMENSION = "SELECT record_id, len(vector)::INTEGER AS width FROM passages"

JSON_EXTRACT_REPLY = f"""
    SELECT call_id, {json_string("parsed", "$.choices[0].message.content")} AS reply
    FROM (SELECT call_id, {json_object("response")} AS parsed FROM chat_calls)
"""
