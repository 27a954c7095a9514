"""DuckDB reference queries for ``deliveries``."""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

CSV_RECORDS = f"""
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(?:,{_FIELD_PATTERN})+') THEN list_transform(
        regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1),
        lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
    ) END AS fields
    FROM csv_lines
"""

_DELIVERED_RATINGS = """
    SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS rated_at,
           file_name AS origin
    FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
    WHERE feed = 'ratings' AND line_no > 1
      AND regexp_full_match(line, '[0-9]{1,18},[0-9]{1,18},[0-9]+([.][0-9]+)?,[0-9]{1,18}')
"""

CSV_SCAN_QUARANTINE = f"""
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN 'blank' WHEN fields IS NULL THEN 'bad_quoting'
                WHEN len(fields) <> 4 THEN 'wrong_field_count' ELSE 'ok' END AS status,
           if(status = 'ok', nullif(fields[1], ''), NULL) AS first_name,
           if(status = 'ok', nullif(fields[2], ''), NULL) AS last_name,
           if(status = 'ok', nullif(fields[3], ''), NULL) AS age,
           if(status = 'ok', nullif(fields[4], ''), NULL) AS gender
    FROM ({CSV_RECORDS}) WHERE feed = 'people' AND line_no > 1
"""

CSV_SCHEMA_INFER = f"""
    WITH records AS ({CSV_RECORDS}),
    headers AS (
        SELECT feed, len(fields) AS n_fields, generate_subscripts(fields, 1) AS place,
               unnest(fields) AS column_name
        FROM (
            SELECT * FROM records WHERE line_no = 1
            QUALIFY file_name = min(file_name) OVER (PARTITION BY feed)
        )
    ),
    cells AS (
        SELECT h.feed, place, column_name, nullif(r.fields[place], '') AS value,
               regexp_full_match(value, '[+-]?[0-9]+') AS whole,
               regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   AS numeric
        FROM headers h
        LEFT JOIN records r ON r.feed = h.feed AND r.line_no > 1 AND len(r.fields) = n_fields
    )
    SELECT feed, (place - 1)::INTEGER AS column_no, column_name,
           CASE count(value)
               WHEN 0 THEN 'string'
               WHEN count(TRY_CAST(value AS INTEGER)) FILTER (whole) THEN 'int'
               WHEN count(TRY_CAST(value AS BIGINT)) FILTER (whole) THEN 'bigint'
               WHEN count(*) FILTER (numeric) THEN 'double'
               ELSE 'string' END AS data_type,
           count(value) AS n_values,
           count(*) FILTER (regexp_full_match(value, '0[0-9]+')) AS n_leading_zero
    FROM cells GROUP BY feed, place, column_name
"""

TAG_CSV_TYPED_LOAD = f"""
    SELECT file_name, line_no, fields[1]::BIGINT AS user_id, fields[2]::BIGINT AS movie_id,
           fields[3] AS tag, make_timestamp(fields[4]::BIGINT * 1000000) AS tagged_at
    FROM ({CSV_RECORDS})
    WHERE feed = 'tags' AND line_no > 1 AND len(fields) = 4 AND fields[3] <> ''
      AND regexp_full_match(fields[1], '[0-9]{{1,18}}')
      AND regexp_full_match(fields[2], '[0-9]{{1,18}}')
      AND regexp_full_match(fields[4], '[0-9]{{1,10}}')
"""

RATING_DELIVERIES_UNION = f"""
    SELECT user_id, movie_id, rating, rated_at, 'stored' AS origin FROM ratings
    UNION ALL {_DELIVERED_RATINGS}
"""

RATING_DELIVERIES_MERGE = f"""
    SELECT user_id, movie_id, rating, rated_at,
           CASE WHEN bool_and(delivered) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
                WHEN delivered THEN 'updated' ELSE 'kept' END AS outcome
    FROM (
        SELECT user_id, movie_id, rating, rated_at, false AS delivered FROM ratings
        UNION ALL SELECT * EXCLUDE (origin), true FROM ({_DELIVERED_RATINGS})
    )
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY rated_at DESC NULLS LAST, delivered DESC, rating DESC NULLS LAST
    ) = 1
"""
