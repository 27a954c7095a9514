"""DuckDB reference queries for ``vectors``."""

from rowloom.plans.shared_sql import embedded, json_object, json_string, usable

USABLE_PASSAGES = f"SELECT * FROM passages WHERE {usable('vector', 64)}"

_CHECKED_LINES = f"""
    SELECT file_name, line_no, id, len(components)::INTEGER AS width,
           TRY_CAST(components AS FLOAT[]) AS embedding,
           CASE WHEN regexp_full_match(line, '[[:space:]]*') THEN 'blank'
                WHEN record IS NULL THEN 'bad_json'
                WHEN id IS NULL THEN 'no_id'
                WHEN components IS NULL THEN 'no_embedding'
                WHEN len(components) <> 768 THEN 'wrong_width'
                WHEN len(list_filter(components, lambda c: isfinite(TRY_CAST(c AS DOUBLE)) AND
                    regexp_full_match(c, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                )) < 768 THEN 'bad_component'
                ELSE 'ok' END AS verdict,
           {usable("embedding", 768)} AS fits_floats
    FROM (
        SELECT *, nullif({json_string("record", "$.id")}, '') AS id,
               if(id IS NOT NULL AND json_type(record, '$.embedding') = 'ARRAY',
                  json_extract_string(record, '$.embedding[*]'), NULL) AS components
        FROM (SELECT *, {json_object("line")} AS record FROM vector_lines)
    )
"""

VALID_LINES = f"SELECT * FROM ({_CHECKED_LINES}) WHERE verdict = 'ok' AND fits_floats"

LATEST_LINES = f"""
    SELECT id, embedding, file_name, line_no, count(*) OVER (PARTITION BY id) AS n_lines
    FROM ({VALID_LINES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
"""

VECTOR_LINES_VALIDATE = f"""
    SELECT file_name, line_no,
           if(verdict = 'ok' AND row_number() OVER (
               PARTITION BY id, verdict ORDER BY file_name DESC, line_no DESC
           ) > 1, 'superseded', verdict) AS status,
           id, width
    FROM ({_CHECKED_LINES})
"""

VECTOR_LINES_LOAD = f"SELECT id, embedding, file_name FROM ({LATEST_LINES})"

VECTOR_JSONL_EXPORT = f"""
    SELECT record_id::VARCHAR AS id, vector AS embedding FROM ({USABLE_PASSAGES})
"""

VECTOR_TABLE_APPEND = f"""
    WITH offered AS (
        SELECT id, date_trunc('quarter', written_at)::DATE AS quarter_start,
               {usable("vector", 64)} AS fits
        FROM passages
    )
    SELECT *,
           (SELECT count(*) FROM offered o WHERE fits AND o.quarter_start <= q.quarter_start)
               AS n_table_rows,
           (SELECT count(DISTINCT id) FROM offered o
            WHERE fits AND o.quarter_start <= q.quarter_start) AS n_table_ids
    FROM (
        SELECT quarter_start, count(*) AS n_offered, count(*) FILTER (NOT fits) AS n_rejected,
               count(*) FILTER (fits) AS n_appended
        FROM offered GROUP BY quarter_start
    ) q
"""

VECTOR_TABLE_UPSERT = f"""
    SELECT id, record_id, text, vector, written_at,
           CASE WHEN written_at < '2024-07-01' THEN 'kept'
                WHEN min(written_at) OVER (PARTITION BY id) >= '2024-07-01' THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM ({USABLE_PASSAGES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, record_id DESC) = 1
"""

VECTOR_WIDTH_CENSUS = """
    SELECT *, coalesce(width > 0, false) AND row_number() OVER (
               PARTITION BY table_name, width > 0 ORDER BY n_vectors DESC, width
           ) = 1 AS is_main
    FROM (
        SELECT table_name, len(vector)::INTEGER AS width, count(*) AS n_vectors,
               count(*) FILTER (len(list_filter(vector, lambda x: isfinite(x))) < len(vector))
                   AS n_damaged,
               count(*) FILTER (len(list_filter(vector, lambda x: x = 0)) = nullif(len(vector), 0))
                   AS n_zero
        FROM (
            SELECT 'passages' AS table_name, vector FROM passages
            UNION ALL SELECT 'embeddings', embedding FROM embeddings
        )
        GROUP BY ALL
    )
"""

VECTOR_COMPONENT_STATS = f"""
    SELECT component, count(*) AS n_vectors, avg(value) AS mean, stddev_pop(value) AS std
    FROM (
        SELECT unnest(range(64))::INTEGER AS component, unnest(vector)::DOUBLE AS value
        FROM ({USABLE_PASSAGES})
    )
    GROUP BY component
"""

VECTOR_TABLE_MODEL_SWITCH = f"""
    SELECT *, 64 AS old_width, (max(len(vector)) OVER ())::INTEGER AS new_width
    FROM ({embedded(f"SELECT record_id, id, text FROM ({USABLE_PASSAGES})", width=384)})
"""
