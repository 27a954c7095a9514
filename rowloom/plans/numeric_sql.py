"""DuckDB SQL equivalents of the ``numeric`` plans."""

ARRAY_ARITHMETIC_REPORT = """
    SELECT pair_id,
           CASE WHEN a IS NULL OR b IS NULL THEN 'missing'
                WHEN len(a) <> len(b) THEN 'unequal' ELSE 'ok' END AS status,
           if(status = 'ok', list_transform(pairs, lambda p: p[1]::DOUBLE + p[2]), NULL) AS sums,
           if(status = 'ok', list_transform(pairs, lambda p: p[1]::DOUBLE * p[2]), NULL)
               AS products,
           if(whole, list_avg(a), NULL) AS mean_a,
           if(whole, list_stddev_pop(list_transform(a, lambda x: x::HUGEINT - lowest)), NULL)
               AS std_a
    FROM (
        SELECT *, list_zip(a, b) AS pairs, list_count(a) = len(a) AS whole, list_min(a) AS lowest
        FROM array_pairs
    )
"""

SINE_SERIES = """
    SELECT point_no, 10 * point_no / greatest(n - 1, 1) AS x, sin(x) AS y
    FROM (SELECT row_number() OVER () - 1 AS point_no, count(*) OVER () AS n FROM events)
"""

EVENT_TRIGGER_TIMES = """
    SELECT event_id, strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS ts_text,
           ts + INTERVAL 1 MINUTE AS trigger_at,
           strftime(trigger_at, '%Y-%m-%d %H:%M:%S.%f') AS trigger_text
    FROM events WHERE ts > TIMESTAMP '2024-01-15 15:35:00'
"""
