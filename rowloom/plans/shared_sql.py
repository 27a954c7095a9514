"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations

_WHITESPACE_CHARS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def trim_sql(text: str) -> str:
    return f"trim({text}, {_WHITESPACE_CHARS})"


def as_int(text: str) -> str:
    digits = f"regexp_extract({text}, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)"
    return f"TRY_CAST({digits} AS INTEGER)"


def usable(vector: str, width: int | str) -> str:
    finite_values = f"list_filter({vector}, lambda x: isfinite(x))"
    return (
        f"coalesce(len({vector}) = {width} AND len({finite_values}) = {width}, false)"
    )


def dot(a: str, b: str) -> str:
    return f"list_sum(list_transform(list_zip({a}, {b}), lambda p: p[1]::DOUBLE * p[2]::DOUBLE))"


def squared_distance(a: str, b: str) -> str:
    squared_diff = "lambda p: pow(p[1]::DOUBLE - p[2]::DOUBLE, 2)"
    return f"list_sum(list_transform(list_zip({a}, {b}), {squared_diff}))"


def json_object(text: str) -> str:
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END"


def json_string(value: str, path: str) -> str:
    return f"CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN ({value} ->> '{path}') END"


def top_k_sql(scores_sql: str, order_by: str, k: int) -> str:
    """Build a query for the top ``k`` rows per ``query_id``, with a zero-based ``rank``."""
    return f"""
        SELECT query_id,
               (row_number() OVER (PARTITION BY query_id ORDER BY {order_by}) - 1)::INTEGER AS rank,
               * EXCLUDE (query_id)
        FROM ({scores_sql}) QUALIFY rank < {k}
    """


def embedded(source_sql: str, precision: str = "FLOAT", width: int = 768) -> str:
    """Build a query that adds a feature-hashed ``vector`` for the source's ``text`` column."""
    return f"""
        WITH to_embed AS MATERIALIZED ({source_sql}),
        tokens AS (
            SELECT md5(text) AS text_key,
                   unnest(regexp_extract_all(lower(text), '[^[:space:]]+')) AS token
            FROM (SELECT DISTINCT text FROM to_embed)
        ),
        counts AS (
            SELECT text_key, ('0x' || md5(token)[:8])::BIGINT % {width} AS component,
                   count(*) AS n
            FROM tokens GROUP BY ALL
        ),
        vectors AS (
            SELECT text_key,
                   list((coalesce(n, 0) / norm)::{precision} ORDER BY component) AS vector
            FROM (
                SELECT text_key, sqrt(sum(n * n)) AS norm, unnest(range({width})) AS component
                FROM counts GROUP BY text_key
            ) LEFT JOIN counts USING (text_key, component)
            GROUP BY text_key
        )
        SELECT to_embed.*, vector FROM to_embed LEFT JOIN vectors ON text_key = md5(text)
    """


def chunk_text_sql(source_sql: str, size: int, overlap: int = 0) -> str:
    """Build a query that splits ``text`` into one row per chunk, numbered by ``chunk_no``.

    Oversized text is split on successively finer separators, with null sentinels marking the
    boundaries of each group of splits. The splits in each group are then greedily merged into chunks.
    """
    splits = "[text]"
    for separator in ("chr(10) || chr(10)", "chr(10)", "' '", None):
        split_expr = "regexp_extract_all(p, '(?s).')"
        if separator:
            prepend_separator = f"lambda s, i: if(i = 1, s, {separator} || s)"
            split_expr = (
                f"list_transform(string_split(p, {separator}), {prepend_separator})"
            )
        split_oversized = (
            f"lambda p: if(length(p) > {size}, [NULL] || {split_expr} || [NULL], [p])"
        )
        splits = f"flatten(list_transform({splits}, {split_oversized}))"
    return f"""
        WITH RECURSIVE to_chunk AS MATERIALIZED (
            SELECT row_number() OVER () AS text_no, * FROM ({source_sql})
        ),
        fenced AS (
            SELECT text_no, piece, place,
                   lead(piece) OVER (PARTITION BY text_no ORDER BY place) AS next_piece,
                   lag(piece) OVER (PARTITION BY text_no ORDER BY place) IS NULL AS starts_run
            FROM (
                SELECT text_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
                FROM (SELECT text_no, {splits} AS pieces FROM to_chunk)
            )
        ),
        packed AS (
            SELECT text_no, place, [piece] AS held, next_piece
            FROM fenced WHERE starts_run AND piece IS NOT NULL
            UNION ALL
            SELECT f.text_no, f.place,
                   CASE WHEN length(array_to_string(held, '') || piece) <= {size} THEN held
                        ELSE list_filter(held, lambda x, i: length(array_to_string(held[i:], ''))
                                               <= least({overlap}, {size} - length(piece)))
                   END || [piece],
                   f.next_piece
            FROM packed p JOIN fenced f ON f.text_no = p.text_no AND f.place = p.place + 1
            WHERE piece IS NOT NULL
        ),
        closed AS (
            SELECT text_no, place, {trim_sql("array_to_string(held, '')")} AS chunk
            FROM packed
            WHERE coalesce(length(array_to_string(held, '') || next_piece) > {size}, true)
        )
        SELECT to_chunk.* EXCLUDE (text_no, text),
               (row_number() OVER (PARTITION BY text_no ORDER BY place) - 1)::INTEGER AS chunk_no,
               chunk AS text
        FROM closed JOIN to_chunk USING (text_no) WHERE chunk <> ''
    """
