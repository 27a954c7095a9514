"""DuckDB SQL equivalents of the ``pages`` plans.

Named HTML entity decoding covers only the most common entities.
"""

from rowloom.plans.search_texts_sql import PRECISE_SEARCH_VECTORS
from rowloom.plans.shared_sql import (
    chunk_text_sql,
    embedded,
    top_k_sql,
    squared_distance,
    trim_sql,
)

_TAG_SUFFIX_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*>"""
_HIDDEN_CONTENT_PATTERN = "|".join(
    ["<!--.*?(?:-->|$)"]
    + [
        rf"<{n}(?:>|[\s/]{_TAG_SUFFIX_PATTERN}).*?(?:</{n}(?:>|[\s/][^>]*>)|$)"
        for n in ("script", "style")
    ]
)
_TAG_PATTERN = f"<[a-z/!]{_TAG_SUFFIX_PATTERN}"


def _decode_html_entities(text: str) -> str:
    return trim_sql(f"""array_to_string(list_transform(
        regexp_extract_all({text}, '&#?[0-9A-Za-z]+;|[^&]+|&'),
        lambda e: CASE
            WHEN regexp_full_match(e, '&#[0-9]+;') THEN chr(e[3:-2]::INTEGER)
            WHEN regexp_full_match(e, '&#x[0-9A-Fa-f]+;') THEN chr(('0' || e[3:-2])::INTEGER)
            ELSE CASE e WHEN '&amp;' THEN '&' WHEN '&lt;' THEN '<' WHEN '&gt;' THEN '>'
                        WHEN '&quot;' THEN '"' WHEN '&nbsp;' THEN chr(160)
                        WHEN '&copy;' THEN chr(169) WHEN '&middot;' THEN chr(183) ELSE e END
        END), '')""")


def page_documents_sql(pages_query: str) -> str:
    lang_pattern = r"""(?i)\slang\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))"""
    return rf"""
        WITH fetches AS ({pages_query}),
        tokens AS (
            SELECT fetch_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
            FROM (
                SELECT fetch_id,
                       regexp_extract_all(html, $re$(?is){_HIDDEN_CONTENT_PATTERN}|{_TAG_PATTERN}|[^<]+|<$re$) AS found
                FROM fetches
            )
        ),
        shown AS (
            SELECT *, regexp_full_match(token, $re$(?i){_TAG_PATTERN}$re$) AS is_tag,
                   if(is_tag, lower(regexp_extract(token, '^<(/?[^\s/>]*)', 1)), '') AS name
            FROM tokens WHERE NOT regexp_full_match(token, $re$(?is){_HIDDEN_CONTENT_PATTERN}$re$)
        ),
        opened AS (
            SELECT *, min(place) FILTER (name = 'title') OVER (PARTITION BY fetch_id) AS title_start
            FROM shown
        ),
        closed AS (
            SELECT *, min(place) FILTER (name = '/title' AND place > title_start)
                          OVER (PARTITION BY fetch_id) AS title_end
            FROM opened
        ),
        parts AS (
            SELECT fetch_id, min(title_start) IS NOT NULL AS has_title,
                   string_agg(token, '' ORDER BY place)
                       FILTER (place > title_start AND place < coalesce(title_end, place + 1))
                       AS raw_title,
                   arg_min(token, place) FILTER (name = 'html') AS html_tag,
                   string_agg(CASE WHEN name SIMILAR TO '/?(p|div|br|li|tr|pre|title|h[1-6])'
                                   THEN chr(10) WHEN NOT is_tag THEN token END, '' ORDER BY place)
                       AS raw_text
            FROM closed GROUP BY fetch_id
        )
        SELECT fetch_id, url,
               if(has_title, coalesce({_decode_html_entities("raw_title")}, ''), NULL) AS title,
               if(regexp_matches(html_tag, $re${lang_pattern}$re$),
                  regexp_replace(html_tag, $re$(?s).*?{lang_pattern}.*$re$, '\1\2\3'), NULL) AS lang,
               if(html IS NULL, NULL, coalesce({_decode_html_entities("raw_text")}, '')) AS text
        FROM fetches LEFT JOIN parts USING (fetch_id)
    """


def _passages_sql(pages_query: str) -> str:
    return chunk_text_sql(
        f"SELECT fetch_id, url, text FROM ({page_documents_sql(pages_query)})", 500
    )


_LATEST_FETCHES = """
    SELECT * FROM web_pages WHERE html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

CURRENT_PASSAGES = embedded(_passages_sql(_LATEST_FETCHES))

PAGE_TEXT_EXTRACT = page_documents_sql("SELECT * FROM web_pages")

PAGE_TITLE_CONTAINS = f"""
    SELECT fetch_id, url, title FROM ({PAGE_TEXT_EXTRACT}) WHERE contains(title, 'tutorial')
"""

PAGE_VECTOR_TABLE_LOAD = embedded(f"""
    SELECT fetch_id || ':' || chunk_no AS id, url, text
    FROM ({_passages_sql("SELECT * FROM web_pages")})
    UNION ALL SELECT '1', NULL, 'Hello World'
""")

_PASSAGE_DISTANCES = f"""
    SELECT query_id, fetch_id, chunk_no, url, text,
           round({squared_distance("embedding", "vector")}, 6) AS distance
    FROM ({embedded(_passages_sql(_LATEST_FETCHES), "DOUBLE")}), ({PRECISE_SEARCH_VECTORS})
"""

PAGE_PASSAGE_RETRIEVAL = top_k_sql(
    _PASSAGE_DISTANCES, "distance, fetch_id, chunk_no", 4
)

_TABLE_RECORDS = f"""
    SELECT fetch_id || ':' || chunk_no AS id, url, text,
           if(fetched_at < TIMESTAMP '2024-07-01', 1, 2) AS added_in
    FROM ({_passages_sql("SELECT * FROM web_pages")}) JOIN web_pages USING (fetch_id, url)
    UNION ALL SELECT '1', NULL, 'Hello World', 1
"""

PAGE_TABLE_ADD_AND_ASK = f"""
    WITH scored AS MATERIALIZED (
        SELECT query_id, id, url, text, added_in,
               round({squared_distance("embedding", "vector")}, 6) AS distance
        FROM ({embedded(_TABLE_RECORDS, "DOUBLE")}), ({PRECISE_SEARCH_VECTORS})
    )
    SELECT round_no, query_id,
           (row_number() OVER (PARTITION BY round_no, query_id ORDER BY distance, id) - 1)::INTEGER
               AS rank,
           id, url, text, distance, count(*) OVER (PARTITION BY round_no, query_id) AS n_table_rows
    FROM scored JOIN (VALUES (1), (2)) AS additions(round_no) ON added_in <= round_no
    QUALIFY rank < 4
"""
