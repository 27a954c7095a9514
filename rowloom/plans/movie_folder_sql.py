"""DuckDB SQL equivalent of the ``movie_folder`` plan."""

from rowloom.plans.deliveries_sql import CSV_RECORDS


def _header_has_columns(*names: str) -> str:
    return " AND ".join(
        f"len(list_filter(h.fields, lambda f: f = '{name}')) = 1" for name in names
    )


def _field_by_name(name: str) -> str:
    return f"nullif(r.fields[list_position(h.fields, '{name}')], '')"


def _latest_per_movie(kind: str) -> str:
    return f"""
        SELECT * FROM accepted WHERE kind = '{kind}'
        QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
    """


MOVIE_FOLDER_LOAD = f"""
    WITH records AS ({CSV_RECORDS}),
    bound AS (
        SELECT r.file_name, r.line_no,
               CASE WHEN {_header_has_columns("movieId", "title", "genres")} THEN 'films'
                    WHEN {_header_has_columns("movieId", "imdbId", "tmdbId")} THEN 'links'
                    WHEN {_header_has_columns("userId", "movieId", "rating")} THEN 'ratings' END AS kind,
               {_field_by_name("movieId")} AS movie, {_field_by_name("userId")} AS rater,
               {_field_by_name("rating")} AS stars,
               {_field_by_name("title")} AS title, {_field_by_name("genres")} AS genres,
               {_field_by_name("imdbId")} AS imdb_id, {_field_by_name("tmdbId")} AS tmdb_id
        FROM records h JOIN records r ON r.file_name = h.file_name
        WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) = len(h.fields)
    ),
    accepted AS (
        SELECT *, TRY_CAST(movie AS BIGINT) AS movie_id FROM bound
        WHERE kind IS NOT NULL AND regexp_full_match(movie, '[0-9]{{1,18}}')
          AND (kind <> 'ratings' OR regexp_full_match(rater, '[0-9]{{1,18}}')
                                AND regexp_full_match(stars, '[0-9]+([.][0-9]+)?'))
    ),
    rated AS (
        SELECT movie_id, count(*) FILTER (kind = 'ratings') AS n_ratings,
               count(DISTINCT TRY_CAST(rater AS BIGINT)) FILTER (kind = 'ratings') AS n_users,
               avg(TRY_CAST(stars AS DOUBLE)) FILTER (kind = 'ratings') AS avg_rating
        FROM accepted GROUP BY movie_id
    )
    SELECT movie_id, if(f.kind IS NULL, m.title, f.title) AS title,
           if(f.kind IS NULL, m.genres, f.genres) AS genres,
           l.imdb_id, l.tmdb_id, n_ratings, n_users, avg_rating
    FROM rated LEFT JOIN ({_latest_per_movie("films")}) f USING (movie_id)
    LEFT JOIN ({_latest_per_movie("links")}) l USING (movie_id) LEFT JOIN movies m USING (movie_id)
"""
