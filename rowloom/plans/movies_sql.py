"""DuckDB SQL equivalents of the ``movies`` plans."""

from rowloom.plans.movies import DOCUMENTED_GENRES
from rowloom.plans.shared_sql import as_int

FIRST_YEAR = as_int("regexp_extract(title, '^[^(]*[(]([^()]*)', 1)")
_TRAILING_YEAR = as_int("regexp_extract(title, '[(]([0-9]{4})[)] *$', 1)")
_MOVIE_GENRES = """
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> ''
"""
_DOCUMENTED = ", ".join(f"$${genre}$$" for genre in DOCUMENTED_GENRES)

RATINGS_ENRICHED_EXPORT = f"""
    SELECT movie_id, user_id, rating, rated_at, title, genres, {FIRST_YEAR} AS release_year,
           imdb_id, tmdb_id
    FROM ratings JOIN movies USING (movie_id) JOIN movie_links USING (movie_id)
"""

GENRE_COMBINATION_RATINGS = f"""
    SELECT genres, avg(rating) AS avg_rating
    FROM ({RATINGS_ENRICHED_EXPORT}) WHERE release_year > 2000 GROUP BY genres
"""

SINGLE_GENRE_RATINGS = f"""
    SELECT genre, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings,
           avg(rating) AS avg_rating
    FROM ratings JOIN movies USING (movie_id) JOIN ({_MOVIE_GENRES}) USING (movie_id)
    WHERE isfinite(rating) AND {_TRAILING_YEAR} > 2000
      AND movie_id IN (SELECT movie_id FROM movie_links)
    GROUP BY genre
"""

TOP_MOVIES_PER_GENRE = f"""
    SELECT genre,
           (row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id) - 1)::INTEGER
               AS rank,
           movie_id, title, n_ratings, avg_rating
    FROM (
        SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
        FROM ratings WHERE isfinite(rating) GROUP BY movie_id HAVING count(*) >= 20
    ) JOIN movies USING (movie_id) JOIN ({_MOVIE_GENRES}) USING (movie_id)
    QUALIFY rank < 20
"""

MOVIE_DATA_VALIDATION = f"""
    SELECT 'rating_off_scale' AS check_name, count(*) AS n_checked,
           count(*) FILTER (rating IS NULL OR rating * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10))
               AS n_failed
    FROM ratings
    UNION ALL SELECT 'rating_without_time', count(*),
        count(*) FILTER (rated_at IS NULL OR rated_at <= 0) FROM ratings
    UNION ALL SELECT 'rating_unknown_movie', count(*),
        count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) FROM ratings
    UNION ALL SELECT 'rating_repeated_pair', count(*),
        count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
    UNION ALL SELECT 'movie_without_year', count(*),
        count(*) FILTER ({_TRAILING_YEAR} IS NULL) FROM movies
    UNION ALL SELECT 'movie_without_link', count(*),
        count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movie_links)) FROM movies
    UNION ALL SELECT 'movie_without_rating', count(*),
        count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM ratings)) FROM movies
    UNION ALL SELECT 'link_unknown_movie', count(*),
        count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) FROM movie_links
    UNION ALL SELECT 'link_repeated_movie', count(*),
        count(*) - count(DISTINCT movie_id) FROM movie_links
"""

MOVIE_YEAR_EXTRACT = f"""
    SELECT movie_id, {FIRST_YEAR} AS first_year, {_TRAILING_YEAR} AS trailing_year,
           first_year IS NOT DISTINCT FROM trailing_year AS agree
    FROM movies
"""

GENRE_VOCABULARY_CHECK = f"""
    SELECT genre, genre IN ({_DOCUMENTED}) AS documented, count(movie_id) AS n_movies,
           min(movie_id) AS first_movie_id
    FROM ({_MOVIE_GENRES}) FULL JOIN (SELECT unnest([{_DOCUMENTED}]) AS genre) USING (genre)
    GROUP BY genre
"""

MOVIE_LINK_URLS = """
    SELECT movie_id,
           'https://films.example/movies/' || movie_id AS movie_url,
           'https://titles.example/title/tt' || imdb_id || '/' AS imdb_url,
           'https://archive.example/movie/' || tmdb_id AS tmdb_url
    FROM (SELECT DISTINCT * FROM movie_links)
"""
