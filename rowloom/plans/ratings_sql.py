"""DuckDB reference queries for ``ratings``."""

ACTIVE_USER_RATINGS = """
    SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
           avg(rating) FILTER (isfinite(rating)) AS avg_rating
    FROM ratings GROUP BY user_id HAVING n_movies >= 20
"""

MOVIE_RATING_STATS = """
    SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           avg(rating) AS avg_rating, stddev_pop(rating) AS std_rating
    FROM ratings WHERE isfinite(rating) GROUP BY movie_id
"""

RATING_SUMMARY_STATS = """
    SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, count(value) AS n_ratings, sum(value) AS total,
           avg(value) AS average, stddev_pop(value) AS std,
           min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
    FROM (SELECT *, if(isnan(rating), NULL, rating) AS value FROM ratings)
"""
