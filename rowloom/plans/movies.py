"""Reports that join the movie catalogue with its ratings and external IDs.

Ratings can be heavily skewed towards one movie, so every report aggregates them per movie before
joining. Only the denormalized export joins individual ratings, and it salts the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.numeric import is_finite
from rowloom.functions.text import fill_template
from rowloom.functions.titles import first_parenthesis_year, genre_list, trailing_year
from rowloom.operators.joins import join_dimension
from rowloom.operators.ordering import top_per_group
from rowloom.plans.inputs import load_catalogue
from rowloom.session import run_concurrently
from rowloom.sources.csv_files import (
    MALFORMED,
    get_malformed_records,
    read_records,
    get_well_formed_records,
)
from rowloom.sources.quarantine import quarantine_rows
from rowloom.sources.scratch import materialize, scratch_path
from rowloom.sources.tables import (
    literal_table,
    load_table,
    log_preview,
    replace_parquet,
)

# Schemas of the three CSV inputs, and the header aliases for their columns.
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
LINKS_SCHEMA = "movie_id bigint, imdb_id string, tmdb_id bigint"
HEADER_ALIASES = {
    "userId": "user_id",
    "movieId": "movie_id",
    "imdbId": "imdb_id",
    "tmdbId": "tmdb_id",
    "timestamp": "rated_at",
}

# Genres listed in the catalogue's documentation.
DOCUMENTED_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
    "(no genres listed)",
)
RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]
RELEASED_AFTER = 2000

# URL templates for a movie's three IDs.
MOVIE_URL = "https://films.example/movies/{}"
IMDB_URL = "https://titles.example/title/tt{}/"
TMDB_URL = "https://archive.example/movie/{}"


def aggregate_rating_totals(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute ``n_ratings`` and their ``total`` per rated movie, ignoring null ratings."""
    aggregates = F.count("rating").alias("n_ratings"), F.sum("rating").alias("total")
    return ratings.groupBy("movie_id", *extra_keys).agg(*aggregates)


def sum_weighted_totals(weight: Column | int = 1) -> list[Column]:
    """Return expressions that sum ``aggregate_rating_totals`` rows, multiplied by ``weight``."""
    return [F.sum(F.col(name) * weight).alias(name) for name in ("n_ratings", "total")]


def mean_rating() -> Column:
    """Return ``total / n_ratings`` as ``avg_rating``, or null if there are no ratings."""
    return F.try_divide("total", "n_ratings").alias("avg_rating")


def get_recent_linked_movies(
    movies: DataFrame, links: DataFrame, after_year: int
) -> DataFrame:
    """Return ``(movie_id, genres, n_links)`` for linked movies released after ``after_year``."""
    recent = movies.filter(first_parenthesis_year(F.col("title")) > after_year)
    link_counts = links.groupBy("movie_id").agg(F.count("*").alias("n_links"))
    return recent.select("movie_id", "genres").join(link_counts, "movie_id")


def aggregate_genre_totals(ratings: DataFrame, linked_movies: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``total`` per genre combination (the unsplit ``genres`` string).

    A rating counts once per link row of its movie, as it would in a row-level three-way join.
    """
    return _sum_totals_by_genres(aggregate_rating_totals(ratings), linked_movies)


def _sum_totals_by_genres(
    movie_totals: DataFrame, linked_movies: DataFrame
) -> DataFrame:
    rated_movies = movie_totals.join(linked_movies, "movie_id")
    return rated_movies.groupBy("genres").agg(
        *sum_weighted_totals(weight=F.col("n_links"))
    )


def genre_ratings(
    movies: DataFrame,
    ratings: DataFrame,
    links: DataFrame,
    after_year: int = RELEASED_AFTER,
) -> DataFrame:
    """Compute the mean rating per genre combination for movies released after ``after_year``."""
    totals = aggregate_genre_totals(
        ratings, get_recent_linked_movies(movies, links, after_year)
    )
    return totals.select("genres", mean_rating())


def run_genre_ratings_etl(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    links_path: str,
    output_path: str,
    *,
    after_year: int = RELEASED_AFTER,
) -> DataFrame:
    """Compute ``genre_ratings`` from three CSV inputs, write it as Parquet and return the result.

    Columns are resolved by header name, and malformed records are quarantined.
    """
    movies, links, movie_totals = run_concurrently(
        spark,
        partial(
            _read_catalogue_csv, spark, movies_path, MOVIES_SCHEMA, "malformed-movies"
        ),
        partial(
            _read_catalogue_csv, spark, links_path, LINKS_SCHEMA, "malformed-links"
        ),
        partial(_aggregate_ratings_csv, spark, ratings_path),
    )
    totals = _sum_totals_by_genres(
        movie_totals, get_recent_linked_movies(movies, links, after_year)
    )
    result = replace_parquet(totals.select("genres", mean_rating()), output_path)
    log_preview("Mean rating by genres", result, 100)
    return result


def _read_catalogue_csv(
    spark: SparkSession, path: str, schema: str, label: str
) -> DataFrame:
    records = read_records(spark, path, schema, aliases=HEADER_ALIASES)
    quarantine_rows(get_malformed_records(records), label)
    return get_well_formed_records(records)


def _aggregate_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Materialize per-movie rating totals, rescanning the files only if a record is malformed."""
    # Ratings have no text fields, so files of any size can be split at line boundaries.
    records = read_records(
        spark, path, RATINGS_SCHEMA, aliases=HEADER_ALIASES, multiline=False
    )
    flagged = records.withColumn("is_malformed", F.isnotnull(MALFORMED))
    totals = materialize(
        aggregate_rating_totals(flagged, "is_malformed"), "film-totals"
    )
    if not totals.filter("is_malformed").isEmpty():
        quarantine_rows(get_malformed_records(records), "malformed-ratings")
    return totals.filter("NOT is_malformed")


def enrich_ratings(
    movies: DataFrame, ratings: DataFrame, links: DataFrame
) -> DataFrame:
    """Join each rating to its movie's title, genres, year and external IDs, once per link row."""
    movies_with_year = movies.withColumn(
        "release_year", first_parenthesis_year(F.col("title"))
    )
    return join_dimension(ratings, movies_with_year.join(links, "movie_id"), "movie_id")


def validate_movie_data(
    movies: DataFrame, ratings: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``(check_name, n_checked, n_failed)`` for nine checks, scanning each table once."""
    is_valid_rating = F.coalesce(F.col("rating").isin(RATING_SCALE), F.lit(False))
    movie_user_counts = ratings.groupBy("movie_id", "user_id").agg(
        F.count("*").alias("ratings"),
        F.count_if(~is_valid_rating).alias("off_scale"),
        F.count_if(F.coalesce("rated_at", F.lit(0)) <= 0).alias("timeless"),
        F.lit(1).alias("pairs"),
    )
    missing_year = trailing_year(F.col("title")).isNull().cast("int").alias("yearless")
    counters = _union_by_name(
        movie_user_counts.drop("user_id"),
        movies.select("movie_id", F.lit(1).alias("movies"), missing_year),
        links.select("movie_id", F.lit(1).alias("links")),
    )
    counter_names = counters.drop("movie_id").columns
    movie_counts = counters.groupBy("movie_id").agg(
        *[_sum_or_zero(name).alias(name) for name in counter_names]
    )

    # Check name -> (row counter of the checked table, SQL expression for failed rows per movie).
    checks = {
        "rating_off_scale": ("ratings", "off_scale"),
        "rating_without_time": ("ratings", "timeless"),
        "rating_unknown_movie": ("ratings", "if(movies = 0, ratings, 0)"),
        "rating_repeated_pair": ("ratings", "ratings - pairs"),
        "movie_without_year": ("movies", "yearless"),
        "movie_without_link": ("movies", "if(links = 0, movies, 0)"),
        "movie_without_rating": ("movies", "if(ratings = 0, movies, 0)"),
        "link_unknown_movie": ("links", "if(movies = 0, links, 0)"),
        "link_repeated_movie": ("links", "greatest(links - 1, 0)"),
    }
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            _sum_or_zero(checked_expr).alias("n_checked"),
            _sum_or_zero(failed_expr).alias("n_failed"),
        )
        for name, (checked_expr, failed_expr) in checks.items()
    ]
    return movie_counts.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _sum_or_zero(expression: str) -> Column:
    return F.expr(f"coalesce(sum({expression}), 0)")


def _aggregate_finite_ratings(ratings: DataFrame) -> DataFrame:
    return aggregate_rating_totals(ratings.filter(is_finite(F.col("rating"))))


def _explode_genres(movies: DataFrame) -> DataFrame:
    return movies.withColumn("genre", F.explode(genre_list(F.col("genres"))))


def aggregate_ratings_by_genre(
    movies: DataFrame,
    ratings: DataFrame,
    links: DataFrame,
    after_year: int = RELEASED_AFTER,
) -> DataFrame:
    """Average finite ratings per genre for linked movies with a trailing year > ``after_year``."""
    recent = movies.filter(trailing_year(F.col("title")) > after_year)
    rated_movies = _aggregate_finite_ratings(ratings).join(
        recent.join(links, "movie_id", "left_semi"), "movie_id"
    )
    return (
        _explode_genres(rated_movies)
        .groupBy("genre")
        .agg(F.count("*").alias("n_movies"), *sum_weighted_totals())
        .select("genre", "n_movies", "n_ratings", mean_rating())
    )


def get_top_movies_by_genre(
    movies: DataFrame, ratings: DataFrame, n_movies: int = 20, min_ratings: int = 20
) -> DataFrame:
    """Return the top-rated movies per genre that have at least ``min_ratings`` finite ratings."""
    totals = _aggregate_finite_ratings(ratings).filter(
        F.col("n_ratings") >= min_ratings
    )
    rated_movies = totals.select("*", mean_rating()).join(movies, "movie_id")
    order = [F.desc("avg_rating"), "movie_id"]
    top_movies = top_per_group(
        _explode_genres(rated_movies), ["genre"], order, n_movies
    )
    return top_movies.select(
        "genre", "rank", "movie_id", "title", "n_ratings", "avg_rating"
    )


def compare_year_rules(movies: DataFrame) -> DataFrame:
    """Parse each title's year from its first and trailing parentheses and flag if they agree."""
    years = movies.select(
        "movie_id",
        first_parenthesis_year(F.col("title")).alias("first_year"),
        trailing_year(F.col("title")).alias("trailing_year"),
    )
    return years.withColumn(
        "agree", F.col("first_year").eqNullSafe(F.col("trailing_year"))
    )


def check_genres(
    movies: DataFrame, documented_genres: Sequence[str] = DOCUMENTED_GENRES
) -> DataFrame:
    """Return every documented or observed genre with its movie count."""
    observed_genres = _explode_genres(movies).select("genre", "movie_id")
    return (
        _union_by_name(
            observed_genres,
            literal_table(movies.sparkSession, {"genre": documented_genres}),
        )
        .groupBy("genre")
        .agg(
            F.bool_or(F.isnull("movie_id")).alias("documented"),
            F.count("movie_id").alias("n_movies"),
            F.min("movie_id").alias("first_movie_id"),
        )
    )


def build_link_urls(links: DataFrame) -> DataFrame:
    """Build the URLs for each distinct link row, preserving leading zeros in external IDs."""
    return links.dropDuplicates(["movie_id", "imdb_id", "tmdb_id"]).select(
        "movie_id",
        fill_template(MOVIE_URL, F.col("movie_id")).alias("movie_url"),
        fill_template(IMDB_URL, F.col("imdb_id")).alias("imdb_url"),
        fill_template(TMDB_URL, F.col("tmdb_id")).alias("tmdb_url"),
    )


def genre_combination_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per genre combination for post-2000 movies in the input tables."""
    return genre_ratings(*load_catalogue(spark, data_dir))


def single_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per individual genre for movies released after 2000."""
    return aggregate_ratings_by_genre(*load_catalogue(spark, data_dir))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated movies per genre, among those with at least 20 ratings."""
    movies, ratings = (
        load_table(spark, data_dir, name) for name in ("movies", "ratings")
    )
    return get_top_movies_by_genre(movies, ratings)


def ratings_enriched_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ratings joined with movie data as a denormalized Parquet dataset and return it."""
    enriched = enrich_ratings(*load_catalogue(spark, data_dir))
    return replace_parquet(enriched, scratch_path(spark, "enriched-ratings"))


def movie_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate the documented rules, or that the joins would drop or duplicate."""
    return validate_movie_data(*load_catalogue(spark, data_dir))


def movie_year_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's year with both rules to show where the first-parenthesis rule fails."""
    return compare_year_rules(load_table(spark, data_dir, "movies"))


def genre_vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the genres used in the catalogue with the documented ones."""
    return check_genres(load_table(spark, data_dir, "movies"))


def movie_link_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's URLs from its internal and external IDs."""
    return build_link_urls(load_table(spark, data_dir, "movie_links"))
