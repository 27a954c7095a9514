"""Statistics and exports for the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowloom.functions.numeric import is_finite, nan_to_null, population_std
from rowloom.operators.joins import join_dimension
from rowloom.operators.ordering import sort_evenly
from rowloom.plans.movies import RATINGS_SCHEMA
from rowloom.sources.csv_files import read_csv, write_csv
from rowloom.sources.scratch import scratch_path
from rowloom.sources.tables import load_table

# The header of a ratings CSV file.
RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")


def export_active_users(
    ratings: DataFrame, output_path: str, min_movies: int = 20
) -> DataFrame:
    """Write all ratings from users who rated at least ``min_movies`` distinct movies to CSV.

    Returns the written rows. The output is sorted by user, then movie, when read in filename order.
    """
    movie_counts = ratings.groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("n_movies")
    )
    active_users = movie_counts.filter(F.col("n_movies") >= min_movies).select(
        "user_id"
    )
    active_ratings = join_dimension(ratings, active_users, "user_id", "left_semi")
    output = active_ratings.select("user_id", "movie_id", "rating", "rated_at")
    write_csv(
        sort_evenly(output, ["user_id", "movie_id"]).toDF(*RATINGS_HEADER), output_path
    )
    return read_csv(ratings.sparkSession, output_path, RATINGS_SCHEMA, multiline=False)


def compute_user_stats(ratings: DataFrame) -> DataFrame:
    """Compute the row count, distinct movie count and mean of finite ratings per user."""
    return ratings.groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg(F.when(is_finite(F.col("rating")), F.col("rating"))).alias("avg_rating"),
    )


def compute_movie_stats(ratings: DataFrame) -> DataFrame:
    """Compute summary statistics of finite ratings per movie.

    The distinct count also partitions by user, which reduces skew from popular movies.
    """
    finite_ratings = ratings.filter(is_finite(F.col("rating")))
    return finite_ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
        population_std(F.col("rating")).alias("std_rating"),
    )


def compute_overall_stats(ratings: DataFrame) -> DataFrame:
    """Aggregate all ratings into one row. Nulls and NaNs count in ``n_rows``, not ``n_ratings``."""
    rating = nan_to_null(F.col("rating"))
    totals = ratings.agg(
        F.count("*").alias("n_rows"),
        F.count(rating).alias("n_ratings"),
        F.sum(rating).alias("total"),
        F.avg(rating).alias("average"),
        population_std(rating).alias("std"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    # Two distinct counts in one aggregate would triple every row, so each scans its own column.
    distinct_counts = [
        ratings.select(key).distinct().agg(F.count("*")).scalar().alias(name)
        for name, key in (("n_users", "user_id"), ("n_movies", "movie_id"))
    ]
    return totals.select("n_rows", *distinct_counts, *totals.columns[1:])


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings from users who rated at least 20 movies and summarise the output per user."""
    ratings = load_table(spark, data_dir, "ratings")
    return compute_user_stats(
        export_active_users(ratings, scratch_path(spark, "active-users"))
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating and user counts, mean and population standard deviation per rated movie."""
    return compute_movie_stats(load_table(spark, data_dir, "ratings"))


def rating_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, mean, population standard deviation and time range of all ratings."""
    return compute_overall_stats(load_table(spark, data_dir, "ratings"))
