"""Commands that load, index and search vectors."""

from __future__ import annotations

from pyspark.sql import SparkSession

from rowloom.cli.options import Arguments, Commands
from rowloom.inference.models import HASHING_MODEL
from rowloom.plans import pages, vectors
from rowloom.plans.indexes import index_vector_folder
from rowloom.plans.inputs import QUESTION_VECTOR_DIM
from rowloom.plans.search_texts import embed_searches
from rowloom.similarity.exact import prepare_queries
from rowloom.similarity.index import LEAF_SIZE, IndexStore, SearchSettings
from rowloom.sources.tables import replace_parquet
from rowloom.sources.vector_lines import check_vector_folder
from rowloom.sources.vector_store import VectorStore


def load_vectors(spark: SparkSession, args: Arguments) -> None:
    """Load the latest vector per id from a JSON Lines folder and quarantine invalid lines."""
    checked_lines = check_vector_folder(spark, args.folder, args.width)
    accepted, rejected = vectors.load_vectors(checked_lines, args.output)
    print(f"{accepted.count()} vectors loaded, {rejected.count()} lines rejected")


def build_index(spark: SparkSession, args: Arguments) -> None:
    """Build a named index from a JSON Lines folder."""
    store = IndexStore(spark, args.store)
    options = {"width": args.width, "leaf_size": args.leaf_size}
    index_vector_folder(
        spark, args.folder, store, args.name, args.quarantine, **options
    )


def search_index(spark: SparkSession, args: Arguments) -> None:
    """Search a named index with (query_id, vector) or (query_id, text) rows."""
    index = IndexStore(spark, args.store).open(args.name)
    raw_queries = spark.read.parquet(args.queries)
    if "vector" in raw_queries.columns:
        queries = prepare_queries(raw_queries, "vector", index.width)
    elif args.model.width == index.width:
        queries = embed_searches(raw_queries, args.model, args.quota)
    else:
        raise ValueError(
            f"The index has width {index.width}, but the model {args.model.width}"
        )
    settings = SearchSettings(
        args.neighbors, args.probe_percent, args.shortlist or None
    )
    replace_parquet(index.search(queries, settings), args.output)


def list_indexes(spark: SparkSession, args: Arguments) -> None:
    """Print the name, dimension and vector count of every stored index."""
    store = IndexStore(spark, args.store)
    for index in map(store.open, store.names()):
        print(index.name, index.width, index.count, sep="\t")


def drop_index(spark: SparkSession, args: Arguments) -> None:
    """Drop an index and print the folders that can then be deleted."""
    for folder in IndexStore(spark, args.store).drop(args.name):
        print(folder)


def retrieve(spark: SparkSession, args: Arguments) -> None:
    """Store passages from downloaded pages and retrieve the nearest for (query_id, text) rows."""
    fetched_pages = spark.read.parquet(args.pages)
    queries = spark.read.parquet(args.queries)
    store = VectorStore(spark, args.store)
    options = {"model": args.model, "quota": args.quota}
    results = pages.retrieve_passages(
        fetched_pages, queries, store, args.name, **options
    )
    replace_parquet(results, args.output)


def add_pages(spark: SparkSession, args: Arguments) -> None:
    """Add passages from downloaded pages to a named table, creating it if it does not exist."""
    store = VectorStore(spark, args.store)
    options = {"model": args.model, "quota": args.quota}
    if not store.table(args.name).exists():
        pages.create_page_table(store, args.name, **options)
    pages.add_pages(spark.read.parquet(args.pages), store, args.name, **options)


def ask(spark: SparkSession, args: Arguments) -> None:
    """Search a named table for the nearest neighbors of (query_id, text) rows."""
    store = VectorStore(spark, args.store)
    options = {"model": args.model, "quota": args.quota}
    queries = spark.read.parquet(args.queries)
    results = pages.search_vector_table(
        queries, store, args.name, key=args.key, **options
    )
    replace_parquet(results, args.output)


def switch_model(spark: SparkSession, args: Arguments) -> None:
    """Re-embed a named table's texts with another model and print the new vector dimension."""
    store = VectorStore(spark, args.store)
    print(vectors.switch_model(store, args.name, args.model, args.quota).width)


def register(commands: Commands) -> None:
    add_option = commands.add(load_vectors, "folder", "output").add_argument
    add_option("--width", type=int, default=QUESTION_VECTOR_DIM)

    add_option = commands.add(
        build_index, "folder", "store", "name", "quarantine"
    ).add_argument
    add_option("--width", type=int, default=QUESTION_VECTOR_DIM)
    add_option("--leaf-size", type=int, default=LEAF_SIZE)

    command = commands.add(
        search_index, "store", "name", "queries", "output", model=HASHING_MODEL
    )
    add_option = command.add_argument
    defaults = SearchSettings()
    add_option("--neighbors", type=int, default=defaults.n_neighbors)
    add_option("--probe-percent", type=float, default=defaults.probe_percent)
    add_option(
        "--shortlist", type=int, default=defaults.shortlist, help="0 scores all exactly"
    )

    commands.add(list_indexes, "store")
    commands.add(drop_index, "store", "name")
    commands.add(
        retrieve, "pages", "queries", "store", "name", "output", model=HASHING_MODEL
    )
    commands.add(add_pages, "pages", "store", "name", model=HASHING_MODEL)
    command = commands.add(
        ask, "store", "name", "queries", "output", model=HASHING_MODEL
    )
    command.add_argument("--key", default="id", help="the table's unique column")
    commands.add(switch_model, "store", "name", model=vectors.SUCCESSOR_MODEL)
