"""Route graph construction and airport centrality (PageRank) features."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.pagerank import pagerank, pagerank_history
from riskframe.operators.selection import leaders
from riskframe.plans.cleaning.flights import (
    build_clean_flights,
    deduplicate_flights,
    filter_flown,
    filter_train_split,
    training_flights,
)
from riskframe.plans.run import Run
from riskframe.sources.parquet import keep
from riskframe.sources.schemas import DOUBLE, STRING, build_schema

PAGERANK_SCHEMA = build_schema(airport=STRING, pagerank_score=DOUBLE)

TRACED_ITERATIONS = 30
TOP_AIRPORTS = 50

# Round scores before ranking so that floating-point error from summation order does not break ties.
_SCORE_DECIMALS = 12


def build_route_graph(flights: DataFrame, per: str | None = None) -> DataFrame:
    """Build route edges weighted by flight count, optionally with one graph for each value of the column ``per``."""
    graph_id = F.col(per) if per else F.lit("all")
    routes = flights.groupBy(
        graph_id.alias("graph"),
        F.col("origin").alias("src"),
        F.col("dest").alias("dst"),
    )
    return routes.agg(F.count("*").alias("weight"))


def _compute_airport_scores(run: Run, edges: DataFrame) -> DataFrame:
    scores = pagerank(edges, run.settings.pagerank_iterations)
    return scores.withColumnsRenamed({"node": "airport", "score": "pagerank_score"})


def _count_departures(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("airport")).agg(
        F.sum("weight").alias("departures")
    )


def get_or_build_pagerank(run: Run, flights: DataFrame) -> DataFrame:
    """Load the ``airport_pagerank`` stage, or build it from the train split of all clean flights."""

    def build() -> DataFrame:
        return _compute_airport_scores(
            run, build_route_graph(filter_train_split(flights, run.settings.test_year))
        )

    return run.stage(
        "airport_pagerank",
        PAGERANK_SCHEMA,
        build,
        settings=["test_year", "pagerank_iterations"],
    )


def airport_pagerank(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Write each airport's PageRank over the training flights, with routes weighted by flight count."""
    run = Run(spark, input_dir, rebuild={"airport_pagerank"}, **options)
    return get_or_build_pagerank(run, build_clean_flights(run))


def carrier_pagerank(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Compute airport PageRank within each carrier's route network."""
    run = Run(spark, input_dir, **options)
    scores = _compute_airport_scores(
        run, build_route_graph(training_flights(run), per="op_carrier")
    )
    return scores.selectExpr("graph AS op_carrier", "airport", "pagerank_score")


def top_pagerank_airports(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Return the top 50 origin airports by PageRank, with their departure counts."""
    run = Run(spark, input_dir, **options)
    edges = keep(build_route_graph(training_flights(run)), "routes")
    origins = _compute_airport_scores(run, edges).join(
        _count_departures(edges), "airport"
    )
    top_airports = leaders(
        origins,
        [F.round("pagerank_score", _SCORE_DECIMALS).desc(), F.col("airport")],
        TOP_AIRPORTS,
    )
    return top_airports.selectExpr(
        "place", "airport", "pagerank_score", "departures AS flights"
    )


def pagerank_convergence(
    spark: SparkSession, input_dir: str, **options: Any
) -> DataFrame:
    """Trace 30 PageRank iterations over all flights before the test year, and write the final scores.

    Flights whose times cannot be converted to UTC are included, so the job depends only on the flights table.
    """
    run = Run(spark, input_dir, **options)
    train_flights = filter_flown(run.raw("flights")).filter(
        F.col("year") < run.settings.test_year
    )
    history = pagerank_history(
        build_route_graph(deduplicate_flights(train_flights, "dest")), TRACED_ITERATIONS
    )
    trace = history.selectExpr(
        "iteration", "node AS airport", "score AS pagerank_score", "dangling_mass"
    )
    run.write(
        "converged_pagerank",
        trace.filter(F.col("iteration") == TRACED_ITERATIONS).select(
            *PAGERANK_SCHEMA.names
        ),
    )
    return trace


def route_edges(spark: SparkSession, input_dir: str, **options: Any) -> DataFrame:
    """Return weighted route edges for the training years, flagging dangling destinations (no departures)."""
    edges = keep(
        build_route_graph(training_flights(Run(spark, input_dir, **options))), "routes"
    )
    departures = _count_departures(edges)
    return (
        edges.join(departures.toDF("src", "from_origin"), "src")
        .join(departures.toDF("dst", "from_dest"), "dst", "left")
        .selectExpr(
            "src AS origin",
            "dst AS dest",
            "weight AS flights",
            "weight / from_origin AS out_share",
            "from_dest IS NULL AS dest_is_dangling",
        )
    )
