"""Ad hoc SQL queries over the materialized stages."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.cleaning.airports import get_or_build_airport_stations
from riskframe.plans.cleaning.flights import get_or_build_clean_flights
from riskframe.plans.features.assembly import (
    get_features_for_split,
    get_or_build_features,
)
from riskframe.plans.run import Run
from riskframe.session import run_concurrently

# Reconciles clean flight and feature row counts by origin and year. Both sides are aggregated before the join.
ORIGIN_ROW_LOSS_SQL = """
WITH cleaned AS (SELECT origin, year, count(*) AS flights FROM clean_flights GROUP BY origin, year),
featured AS (
    SELECT
        origin,
        year,
        count(*) AS kept,
        count(*) - count(origin_forecast_trend) AS without_forecast,
        avg(mean_carrier_delay) AS avg_carrier_delay
    FROM (SELECT * FROM train_features UNION ALL SELECT * FROM test_features)
    GROUP BY origin, year
)
SELECT
    origin,
    year,
    station_id,
    flights,
    coalesce(kept, 0) AS feature_rows,
    flights - coalesce(kept, 0) AS lost_rows,
    coalesce(without_forecast, 0) AS no_forecast_rows,
    avg_carrier_delay
FROM cleaned
LEFT JOIN featured USING (origin, year)
LEFT JOIN airport_stations ON iata = origin AND is_primary
"""


def create_stage_views(run: Run) -> None:
    """Register each up-to-date stage in the output directory as a temporary view of the same name.

    Builds ``airport_stations``, ``clean_flights`` and ``features`` if they are missing. The ``features`` splits
    are also registered as ``train_features`` and ``test_features``.
    """
    run_concurrently(
        run.spark,
        [
            lambda: get_or_build_airport_stations(run),
            lambda: get_or_build_clean_flights(run),
            lambda: get_or_build_features(run),
        ],
    )
    for name in run.complete_stages():
        run.spark.read.parquet(run.path(name)).createOrReplaceTempView(name)
    for split in ("train", "test"):
        get_features_for_split(run, split).createOrReplaceTempView(f"{split}_features")


def sql_over_stages(
    spark: SparkSession,
    input_dir: str,
    statement: str = ORIGIN_ROW_LOSS_SQL,
    **options: Any,
) -> DataFrame:
    """Run a SQL query over the materialized stages. The default query reports dropped rows by origin and year."""
    create_stage_views(Run(spark, input_dir, **options))
    # Only queries are valid inside parentheses, so wrapping the statement prevents writes to a stage.
    return spark.sql(f"({statement.rstrip().removesuffix(';')}\n)")
