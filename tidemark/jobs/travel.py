"""Jobs over the position logs of travel devices (``device_positions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import tracks
from tidemark.session import use_utc
from tidemark.sources.tables import source_scan


def gps_track_cleaning_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All positions, the impossible ones corrected."""
    use_utc(spark)
    return tracks.clean_tracks(source_scan(spark, base_dir, "device_positions"))


def travel_route_flows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between grid squares along the cleaned tracks."""
    return tracks.route_flows(gps_track_cleaning_job(spark, base_dir))
