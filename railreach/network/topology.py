"""Topology queries on the station graph, independent of service dates and times.

Calls are first aggregated to one row per pair of consecutive stations, so the edge table scales
with the size of the network rather than the number of trains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railreach.operators.graph import connected_components, pagerank, shortest_paths
from railreach.operators.joins import enrich
from railreach.operators.scratch import checkpointed
from railreach.timetable.calls import (
    build_itineraries,
    with_next_station,
    with_next_station_distance,
)
from railreach.timetable.rides import rides

NUM_ORIGINS = 10


def get_busiest_stations(call_counts: DataFrame, limit: int) -> DataFrame:
    """Return the top stations by total `nb_calls` as `origin`, breaking ties by `station_id`."""
    totals = call_counts.groupBy(F.col("station_id").alias("origin")).agg(
        F.sum("nb_calls").alias("nb_calls")
    )
    return totals.orderBy(F.desc("nb_calls"), "origin").limit(limit).select("origin")


def components(calls: DataFrame) -> DataFrame:
    """Return each station with its connected component's ID (lowest station ID) and size."""
    edges = with_next_station(calls).select(
        F.col("station_id").alias("src"),
        F.coalesce("to_station", "station_id").alias("dst"),
    )
    node_roots = checkpointed(connected_components(edges))
    component_stats = node_roots.groupBy("root").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return (
        enrich(node_roots, component_stats, "root")
        .drop("root")
        .withColumnRenamed("node", "station_id")
    )


def compute_min_trains(calls: DataFrame, num_origins: int = NUM_ORIGINS) -> DataFrame:
    """Compute the fewest trains from each of the busiest stations to every reachable station."""
    stop_patterns = checkpointed(
        build_itineraries(calls, "station_id")
        .groupBy(F.col("calls.station_id").alias("calls"))
        .agg(F.count("*").alias("nb_calls"))
    )
    edges = rides(stop_patterns).select(
        F.col("start").alias("src"), F.col("end").alias("dst")
    )
    origins = get_busiest_stations(
        stop_patterns.withColumn("station_id", F.explode("calls")), num_origins
    )
    distances = shortest_paths(edges.distinct().withColumn("length", F.lit(1)), origins)
    return distances.withColumn("distance", F.col("distance").cast("int")).toDF(
        "origin", "station_id", "nb_trains"
    )


def compute_rail_distances(
    calls: DataFrame, num_origins: int = NUM_ORIGINS
) -> DataFrame:
    """Compute shortest-path km from each of the busiest stations to every reachable station."""
    segments = checkpointed(
        with_next_station_distance(calls)
        .groupBy("station_id", "to_station")
        .agg(F.min("km").alias("length"), F.count("*").alias("nb_calls"))
    )
    distances = shortest_paths(
        _build_station_links(segments), get_busiest_stations(segments, num_origins)
    )
    return distances.toDF("origin", "station_id", "network_km")


def centrality(calls: DataFrame) -> DataFrame:
    """Compute each station's departures to other stations and its traffic-weighted PageRank."""
    by_segment = with_next_station(calls).groupBy("station_id", "to_station")
    segments = checkpointed(by_segment.agg(F.count("*").alias("weight")))
    departures = F.when(
        F.col("station_id") != F.col("to_station"), F.col("weight")
    ).otherwise(0)
    stations = segments.groupBy(F.col("station_id").alias("node")).agg(
        F.sum(departures)
    )
    ranks = pagerank(stations, _build_station_links(segments))
    return stations.join(ranks, "node").toDF("station_id", "nb_out", "centrality")


def _build_station_links(segments: DataFrame) -> DataFrame:
    edges = segments.withColumnsRenamed({"station_id": "src", "to_station": "dst"})
    return edges.filter(F.col("src") != F.col("dst"))
