"""Tests for spatial jobs against brute-force references and output invariants."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldlane import schemas
from coldlane.functions.geo import chord_km, to_cartesian
from coldlane.operators import incidents, proximity, siting
from coldlane.operators.graph import connected_components
from coldlane.plans.geography import queries
from tests.builders import DAIRY, at, reading, table
from tests.compare import to_pandas, run_sql_as_pandas, tuples

EARTH_RADIUS_KM = 6371


def xyz(lat, lon):
    lat = np.radians(np.asarray(lat))
    lon = np.radians(np.asarray(lon))
    axes = [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    return EARTH_RADIUS_KM * np.stack(axes, axis=-1)


def chord_distances(a, b):
    return np.linalg.norm(a - b, axis=-1)


def great_circle_distances(a, b):
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.minimum(chord_distances(a, b) / (2 * EARTH_RADIUS_KM), 1))
    )


def find_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes, ignoring self-loops."""
    components = {}
    for a, b in edges:
        if a != b and b not in components.get(a, ()):
            merged = frozenset(
                {a, b}.union(components.get(a, ()), components.get(b, ()))
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.fixture(scope="module")
def scattered(spark):
    """Return antimeridian, polar and densely clustered points, and all pairs within 25 km."""
    rng = random.Random(5)
    positions = [
        *(
            (rng.uniform(-2, 2), (rng.uniform(358, 362)) % 360 - 180)
            for _ in range(250)
        ),
        *((rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(120)),
        *((rng.uniform(0, 0.02), rng.uniform(179.98, 180)) for _ in range(300)),
    ]
    points = spark.createDataFrame(
        [(*pos, node) for node, pos in enumerate(positions)]
    ).select(
        F.lit(0).alias("hour"),
        F.col("_3").alias("node"),
        to_cartesian("_1", "_2").alias("point"),
    )
    coords = xyz(*zip(*positions))
    return points, [
        tuple(pair)
        for pair in np.argwhere(great_circle_distances(coords[:, None], coords) <= 25)
    ]


def test_near_pairs_match_brute_force(scattered):
    points, pairs = scattered
    actual = proximity.near_pairs(points, points, chord_km(25))
    assert tuples(actual.select(F.col("a.node").alias("a"), "b.node")) == pairs


def test_spanning_links_preserve_components_with_fewer_edges(scattered):
    points, pairs = scattered
    edges = tuples(proximity.spanning_links(points, chord_km(25)))
    assert find_connected_components(edges) == find_connected_components(pairs)
    assert len(edges) < len(pairs) / 20


def make_parallel_clusters(spark, cluster_size, *extra_positions):
    """Build two parallel linear clusters 25.2 km apart, diagonal to the grid, plus extra points."""
    along = F.floor(F.col("id") / 2) / cluster_size / 20
    across = F.col("id") % 2 * 0.16025
    clusters = spark.range(2 * cluster_size).select(
        "id", along + across, along - across
    )
    extra_rows = [(-1 - i, *position) for i, position in enumerate(extra_positions)]
    df = spark.createDataFrame(extra_rows, "node long, lat double, lon double").union(
        clusters
    )
    return df.select(
        F.lit(0).alias("hour"), "node", to_cartesian("lat", "lon").alias("point")
    )


@pytest.mark.parametrize(
    "others", [[], [(0.0265, 0.0235)]], ids=["apart", "one point reaches"]
)
def test_components_match_brute_force_for_clusters_just_outside_radius(spark, others):
    points = make_parallel_clusters(spark, 600, *others)
    nodes, coords = zip(*points.select("node", "point").collect())
    near_pairs = np.argwhere(
        great_circle_distances(np.array(coords)[:, None], np.array(coords)) <= 25
    )
    expected = find_connected_components((nodes[i], nodes[j]) for i, j in near_pairs)
    assert (
        find_connected_components(
            tuples(proximity.spanning_links(points, chord_km(25)))
        )
        == expected
    )
    assert len(expected) == 2 - len(others)


def test_clusters_just_outside_radius_avoid_all_pairs_comparison(spark, monkeypatch):
    comparisons = []
    original = proximity._links_by_points

    def count_comparisons(pairs, *args):
        comparisons.append(
            pairs.agg(F.sum(F.col("a.points") * F.col("b.points"))).first()[0] or 0
        )
        return original(pairs, *args)

    monkeypatch.setattr(proximity, "_links_by_points", count_comparisons)
    assert (
        proximity.spanning_links(
            make_parallel_clusters(spark, 80_000), chord_km(25)
        ).count()
        < 160_100
    )
    assert sum(comparisons) < 80_000 * 100


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(300)] + [
        (400, leaf) for leaf in range(400, 600)
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    labelled = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = labelled.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == find_connected_components(
        edges
    )


def test_short_lived_cluster_yields_one_incident_and_no_pairs(spark):
    cluster = [reading(f"C{i}", hour, 9) for i in range(20_000) for hour in (0, 1)]
    readings = table(spark, cluster + [reading("C1", 9, 9), reading("C2", 9, 9)])
    profiles = table(spark, [DAIRY], schemas.PROFILES)
    pairs = incidents.shared_excursions(readings, profiles)
    assert tuples(pairs) == [("C1", "C2", 3, at(0), at(9))]
    assert tuples(incidents.incident_groups(readings, profiles)) == [
        (at(0), "C0", at(1), 20_000, 40_000),
        (at(9), "C1", at(9), 2, 2),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_simplified_tracks_are_within_tolerance_of_every_fix(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fixes = (
        run_sql_as_pandas("position_fixes", data_dir)
        .drop(columns="reading_id")
        .drop_duplicates()
    )
    fixes = fixes.sort_values(list(fixes.columns))
    fixes["fix_no"] = fixes.groupby("container_id").cumcount() + 1
    simplified = to_pandas(queries.track_simplification(spark, data_dir))
    fixes = fixes.merge(simplified, how="left", indicator=True)
    assert (fixes["_merge"] == "both").sum() == len(simplified)
    for _, track in fixes.groupby("container_id"):
        is_retained = (track["_merge"] == "both").to_numpy()
        coords = xyz(track.gps_lat, track.gps_lon)
        last_retained_idx = np.maximum.accumulate(
            np.where(is_retained, np.arange(len(track)), 0)
        )
        assert is_retained[0] and is_retained[-1]
        assert great_circle_distances(coords, coords[last_retained_idx]).max() <= 200
        assert (
            is_retained.sum()
            <= 2 + great_circle_distances(coords[1:], coords[:-1]).sum() / 200
        )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_cold_store_sites_are_centroids_of_nearest_containers(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = to_pandas(queries.cold_store_sites(spark, data_dir)).sort_values(
        "container_id"
    )
    high_risk = run_sql_as_pandas("time_to_spoilage", data_dir).query(
        "spoilage_pct >= 70 and abs(current_gps_lat) <= 90 and abs(current_gps_lon) <= 180"
    )
    assert list(result.container_id) == sorted(high_risk.container_id)
    coords = xyz(result.current_gps_lat, result.current_gps_lon)
    sites = xyz(result.site_lat, result.site_lon)
    num_sites = min(12, len(np.unique(coords, axis=0)))
    assert set(result.site_no) == set(range(1, num_sites + 1))
    assert list(result.distance_km) == pytest.approx(
        chord_distances(coords, sites), abs=1e-6
    )
    assert (
        chord_distances(coords[:, None], sites).min(axis=1) > result.distance_km - 1e-6
    ).all()
    for site_no in range(1, num_sites + 1):
        is_assigned = (result.site_no == site_no).to_numpy()
        centroid = coords[is_assigned].mean(axis=0)
        assert (
            chord_distances(
                centroid * EARTH_RADIUS_KM / math.hypot(*centroid), sites[is_assigned]
            ).max()
            <= 1
        )
    seed_distances = chord_distances(coords, coords[0])
    for _ in range(num_sites - 1):
        seed_distances = np.minimum(
            seed_distances, chord_distances(coords, coords[seed_distances.argmax()])
        )
    assert (result.distance_km**2).sum() <= (seed_distances**2).sum() + 1e-6


@pytest.mark.parametrize("stores, sites", [(12, 3), (1, 1)])
def test_equivalent_coordinates_map_to_same_site(spark, stores, sites):
    positions = [
        (0.0, 180.0),
        (0.0, -180.0),
        (90.0, 5.0),
        (90.0, 6.0),
        (0.0, 0.0),
        (-0.0, 0.0),
    ]
    spoilage = spark.createDataFrame(
        [(str(i), "High", *position) for i, position in enumerate(positions)],
        ["container_id", "risk_level", "current_gps_lat", "current_gps_lon"],
    )
    assert (
        len(set(tuples(siting.cold_store_sites(spoilage, stores), "site_no"))) == sites
    )
