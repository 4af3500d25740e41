"""Emergency cold store site selection by spherical k-means with farthest-first initialisation."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.geo import AXES, EARTH_RADIUS_KM, to_cartesian, is_position
from coldlane.functions.spoilage import URGENT_RISK_LEVELS
from coldlane.session import checkpoint
from coldlane.sources.tables import cached

# K-means has converged once no site would move further than this.
CONVERGENCE_TOLERANCE_KM = 0.5


def _nearest_site(sites: np.ndarray) -> Column:
    """Return a struct with the distance (`km`) and `index` of the site nearest to `point`."""
    # Pass the sites as a single array literal so every iteration reuses the generated code.
    sites_sql = ", ".join(
        f"array({x!r}D, {y!r}D, {z!r}D)" for x, y, z in sites.tolist()
    )
    sq_dist_sql = " + ".join(
        f"pow(point.{axis} - site[{i}], 2)" for i, axis in enumerate(AXES)
    )
    lambda_sql = (
        f"(site, index) -> named_struct('km', sqrt({sq_dist_sql}), 'index', index)"
    )
    return F.expr(f"array_min(transform(array({sites_sql}), {lambda_sql}))")


def _add_farthest_site(points: DataFrame, sites: np.ndarray) -> np.ndarray:
    """Append the point farthest from its nearest site, breaking ties by lowest container ID."""
    distance_km = _nearest_site(sites)["km"] if len(sites) else F.lit(0.0)
    by_distance = points.withColumn("km", distance_km).orderBy(
        F.desc("km"), "first_container_id"
    )
    return np.vstack([sites, by_distance.first()["point"]])


def _choose_sites(points: DataFrame, k: int) -> np.ndarray:
    """Choose `k` sites with Lloyd's algorithm, running one per-site aggregation per iteration."""
    weighted_sums = [F.sum(F.col("point")[axis] * F.col("containers")) for axis in AXES]
    sites = np.empty((0, len(AXES)))
    while True:
        while len(sites) < k:
            sites = _add_farthest_site(points, sites)
        per_site = points.groupBy(_nearest_site(sites)["index"]).agg(*weighted_sums)
        totals = np.array(sorted(per_site.collect()))
        active = sites[totals[:, 0].astype(int)]
        sums = totals[:, 1:]
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        # A centroid at the Earth's centre has no surface projection, so leave that site unchanged.
        updated = np.divide(
            sums * EARTH_RADIUS_KM, norms, out=active.copy(), where=norms > 1e-6
        )
        if (
            len(active) == k
            and np.linalg.norm(updated - active, axis=1).max()
            <= CONVERGENCE_TOLERANCE_KM
        ):
            return sites
        sites = updated


def cold_store_sites(spoilage: DataFrame, max_sites: int = 12) -> DataFrame:
    """Assign each container at high or critical risk to the nearest of up to `max_sites` sites.

    Distances are chord lengths through the Earth. The number of sites is capped at the number of
    distinct container locations, and a site with an empty cluster is reinitialised.
    """
    position_cols = ("current_gps_lat", "current_gps_lon")
    lat, lon = map(F.col, position_cols)
    # Normalise longitude: 180 and -180 are equivalent, as are all longitudes at a pole.
    normalised_lon = (
        F.when(F.abs(lat) == 90, 0.0).when(lon == 180, -180.0).otherwise(lon)
    )
    urgent_df = checkpoint(
        spoilage.where(
            F.col("risk_level").isin(*URGENT_RISK_LEVELS) & is_position(lat, lon)
        )
        .select("container_id", *position_cols)
        .withColumn("point", to_cartesian(lat, normalised_lon))
    )
    distinct_points = urgent_df.groupBy("point").agg(
        F.count("*").alias("containers"),
        F.min("container_id").alias("first_container_id"),
    )
    with cached(checkpoint(distinct_points)) as points:
        num_sites = min(max_sites, points.count())
        sites = (
            _choose_sites(points, num_sites) if num_sites else np.zeros((1, len(AXES)))
        )
    x, y, z = sites.T
    site_index = F.col("site.index")
    return urgent_df.withColumn("site", _nearest_site(sites)).select(
        "container_id",
        *position_cols,
        (site_index + 1).alias("site_no"),
        F.lit(np.degrees(np.arctan2(z, np.hypot(x, y))))[site_index].alias("site_lat"),
        F.lit(np.degrees(np.arctan2(y, x)))[site_index].alias("site_lon"),
        F.col("site.km").alias("distance_km"),
    )
