"""Exact radius search for same-day or earlier records, without a cross join.

Targets are bucketed into the cubic cells of an earth-centred grid, and each probe (query point)
searches only the cells that its radius overlaps. Dense cells are recursively split into boxes by
position and day, like a k-d tree built one level per pass. For each probe, boxes outside the radius
are pruned and fully contained boxes are counted without scanning their points. Point-by-point
comparisons are limited to boxes of bounded size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creektally.execution import (
    materialize,
    materialize_all,
    materialize_with_cleanup,
    release,
)
from creektally.functions.geo import EARTH_RADIUS_M, distance_m, to_earth_centred
from creektally.operators.joins import skew_safe_join, union_by_name

_AXES = ("u", "v", "w")
_DIMENSIONS = (*_AXES, "day")
_BOUNDS = [f"{end}_{name}" for end in ("min", "max") for name in _DIMENSIONS]
_CUTS_PER_DIMENSION = 4
_RADII_PER_CUBE = 8
# Tolerance for bounding-box checks, well above floating-point error. Point checks are exact.
_TOLERANCE_M = 1e-6


@dataclass(frozen=True)
class RadiusSearch:
    """Search for targets within ``radius_m`` of each probe, dated on or before the probe's day.

    Attributes:
        scope: Non-null join keys that must match between a probe and its targets.
        radius_m: Maximum great-circle distance, inclusive.
        other_kinds: Match only targets whose ``kind`` differs from the probe's.
        count_matches: Also count the matches. Finding only the nearest scans far fewer boxes.
        box_size: Maximum number of distinct points that a probe is compared with per box.
    """

    scope: Sequence[str]
    radius_m: float
    other_kinds: bool = False
    count_matches: bool = False
    box_size: int = 512

    def run(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Add ``matches`` and the nearest match's ``distance_m`` and ``label`` (null if unmatched).

        Both inputs need the scope columns, ``kind``, ``x``, ``y`` and a date column ``day``.
        Targets also need a ``label``; ties are broken by the smallest label.
        """
        probes, points = materialize_all(
            probes.withColumn("probe", F.monotonically_increasing_id()),
            self._distinct_points(targets),
        )
        nearest = materialize_with_cleanup(
            self._nearest, self._placed_probes(probes), points
        )
        release(points)
        return probes.join(nearest, "probe", "left").drop("probe")

    def _nearest(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        candidate_boxes, leaf_points, contained_weights = self._descend(
            self._enter_cubes(probes), points
        )

        # Tie-breaking requires a sort, so find the minimum distance first and then rescan only the
        # points at that distance.
        box_stats = (
            self._matches(candidate_boxes, leaf_points)
            .groupBy("probe", "box")
            .agg(F.sum("weight").alias("weight"), F.min("chord").alias("least"))
        )
        probe_window = Window.partitionBy("probe")
        closest_boxes = materialize(
            union_by_name([box_stats, *contained_weights])
            .withColumn("matches", F.sum("weight").over(probe_window))
            .withColumn("bound", F.min("least").over(probe_window) + _TOLERANCE_M)
            .filter("least <= bound")
            .select("probe", "box", "matches", "bound")
        )
        match = F.struct(
            distance_m("probe_x", "probe_y", "x", "y").alias("distance_m"), "label"
        )
        return (
            self._matches(closest_boxes.join(probes, "probe"), leaf_points)
            .filter("chord <= bound")
            .groupBy("probe", "matches")
            .agg(F.min(match).alias("nearest"))
            .select("probe", "matches", "nearest.*")
        )

    def _descend(
        self, frontier: DataFrame, points: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
        """Split dense boxes until none remain, propagating probes to the child boxes.

        Returns the candidate boxes to scan for each probe, the points keyed by leaf box, and the
        weights of the fully contained boxes.
        """
        keys = [*self.scope, "box"]
        dense_boxes = materialize(self._bounding_boxes(points, keys).filter("crowded"))
        candidate_boxes = [frontier]
        leaf_points = []
        contained_weights = []
        while not dense_boxes.isEmpty():
            bounds = dense_boxes.select(*keys, *_BOUNDS)
            leaf_points.append(
                skew_safe_join(points, bounds, keys, "left_anti", spread_by="label")
            )
            points = materialize(
                _split_boxes(skew_safe_join(points, bounds, keys, spread_by="label"))
            )
            boxes = materialize(self._bounding_boxes(points, [*keys, "parent", "kind"]))
            dense_boxes = boxes.filter("crowded")

            reachable = materialize(self._reach(frontier, boxes))
            contained_weights.append(
                reachable.filter("weight > 0").select("probe", "weight")
            )
            candidate_boxes.append(
                reachable.filter("open AND NOT crowded").select(*frontier.columns)
            )
            frontier = reachable.filter("open AND crowded").select(*frontier.columns)
        return (
            union_by_name(candidate_boxes),
            union_by_name([*leaf_points, points]),
            contained_weights,
        )

    @property
    def _chord_m(self) -> float:
        return 2 * EARTH_RADIUS_M * math.sin(self.radius_m / (2 * EARTH_RADIUS_M))

    def _cube(self, metres: Column) -> Column:
        return F.floor(metres / (_RADII_PER_CUBE * self.radius_m))

    def _distinct_points(self, targets: DataFrame) -> DataFrame:
        """Deduplicate targets by location and day into weighted points, keyed by grid cell."""
        grouped = targets.groupBy(
            *self.scope, "kind", "x", "y", F.unix_date("day").alias("day")
        )
        points = grouped.agg(
            F.count("*").alias("weight"), F.min("label").alias("label")
        )
        with_coords = points.withColumns(dict(zip(_AXES, to_earth_centred("x", "y"))))
        return with_coords.withColumn(
            "box", F.xxhash64(*(self._cube(F.col(axis)) for axis in _AXES))
        )

    def _placed_probes(self, probes: DataFrame) -> DataFrame:
        return probes.select(
            "probe",
            *self.scope,
            *(F.col(name).alias(f"probe_{name}") for name in ("kind", "x", "y")),
            *(
                coord.alias(f"probe_{axis}")
                for axis, coord in zip(_AXES, to_earth_centred("x", "y"))
            ),
            F.unix_date("day").alias("probe_day"),
            F.lit(self.count_matches).alias("counting"),
        )

    def _enter_cubes(self, probes: DataFrame) -> DataFrame:
        """Explode each probe into the cells its radius overlaps: two on average, at most eight."""
        df = probes
        padded_radius_m = self._chord_m + _TOLERANCE_M
        for axis in _AXES:
            coord = F.col(f"probe_{axis}")
            cells = F.sequence(
                self._cube(coord - padded_radius_m), self._cube(coord + padded_radius_m)
            )
            df = df.withColumn(axis, F.explode(cells))
        return df.select(*probes.columns, F.xxhash64(*_AXES).alias("box"))

    def _bounding_boxes(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        has_extent = reduce(or_, (F.max(name) > F.min(name) for name in _DIMENSIONS))
        return points.groupBy(*keys).agg(
            ((F.count("*") > self.box_size) & has_extent).alias("crowded"),
            F.sum("weight").alias("weight"),
            *(F.min(name).alias(f"min_{name}") for name in _DIMENSIONS),
            *(F.max(name).alias(f"max_{name}") for name in _DIMENSIONS),
        )

    def _may_match(self, day_column: str, chord: Column) -> Column:
        in_range = (F.col(day_column) <= F.col("probe_day")) & (
            chord <= self._chord_m + _TOLERANCE_M
        )
        return (
            in_range & (F.col("kind") != F.col("probe_kind"))
            if self.other_kinds
            else in_range
        )

    def _matches(self, candidate_boxes: DataFrame, points: DataFrame) -> DataFrame:
        """Return the matching points in each probe's candidate boxes."""
        chord = _euclidean_norm(
            [F.col(axis) - F.col(f"probe_{axis}") for axis in _AXES]
        )
        within_inner_radius = chord < self._chord_m - _TOLERANCE_M
        within_exact_radius = (
            distance_m("probe_x", "probe_y", "x", "y") <= self.radius_m
        )
        return (
            skew_safe_join(
                candidate_boxes, points, [*self.scope, "box"], spread_by="probe"
            )
            .filter(
                self._may_match("day", chord)
                & (within_inner_radius | within_exact_radius)
            )
            .withColumns(
                {"chord": chord, "weight": F.when(F.col("counting"), F.col("weight"))}
            )
        )

    def _reach(self, frontier: DataFrame, boxes: DataFrame) -> DataFrame:
        """Descend one level, setting ``weight`` on contained boxes and ``open`` on those to scan."""
        lower_gaps = [F.col(f"min_{axis}") - F.col(f"probe_{axis}") for axis in _AXES]
        upper_gaps = [F.col(f"probe_{axis}") - F.col(f"max_{axis}") for axis in _AXES]
        min_dist = _euclidean_norm(
            [
                F.greatest(low, high, F.lit(0.0))
                for low, high in zip(lower_gaps, upper_gaps)
            ]
        )
        max_dist = _euclidean_norm(
            [F.least(low, high) for low, high in zip(lower_gaps, upper_gaps)]
        )

        def join_boxes_in_range(probes: DataFrame) -> DataFrame:
            by_parent = probes.withColumnRenamed("box", "parent")
            pairs = skew_safe_join(
                by_parent, boxes, [*self.scope, "parent"], spread_by="probe"
            )
            return pairs.filter(self._may_match("min_day", min_dist))

        # A box's farthest corner gives an upper bound on the distance to the nearest match.
        # Joining twice avoids shuffling the probe-box pairs.
        bounds = materialize(
            join_boxes_in_range(frontier)
            .groupBy("probe")
            .agg(F.min(max_dist).alias("bound"))
        )
        is_contained = (max_dist < self._chord_m - _TOLERANCE_M) & (
            F.col("max_day") <= F.col("probe_day")
        )
        needs_counting = F.col("counting") & ~is_contained
        classified = join_boxes_in_range(frontier.join(bounds, "probe")).withColumns(
            {
                "weight": F.when(
                    F.col("counting") & is_contained, F.col("weight")
                ).otherwise(0),
                "counting": needs_counting,
                "open": needs_counting | (min_dist <= F.col("bound") + _TOLERANCE_M),
            }
        )
        filtered = classified.filter("open OR weight > 0")
        return filtered.select(*frontier.columns, "weight", "open", "crowded")


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return F.sqrt(reduce(add, (component * component for component in components)))


def _split_boxes(points: DataFrame) -> DataFrame:
    """Reassign points to child boxes of a single kind. Points must include their box's bounds."""

    def bucket_index(dimension: str) -> Column:
        low = F.col(f"min_{dimension}")
        high = F.col(f"max_{dimension}")
        index = F.floor(
            F.try_divide(F.col(dimension) - low, high - low) * _CUTS_PER_DIMENSION
        )
        return F.least(index, F.lit(_CUTS_PER_DIMENSION - 1))

    child_box = F.xxhash64("box", "kind", *map(bucket_index, _DIMENSIONS))
    return points.withColumns({"parent": F.col("box"), "box": child_box}).drop(*_BOUNDS)
