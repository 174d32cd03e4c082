"""Build and cluster municipal climate profiles, and score how anomalous each municipality is."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stormwarden.config import VARIABLES, Settings
from stormwarden.functions.risk import EPSILON
from stormwarden.functions.sql import literal, rows
from stormwarden.functions.vectors import Point, euclidean_distance, nearest_centre
from stormwarden.models.kmeans import Clusters, KMeansSearch
from stormwarden.models.scaling import FeatureScaler
from stormwarden.models.silhouette import estimated_silhouettes
from stormwarden.operators.frames import aggregate, extend, create_local_frame
from stormwarden.operators.joins import TILE_KEYS, partition_into_tiles
from stormwarden.parallel import estimate_task_count
from stormwarden.sources.storage import drop_scratch_tables, materialize

# Profile feature columns and the corresponding climate zone columns.
PROFILE_COLUMNS = tuple(
    f"{variable}_{name}" for name in ("mean", "std") for variable in VARIABLES
)
ZONE_COLUMNS = tuple(
    f"{variable}_{name}" for name in ("normal", "spread") for variable in VARIABLES
)

RARITY_FEATURES = ("cluster", "distance", "rarity_z")

_MIN_PROFILES = 4

# Each point is compared with hundreds of centres.
_POINTS_PER_TASK = {"fewest": 1_000, "most": 200_000}

# Maximum number of climate zones to inline in the query. Larger sets are joined to the profiles in tiles with
# this many rows per side.
MAX_INLINE_ZONES = 1000

_CANDIDATE_SCHEMA = "k int, cluster int, centroid array<double>, size bigint, inertia double, silhouette double, chosen boolean"


def climate_profiles(panel: DataFrame, cutoff: date | None) -> DataFrame:
    """Average each entity's monthly statistics per ``scope``: ``train`` (before the cutoff) and ``all``.

    Incomplete profiles are dropped.
    """
    scoped = extend(
        panel,
        scope=f"explode(if(period < {literal(cutoff)}, array('train', 'all'), array('all')))",
    )
    return aggregate(
        scoped,
        ["scope", "entity"],
        **{name: f"avg({name})" for name in PROFILE_COLUMNS},
    ).dropna()


def distinct_points(profiles: DataFrame, *extra_keys: str) -> DataFrame:
    """Materialize one point per distinct ``vector``, with the number of entities that share it as its ``weight``."""
    count = profiles.selectExpr("approx_count_distinct(vector)").first()[0]
    points = aggregate(
        profiles, ["vector", *extra_keys], id="min(entity)", weight="count(*)"
    )
    return materialize(
        points.repartition(
            estimate_task_count(profiles.sparkSession, count, **_POINTS_PER_TASK), "id"
        )
    )


def _with_rarity_zscore(with_nearest: DataFrame) -> DataFrame:
    assigned = (
        materialize(with_nearest)
        .selectExpr("*", "nearest.cluster", "nearest.distance")
        .drop("nearest")
    )
    stats = "if(min(distance) = max(distance), array(min(distance), 0D), array(avg(distance), stddev_pop(distance)))"
    mean, stddev = assigned.selectExpr(stats).first()[0]
    return extend(
        assigned,
        rarity_z=f"(distance - {literal(mean)}) / ({literal(stddev)} + {literal(EPSILON)})",
    )


def score_rarity(
    profiles: DataFrame, centres: Iterable[tuple[int, Point]]
) -> DataFrame:
    """Add the nearest centre's id as ``cluster``, the ``distance`` to it, and the distance z-score as ``rarity_z``.

    Return an empty DataFrame if there are no centres.
    """
    if centres := list(centres):
        return _with_rarity_zscore(
            extend(profiles, nearest=nearest_centre("vector", centres))
        )
    return extend(
        profiles.limit(0),
        cluster="bigint(NULL)",
        distance="double(NULL)",
        rarity_z="double(NULL)",
    )


def with_rarity(panel: DataFrame, rarity_scores: DataFrame) -> DataFrame:
    """Left-join each entity's cluster, distance and rarity onto the panel; unmatched entities get nulls."""
    return panel.join(
        rarity_scores.select("entity", *RARITY_FEATURES), "entity", "left"
    )


@dataclass(frozen=True)
class ProfileSpace:
    """Profiles (``entity``, ``vector``) standardised on the training set. Empty if there are no training profiles."""

    scaling: FeatureScaler
    training: DataFrame
    scored: DataFrame

    @classmethod
    def of(cls, profiles: DataFrame, scored_scope: str = "all") -> ProfileSpace:
        """Scale the result of :func:`climate_profiles`."""
        profiles = materialize(profiles)
        scaler = FeatureScaler.fit(profiles.filter("scope = 'train'"), PROFILE_COLUMNS)
        if scaler is None:
            scaler, profiles = FeatureScaler.identity(PROFILE_COLUMNS), profiles.limit(
                0
            )
        training, scored = (
            profiles.filter(f"scope = {literal(scope)}").selectExpr(
                "entity", f"{scaler.vector()} AS vector"
            )
            for scope in ("train", scored_scope)
        )
        return cls(scaler, training, scored)

    def zone_rarity(self, zones: DataFrame) -> DataFrame:
        """Score the profiles against climate zones as in :func:`score_rarity`, using ``zone_id`` as ``cluster``."""
        is_finite = " AND ".join(
            f"abs({name}) < double('inf')" for name in ZONE_COLUMNS
        )
        zone_profiles = (
            zones.filter(is_finite)
            .select("zone_id", *ZONE_COLUMNS)
            .toDF("cluster", *PROFILE_COLUMNS)
        )
        centres = zone_profiles.selectExpr(
            "cluster", f"{self.scaling.vector()} AS centre"
        )
        if len(local_centres := centres.take(MAX_INLINE_ZONES + 1)) <= MAX_INLINE_ZONES:
            return score_rarity(self.scored, local_centres)
        left, right = partition_into_tiles(
            extend(self.scored, whole="0"),
            extend(centres, whole="0"),
            "whole",
            MAX_INLINE_ZONES,
        )
        nearest = f"min(struct({euclidean_distance('vector', 'centre')} AS distance, cluster))"
        return _with_rarity_zscore(
            aggregate(
                left.join(right, ["whole", *TILE_KEYS]),
                self.scored.columns,
                nearest=nearest,
            )
        )


@dataclass(frozen=True)
class ClusterSelection:
    """The best clustering found for each candidate number of clusters, and its silhouette score."""

    search: KMeansSearch | None
    candidates: dict[int, Clusters]
    silhouettes: dict[int, float]

    @classmethod
    def of(cls, profiles: DataFrame, settings: Settings) -> ClusterSelection:
        """Evaluate every k from 2 to half the number of scaled profiles, capped at the configured maximum.

        Return an empty selection if there are fewer than four profiles.
        """
        points = distinct_points(profiles)
        count = points.selectExpr("coalesce(sum(weight), 0)").first()[0]
        if count < _MIN_PROFILES:
            return cls(None, {}, {})
        options = settings.clustering
        k_values = range(2, min(options.max_clusters, count // 2) + 1)
        search = KMeansSearch(
            points,
            k_values[-1],
            max(options.search_starts, options.final_starts),
            settings.seed,
        )
        candidates = search.fit(k_values, options.search_starts)
        assign_expr = rows(
            {
                "clustering": literal(k),
                "nearest": nearest_centre("vector", enumerate(clusters.centres)),
            }
            for k, clusters in candidates.items()
        )
        assigned = materialize(
            points.selectExpr("*", assign_expr).selectExpr(
                *points.columns, "clustering", "nearest.*"
            )
        )
        estimates = estimated_silhouettes(
            assigned, options.silhouette_error, settings.seed
        ).collect()
        drop_scratch_tables(assigned)
        return cls(
            search, candidates, {row.clustering: row.silhouette for row in estimates}
        )

    @property
    def k(self) -> int | None:
        """The smallest k with the highest silhouette score."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    def final_centres(self, settings: Settings) -> list[list[float]]:
        """Refit the selected k with more initialisations and return its centres."""
        return (
            self.search.fit([self.k], settings.clustering.final_starts)[self.k].centres
            if self.k
            else []
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate k and cluster."""
        records = (
            (
                k,
                cluster_id,
                centre,
                size,
                clusters.inertia,
                self.silhouettes[k],
                k == self.k,
            )
            for k, clusters in self.candidates.items()
            for cluster_id, (centre, size) in enumerate(
                zip(clusters.centres, clusters.sizes)
            )
        )
        return create_local_frame(spark, records, _CANDIDATE_SCHEMA)
