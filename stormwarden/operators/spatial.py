"""Distance joins between places and stations, each given as ``entity``, ``lat`` and ``lon``.

Points are indexed in a 3D grid of cubic cells as wide as the search radius. Chord distance never exceeds great-circle
distance, so all stations in range of a place lie in the 27 cells around it, even at the poles and the antimeridian.
"""

from itertools import product

from pyspark.sql import DataFrame

from stormwarden.functions.geo import cartesian_km, great_circle_km
from stormwarden.functions.sql import literal, struct
from stormwarden.operators.frames import aggregate, extend
from stormwarden.operators.joins import TILE_KEYS, Lookup, partition_into_tiles
from stormwarden.sources.storage import materialize

# Each level splits a cell into 2**_LEVEL_BITS parts per axis; a 100 km cell shrinks to 6 mm at the finest level.
_LEVEL_BITS = 3
_FINEST_LEVEL = 8

# The nearest-station search refines the grid until no cell holds more stations than this.
CUBE_STATIONS = 64

TILE_SIDE = 2048

# Distances in kilometres that are equal when rounded to this many decimals are treated as ties.
_TIE_DECIMALS = 6
_TIE_KM = literal(2 * 10.0**-_TIE_DECIMALS)

_AXES = ("x", "y", "z")
_DISTANCE = great_circle_km("lat", "lon", "source_lat", "source_lon")


def _add_grid_coordinates(positions: DataFrame, radius_km: float) -> DataFrame:
    """Add Cartesian coordinates in kilometres and cell indices at the finest grid level."""
    cells_per_km = literal(2.0 ** (_LEVEL_BITS * _FINEST_LEVEL) / radius_km)
    points = extend(
        positions.select("entity", "lat", "lon"), **cartesian_km("lat", "lon")
    ).filter("NOT isnan(x)")
    return extend(
        points, **{f"grid_{axis}": f"floor({axis} * {cells_per_km})" for axis in _AXES}
    )


def _grid_cell_expr(level: int | str, offset: str = "array(0, 0, 0)") -> str:
    shift_bits = f"{_LEVEL_BITS} * ({_FINEST_LEVEL} - {level})"
    return struct(
        {
            axis: f"shiftright(grid_{axis}, {shift_bits}) + {offset}[{i}]"
            for i, axis in enumerate(_AXES)
        }
    )


def _explode_neighbor_cells(places: DataFrame) -> DataFrame:
    """Explode each place into one row per top-level cell (``cube``) that may contain a station in range."""
    offsets = places.selectExpr(
        "*", f"explode({literal(product((-1, 0, 1), repeat=3))}) AS step"
    )
    return offsets.selectExpr(
        "entity", "lat", "lon", *_AXES, f"{_grid_cell_expr(0, 'step')} AS cube"
    )


def _index_stations_by_cell(stations: DataFrame, level: int) -> DataFrame:
    columns = ("entity AS source_entity", "lat AS source_lat", "lon AS source_lon")
    return stations.selectExpr(*columns, f"{_grid_cell_expr(level)} AS cube")


def find_pairs_within_radius(
    places: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Find all ``entity`` and ``source_entity`` pairs strictly within the radius, with their ``distance_km``."""
    place_cells = _explode_neighbor_cells(
        materialize(_add_grid_coordinates(places, radius_km))
    ).drop(*_AXES)
    station_cells = _index_stations_by_cell(
        materialize(_add_grid_coordinates(stations, radius_km)), 0
    )
    place_cells, station_cells = partition_into_tiles(
        place_cells, station_cells, "cube", TILE_SIDE
    )
    pairs = place_cells.join(station_cells, ["cube", *TILE_KEYS])
    distances = pairs.selectExpr(
        "entity", "source_entity", f"{_DISTANCE} AS distance_km"
    )
    return distances.filter(f"distance_km < {literal(radius_km)}")


def _count_refinement_levels(stations: DataFrame) -> int:
    """Count the grid refinements needed for no cell to hold more than :data:`CUBE_STATIONS` stations."""
    levels = stations.selectExpr(
        "*", f"explode(sequence(0, {_FINEST_LEVEL - 1})) AS level"
    )
    cell_counts = aggregate(
        extend(levels, cube=_grid_cell_expr("level")), ["level", "cube"], n="count(*)"
    )
    return (
        cell_counts.filter(f"n > {CUBE_STATIONS}")
        .selectExpr("coalesce(max(level) + 1, 0)")
        .first()[0]
    )


def _refine_candidate_cells(
    candidates: DataFrame, stations: DataFrame, level: int, radius_km: float
) -> DataFrame:
    """Replace each place's candidate cells with the child cells that could contain its nearest station.

    A child cell is pruned if the bounding box of its stations is farther away than a known station.
    """
    bounding_boxes = aggregate(
        extend(stations, cube=_grid_cell_expr(level - 1), part=_grid_cell_expr(level)),
        ["cube", "part"],
        low=struct({axis: f"min({axis})" for axis in _AXES}),
        high=struct({axis: f"max({axis})" for axis in _AXES}),
        member="min(struct(x, y, z))",
    )
    box_dist_sq = " + ".join(
        f"pow(greatest(low.{axis} - {axis}, {axis} - high.{axis}, 0D), 2)"
        for axis in _AXES
    )
    station_dist_sq = " + ".join(f"pow(member.{axis} - {axis}, 2)" for axis in _AXES)
    child_cells = Lookup(bounding_boxes, ["cube"])
    candidates = materialize(candidates)
    # Join twice so that each place's many child cells are aggregated or filtered map-side and never shuffled.
    upper_bounds = aggregate(
        child_cells.attach(candidates, "inner"),
        ["entity"],
        at_most=f"sqrt(min({station_dist_sq}))",
    )
    with_bounds = child_cells.attach(candidates.join(upper_bounds, "entity"), "inner")
    refined = with_bounds.filter(
        f"sqrt({box_dist_sq}) <= least(at_most, {literal(radius_km)}) + {_TIE_KM}"
    )
    return refined.selectExpr("entity", "lat", "lon", *_AXES, "part AS cube")


def find_nearest_within_radius(
    places: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Find each place's nearest ``source_entity`` strictly within the radius, with its ``distance_km``.

    Ties are broken by ascending name. The result is exact, but dense grids are first refined level by level, so each
    place is compared with the stations of only a few cells, regardless of how many are in range.
    """
    unique_stations = materialize(
        _add_grid_coordinates(
            aggregate(stations, ["lat", "lon"], entity="min(entity)"), radius_km
        )
    )
    depth = _count_refinement_levels(unique_stations)
    candidates = _explode_neighbor_cells(_add_grid_coordinates(places, radius_km))
    for level in range(1, depth + 1):
        candidates = _refine_candidate_cells(
            candidates, unique_stations, level, radius_km
        )

    pairs = extend(
        Lookup(_index_stations_by_cell(unique_stations, depth), ["cube"]).attach(
            candidates, "inner"
        ),
        distance_km=_DISTANCE,
    )
    nearest = aggregate(
        pairs.filter(f"distance_km < {literal(radius_km)} + {_TIE_KM}"),
        ["entity"],
        best=f"min(struct(round(distance_km, {_TIE_DECIMALS}), source_entity, distance_km))",
    )
    matches = nearest.selectExpr("entity", "best.source_entity", "best.distance_km")
    return matches.filter(f"distance_km < {literal(radius_km)}")
