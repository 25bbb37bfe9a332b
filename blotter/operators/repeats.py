"""Near repeats: incidents that follow others of their kind, close by and soon after."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Width of a tile in reaches, in space and in time: few incidents lie near an edge and are sent to two tiles.
TILE_REACHES = 40
#: Pairs that are compared at a time.
PAIR_BLOCK = 1 << 21


def _tile(value: Column, size: int) -> Column:
    """Number of the tile of ``size`` units that a whole number lies in."""
    whole = F.call_function("div", value, F.lit(size))
    return F.when(value % size < 0, whole - 1).otherwise(whole)


def _tiles_within(value: Column, below: int, above: int, size: int) -> Column:
    """Tiles that hold any of ``value + below`` to ``value + above``; numbers stop at the ends of their type."""
    ends = [F.coalesce(F.try_add(value, F.lit(shift).cast("bigint")), value) for shift in (below, above)]
    return F.sequence(*[_tile(end, size) for end in ends])


def _forerunners(spots: np.ndarray, times: np.ndarray, distance: int, days: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of forerunners, days since the latest and smallest squared distance, for each of ``spots``.

    ``spots`` has a row ``x, y, day`` for each place and day, ``times`` how often it
    occurs.  They are sorted by squares as wide as the reach and by day, so what can
    be near is one run of days in each of nine squares.
    """
    x, y, day = (spots - spots.min(axis=0)).T
    rows, length = y.max() // distance + 3, day.max() + days + 1
    place = ((x // distance + 1) * rows + y // distance + 1) * length + day + days
    order = np.argsort(place)
    ordered = place[order]
    found, since, nearest = np.zeros(len(x), np.int64), np.full(len(x), days + 1), np.full(len(x), np.iinfo(np.int64).max)
    for right, above in product((-1, 0, 1), repeat=2):
        end = place + (right * rows + above) * length
        first = np.searchsorted(ordered, end - days)
        ends = np.cumsum(np.searchsorted(ordered, end) - first)
        begin = 0
        while begin < len(x):
            done = ends[begin - 1] if begin else 0
            stop = max(begin + 1, int(np.searchsorted(ends, done + PAIR_BLOCK, "right")))
            counts = np.diff(ends[begin:stop], prepend=done)
            later = np.repeat(np.arange(begin, stop), counts)
            earlier = order[np.arange(done, ends[stop - 1]) + np.repeat(first[begin:stop] - ends[begin:stop] + counts, counts)]
            squared = (x[later] - x[earlier]) ** 2 + (y[later] - y[earlier]) ** 2
            near = squared <= distance ** 2
            later, earlier = later[near], earlier[near]
            np.add.at(found, later, times[earlier])
            np.minimum.at(since, later, day[later] - day[earlier])
            np.minimum.at(nearest, later, squared[near])
            begin = stop
    return found, since, nearest


def near_repeats(incidents: DataFrame, distance: int = 1000, days: int = 14) -> DataFrame:
    """Incidents with forerunners: same ``type``, 1 to ``days`` days earlier, at most ``distance`` away.

    ``incidents`` has ``id, date, type, x, y`` with whole coordinates.  Space and time
    are cut into tiles many times as wide as the reach.  An incident is looked up in
    its own tile and also sent to the neighbours it can reach, so each one is
    shuffled little more than once.  Within a tile, incidents of one day and spot are
    compared as one.

    Returns ``id, date, type, forerunners, days_since, nearest``.
    """
    day, side, span = F.unix_date("date").cast("bigint"), TILE_REACHES * distance, TILE_REACHES * days
    placed = incidents.select("id", "type", F.col("x").cast("bigint").alias("x"), F.col("y").cast("bigint").alias("y"), day.alias("day"))
    tiled = (placed.withColumn("across", F.explode(_tiles_within(F.col("x"), -distance, distance, side)))
             .withColumn("up", F.explode(_tiles_within(F.col("y"), -distance, distance, side)))
             .withColumn("period", F.explode(_tiles_within(F.col("day"), 0, days, span)))
             .withColumn("own", (F.col("across") == _tile(F.col("x"), side)) & (F.col("up") == _tile(F.col("y"), side))
                         & (F.col("period") == _tile(F.col("day"), span))))

    def followers(tile: pa.Table) -> pa.Table:
        spots, spot, times = np.unique(np.column_stack([tile[name].to_numpy() for name in ("x", "y", "day")]),
                                       axis=0, return_inverse=True, return_counts=True)
        found, since, nearest = (values[spot] for values in _forerunners(spots, times, distance, days))
        kept = tile["own"].to_numpy() & (found > 0)
        rows = tile.select(["id", "day", "type"]).filter(pa.array(kept))
        return (rows.append_column("forerunners", pa.array(found[kept])).append_column("days_since", pa.array(since[kept].astype(np.int32)))
                .append_column("nearest", pa.array(np.sqrt(nearest[kept].astype(float)))))

    met = tiled.groupBy("type", "across", "up", "period").applyInArrow(
        followers, f"id {dict(incidents.dtypes)['id']}, day bigint, type string, forerunners bigint, days_since int, nearest double")
    return met.withColumn("day", F.date_from_unix_date(F.col("day").cast("int"))).withColumnRenamed("day", "date")
