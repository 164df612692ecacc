"""Routes of any shape: places in four dimensions where trips lie densely and touch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.joins import broadcast_if_small
from wayfare.operators.routes import route_label
from wayfare.schemas import POINT_COLUMNS
from wayfare.session import materialize, scratch_path

CELLS_PER_DEGREE = 50
MIN_TRIPS = 2
#: A dense cell has at least one in so many of its region's trips, which bounds the dense cells of a region.
ONE_IN = 500
MAX_BROADCAST_CELLS = 500_000
CELL = ["c0", "c1", "c2", "c3"]


def connected(cells: np.ndarray) -> np.ndarray:
    """For each cell the smallest number of a cell that it is connected to; cells that differ by one at most touch."""
    root = np.arange(len(cells))
    touching = [np.flatnonzero((np.abs(cells - cell) <= 1).all(axis=1)) for cell in cells]
    while True:
        smaller = np.array([root[near].min() for near in touching], int)
        smaller = smaller[smaller]
        if np.array_equal(smaller, root):
            return root
        root = smaller


def _numbered(cells: pd.DataFrame) -> pd.DataFrame:
    """Number a region's routes by trips, largest first, then by their smallest cell."""
    cells = cells.sort_values(CELL, ignore_index=True)
    cells["root"] = connected(cells[CELL].to_numpy())
    trips = cells.groupby("root")["n"].sum()
    order = sorted(trips.index, key=lambda root: (-trips[root], root))
    return cells.assign(cluster=cells["root"].map({root: k for k, root in enumerate(order)}))[["region", *CELL, "cluster"]]


def dense_routes(trips: DataFrame) -> DataFrame:
    """Add ``route`` to every trip: the dense area that it belongs to, NULL for stray and unusable trips.

    Trips of a region are counted in cells of origin and destination. Dense
    cells that touch, corners included, form one route. A region has at most
    ``ONE_IN`` dense cells, so its routes are put together in one task however
    many trips it has.
    """
    usable = F.col("region").isNotNull()
    for c in POINT_COLUMNS:
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    cells = [F.when(usable, F.floor(F.col(p) * CELLS_PER_DEGREE)).alias(c) for p, c in zip(POINT_COLUMNS, CELL)]
    placed = trips.select("*", *cells)
    counts = materialize(placed.where(usable).groupBy("region", *CELL).agg(F.count(F.lit(1)).alias("n")), scratch_path(trips.sparkSession, "cells"))
    totals = counts.groupBy("region").agg(F.sum("n").alias("total"))
    dense = counts.join(totals, "region").where((F.col("n") >= MIN_TRIPS) & (F.col("n") * ONE_IN >= F.col("total"))).drop("total")
    schema = f"region string, {', '.join(f'{c} long' for c in CELL)}, cluster int"
    routes = materialize(dense.groupBy("region").applyInPandas(_numbered, schema), scratch_path(trips.sparkSession, "dense-cells"))
    return (
        placed.join(broadcast_if_small(routes, MAX_BROADCAST_CELLS), ["region", *CELL], "left")
        .withColumn("route", route_label(F.col("cluster")))
        .select(*trips.columns, "route")
    )
