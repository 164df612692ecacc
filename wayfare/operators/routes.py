"""Route models: per-region k-means over trip origin and destination.

A trip is a point (origin_x, origin_y, destination_x, destination_y) in raw
degrees. A route model is a small table of centers, ``(region, cluster,
center ARRAY<DOUBLE>)``, and a trip's route is its region's nearest center.

The fit runs every region at once, as DataFrame passes over the trips. They are
packed into blocks of one region each, so a pass joins a block, not each trip,
with the region's centers and measures it with array arithmetic:

* **Candidates.** Every pass measures each trip's distance to its region's
  candidates so far and draws new ones among all trips, far trips more likely
  (k-means||). The expected number of draws is the same for every region, large
  or small. Each pass also takes the farthest trip, so a region gets as many
  distinct candidates as it needs.
* **Starting centers.** Each candidate becomes the mean of the trips nearest to
  it, weighted by their number. These few weighted points a region are reduced
  to k centers by the best of several k-means++ starts.
* **Lloyd iterations** run over every usable trip: assign each point to its
  nearest center and average per (region, cluster). Every block is summed before
  the shuffle, also in a region that holds a third of the trips. Regions that have settled leave the later passes.
* Clusters are numbered by ascending center, compared value by value, so labels
  do not depend on partitioning or on the random draw.

The blocks and every pass's small model are Parquet tables in the shared
checkpoint folder, which cuts the lineage. Several k are fitted in the same passes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import materialize, remove_path, scratch_path
from wayfare.schemas import POINT_COLUMNS

COORDS = ["x0", "x1", "x2", "x3"]
CENTER = ["c0", "c1", "c2", "c3"]

# Largest number of centers that is broadcast to every task (about 50 bytes each).
MAX_BROADCAST_CENTERS = 500_000

# Centers a region that trips are compared with in columns; more are compared in an array, which is slower.
MAX_CENTER_COLUMNS = 16

# Points in a block at most (some 80 bytes each), and points that a task sorts into blocks at a time.
BLOCK_POINTS = 16_384
HELD_POINTS = 1_000_000


@dataclass(frozen=True)
class KMeansParams:
    k: int = 5
    seed: int = 42
    max_iter: int = 20
    tol: float = 1e-4
    # Passes that draw candidates, and the draws expected a pass and region.
    passes: int = 5
    draws: int = 40
    # k-means++ starts over the weighted candidates.
    n_init: int = 50


def route_label(cluster: Column) -> Column:
    """Cluster 0 is ``route-1``; a label only has meaning within its region."""
    return F.concat(F.lit("route-"), (cluster + 1).cast("string"))


def usable_points(trips: DataFrame, seed: int, passes: int) -> DataFrame:
    """Trips that can be fitted: a region and four known coordinates.

    ``draws0`` and so on hold a uniform draw in (0, 1] for each pass. They are
    hashes of the row (with its id when there is one), so they do not depend on
    partitioning.
    """
    cond = F.col("region").isNotNull()
    for c in POINT_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    salt = F.col("id") if "id" in trips.columns else F.monotonically_increasing_id()
    hashes = [F.xxhash64(F.lit(seed + i), salt.cast("long"), "region", *POINT_COLUMNS) for i in range(passes + 1)]
    return trips.where(cond).select(
        "region",
        *[F.col(src).alias(dst) for src, dst in zip(POINT_COLUMNS, COORDS)],
        *[((F.pmod(h, F.lit(1 << 52)) + 1).cast("double") / float(1 << 52)).alias(f"draws{i}") for i, h in enumerate(hashes)],
    )


def _pack_points(passes: int) -> Callable:
    """Blocks of one region's points: coordinates and draws as packed arrays, and the point with the lowest draw."""
    block_points, held_points = BLOCK_POINTS, HELD_POINTS
    names = [f"draws{i}" for i in range(passes + 1)]

    def pack(batches):
        import numpy as np
        import pyarrow as pa

        def blocks(held):
            table = pa.Table.from_batches(held).combine_chunks()
            region = table["region"].combine_chunks().dictionary_encode()
            codes = region.indices.to_numpy()
            order = np.lexsort((table["draws0"].to_numpy(), codes))
            points = np.stack([table[x].to_numpy()[order] for x in COORDS])
            draws = {name: table[name].to_numpy()[order] for name in names}
            ends = np.bincount(codes).cumsum()
            cuts = [(i, start, min(start + block_points, end)) for i, end in enumerate(ends) for start in range(ends[i - 1] if i else 0, end, block_points)]
            starts = [start for _, start, _ in cuts]
            return pa.RecordBatch.from_arrays(
                [
                    region.dictionary.take(pa.array([i for i, _, _ in cuts])),
                    pa.array(draws["draws0"][starts]),
                    *[pa.array(x[starts]) for x in points],
                    pa.array([points[:, start:end].tobytes() for _, start, end in cuts], pa.binary()),
                    *[pa.array([d[start:end].tobytes() for _, start, end in cuts], pa.binary()) for d in draws.values()],
                ],
                ["region", "draw", *CENTER, "points", *names],
            )

        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= held_points:
                yield blocks(held)
                held, rows = [], 0
        if held:
            yield blocks(held)

    return pack


def _passes(ks: list[int], p: KMeansParams) -> int:
    """Passes that draw candidates: enough for the largest k, as each finds one at least."""
    return max(p.passes, max(ks) - 1)


def packed_points(trips: DataFrame, ks: list[int], p: KMeansParams) -> DataFrame:
    """The usable points in blocks of one region each, so that a pass joins and measures whole blocks."""
    passes = _passes(ks, p)
    draws = ", ".join(f"draws{i} binary" for i in range(passes + 1))
    schema = f"region string, draw double, c0 double, c1 double, c2 double, c3 double, points binary, {draws}"
    return usable_points(trips, p.seed, passes).mapInArrow(_pack_points(passes), schema).repartition("region", "draw")


def _over_blocks(blocks: DataFrame, model: DataFrame, few: bool, measure: Callable, schema: str, draw: int = 0) -> DataFrame:
    """Apply ``measure`` to each block and its region's centers; the rows it gives get the region.

    ``model`` has a row for each region, with its centers as the array ``cs``. It
    is broadcast if they are ``few``, else joined by a shuffle on region.
    ``measure(points, draws, centers)`` gets arrays, the centers as a dictionary
    by column name in the order of ``k`` and ``cluster``, and returns columns.
    ``draw`` is the number of the pass whose draws it gets.
    """
    fields = model.schema["cs"].dataType.elementType.names
    by_region = F.broadcast(model) if few else model
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            found, sizes = [], []
            for points, draws, cs in zip(batch["points"], batch["draws"], batch["cs"]):
                centers = {name: field.to_numpy(zero_copy_only=False) for name, field in zip(fields, cs.values.flatten())}
                draws = np.frombuffer(draws.as_buffer())
                columns = measure(np.frombuffer(points.as_buffer()).reshape(4, -1), draws, centers)
                found.append(columns)
                sizes.append(len(columns[0]))
            if found:
                regions = batch["region"].take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                yield pa.RecordBatch.from_arrays([regions, *[pa.array(np.concatenate(c)) for c in zip(*found)]], ["region", *names])

    return blocks.select("region", "points", F.col(f"draws{draw}").alias("draws")).join(by_region, "region").mapInArrow(run, f"region string, {schema}")


def _few_centers(blocks: DataFrame, most: int) -> bool:
    """Whether up to ``most`` centers a region are few enough to be sent to every task."""
    return blocks.select("region").distinct().count() * most <= MAX_BROADCAST_CENTERS


def _measures() -> tuple[Callable, Callable, Callable]:
    """Array functions for use in tasks. They are nested so that Spark sends their code along."""

    def distances(points, centers):
        """Squared distances in pieces small enough for a core's cache: a slice of the points, the first center's position, a row for each center."""
        import numpy as np

        found = np.stack([centers[c] for c in CENTER])[:, :, None]
        width = max(1, min(points.shape[1], 4096))
        many = 8192 // width
        for start in range(0, points.shape[1], width):
            part = slice(start, start + width)
            for i in range(0, found.shape[1], many):
                d2 = points[:, None, part] - found[:, i : i + many]
                d2 *= d2
                yield part, i, d2.sum(0)

    def nearest(points, centers):
        """For each point the squared distance to its nearest center."""
        import numpy as np

        first = np.full(points.shape[1], np.inf)
        for part, _, d2 in distances(points, centers):
            first[part] = np.fmin(first[part], np.fmin.reduce(d2, 0))
        return first

    def two_nearest(points, centers):
        """For each point the position of its nearest center, the lowest on ties, and the squared distances to the nearest two."""
        import numpy as np

        at = np.zeros(points.shape[1], dtype="int64")
        first, second = np.full((2, points.shape[1]), np.inf)
        for part, start, rows in distances(points, centers):
            here, a, b = at[part], first[part], second[part]
            for i, d2 in enumerate(rows, start):
                np.putmask(here, d2 < a, i)
                np.fmin(b, np.fmax(a, d2), out=b)
                np.fmin(a, d2, out=a)
        return at, first, second

    def models(centers):
        """The positions of each k's centers."""
        import numpy as np

        for k in np.unique(centers["k"]):
            yield k, {name: values[centers["k"] == k] for name, values in centers.items()}

    return nearest, two_nearest, models


def _means(blocks: DataFrame, model: DataFrame, few: bool) -> DataFrame:
    """Each center with the number and mean of the points nearest to it: ``(region, k, cluster, c0..c3, n, x0..x3)``."""
    _, two_nearest, models = _measures()

    def sums(points, _, centers):
        import numpy as np

        found = []
        for k, own in models(centers):
            at, size = two_nearest(points, own)[0], len(own["cluster"])
            n = np.bincount(at, minlength=size)
            found.append([np.full(size, k), own["cluster"], *[own[c] for c in CENTER], n, *[np.bincount(at, x, size) for x in points]])
        return [np.concatenate(c) for c in zip(*found)]

    numbers = ", ".join(f"{c} double" for c in CENTER), ", ".join(f"{x} double" for x in COORDS)
    parts = _over_blocks(blocks, model, few, sums, f"k int, cluster int, {numbers[0]}, n long, {numbers[1]}")
    n = F.sum("n")
    means = [F.when(n > 0, F.sum(x) / F.nullif(n, F.lit(0))).alias(x) for x in COORDS]
    return parts.groupBy("region", "k", "cluster").agg(*[F.first(c).alias(c) for c in CENTER], n.alias("n"), *means)


def _candidates(blocks: DataFrame, passes: int, few: bool, p: KMeansParams, folder: str) -> DataFrame:
    """Points of each region that represent its trips, as one model a region.

    Every pass stores only the points it finds; the next one reads those of all passes before.
    """
    nearest, _, _ = _measures()
    draws_a_pass = p.draws

    def far_points(points, draws, centers):
        import numpy as np

        d2 = nearest(points, centers)
        # The region's cost in the pass before is at least today's, so it bounds the expected draws.
        drawn = (d2 > 0) & (draws * centers["cost"][0] <= draws_a_pass * d2)
        picks = np.flatnonzero(drawn)
        if d2.max() > 0:
            farthest = np.flatnonzero(d2 == d2.max())
            picks = np.append(picks, farthest[np.lexsort(points[::-1, farthest])[-1]])
        cost = np.zeros(len(picks))
        cost[-1:] = d2.sum()
        return [*points[:, picks], d2[picks], cost, drawn[picks]]

    point = F.struct(*CENTER)
    first = blocks.groupBy("region").agg(F.lit(float("inf")).alias("cost"), F.array(F.min_by(point, F.struct("draw", point))).alias("found"))
    found = materialize(first.withColumn("pass", F.lit(0)), f"{folder}/candidates-0")

    def model() -> DataFrame:
        rows = found.groupBy("region").agg(F.array_sort(F.collect_list(F.struct("pass", "found")))["found"].alias("all"), F.max_by("cost", "pass").alias("cost"))
        center = F.transform(F.flatten("all"), lambda c, i: F.struct(F.lit(0).alias("k"), i.alias("cluster"), *[c[x].alias(x) for x in CENTER], F.col("cost")))
        return rows.select("region", center.alias("cs"))

    for i in range(1, passes + 1):
        schema = "c0 double, c1 double, c2 double, c3 double, d2 double, cost double, drawn boolean"
        far = _over_blocks(blocks, model(), few, far_points, schema, i)
        new = far.groupBy("region").agg(
            F.sum("cost").alias("cost"),
            F.array_sort(F.array_union(F.collect_set(F.when(F.col("drawn"), point)), F.array(F.max_by(point, F.struct("d2", point))))).alias("found"),
        )
        found = found.unionByName(materialize(new.withColumn("pass", F.lit(i)), f"{folder}/candidates-{i}"))
    return model()


def _centers_by_region(centers: DataFrame, *keys: str) -> DataFrame:
    """One row per region holding its centers as ``array<struct<cluster, c0..c3>>``."""
    return centers.groupBy("region", *keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster", *CENTER))).alias("cs")
    )


def _reduce_candidates(ks: list[int], seed: int, n_init: int):
    """k-means on one region's weighted candidates, for every k that they allow."""
    import numpy as np
    import pandas as pd

    def distances(X, C):
        # Column by column: far quicker than a sum over an axis of four.
        a, b, c, d = ((X[:, None, i] - C[None, :, i]) ** 2 for i in range(4))
        return a + b + c + d

    def once(X, w, k, rng):
        d2, centers = np.full(len(X), np.inf), []
        for _ in range(k):
            chance = w if not centers else w * d2
            if chance.sum() <= 0:
                break
            # Several draws a center; the one that leaves the least cost stays.
            picks = rng.choice(len(X), 4, p=chance / chance.sum())
            left = np.minimum(d2, distances(X[picks], X))
            best = (left @ w).argmin()
            centers.append(X[picks[best]])
            d2 = left[best]
        C = np.array(centers)
        for _ in range(50):
            near = distances(X, C).argmin(1)
            share = (near[None] == np.arange(len(C))[:, None]) * w
            filled = share.sum(1) > 0
            moved = C.copy()
            moved[filled] = (share @ X)[filled] / share.sum(1)[filled, None]
            if np.array_equal(moved, C):
                break
            C = moved
        return (distances(X, C).min(1) * w).sum(), C

    def reduce(key: tuple, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values(CENTER)
        X, w = candidates[CENTER].to_numpy(), candidates["n"].to_numpy(dtype="float64")
        out = []
        for k in ks:
            rng = np.random.default_rng(seed)
            _, C = min((once(X, w, k, rng) for _ in range(n_init)), key=lambda fit: fit[0])
            rows = pd.DataFrame(C, columns=CENTER)
            rows.insert(0, "cluster", np.arange(len(C), dtype="int32"))
            rows.insert(0, "k", k)
            out.append(rows)
        table = pd.concat(out)
        table.insert(0, "region", key[0])
        return table

    return reduce


def _starting_models(blocks: DataFrame, ks: list[int], few: bool, p: KMeansParams, folder: str) -> DataFrame:
    """Starting centers, as one row a region; fewer than k where a region has fewer distinct points."""
    candidates = _candidates(blocks, _passes(ks, p), few, p, folder)
    weighted = _means(blocks, candidates, few).where("n > 0").select("region", "n", *[F.col(x).alias(c) for x, c in zip(COORDS, CENTER)])
    # Few bytes but much work a region: an explicit partition count keeps
    # adaptive execution from packing all regions into one task.
    spread = 4 * blocks.sparkSession.sparkContext.defaultParallelism
    schema = "region string, k int, cluster int, c0 double, c1 double, c2 double, c3 double"
    centers = weighted.repartition(spread, "region").groupBy("region").applyInPandas(
        _reduce_candidates(ks, p.seed, p.n_init), schema
    )
    return materialize(_models_by_region(centers), f"{folder}/start")


def _models_by_region(centers: DataFrame, *values: str) -> DataFrame:
    """One row per region with the centers of every k, as ``array<struct<k, cluster, c0..c3>>``."""
    return centers.groupBy("region").agg(F.array_sort(F.collect_list(F.struct("k", "cluster", *CENTER, *values))).alias("cs"))


def _lloyd_step(blocks: DataFrame, model: DataFrame, few: bool) -> DataFrame:
    """One Lloyd iteration; returns the new centers with ``shift``, the largest squared move in their model."""
    moved = [F.coalesce(x, c) for x, c in zip(COORDS, CENTER)]  # a center without trips stays
    move = sum((m - F.col(c)) ** 2 for m, c in zip(moved, CENTER))
    centers = _means(blocks, model, few).select("region", "k", "cluster", *[m.alias(c) for m, c in zip(moved, CENTER)], move.alias("move"))
    # The few centers of a region go to one task, which then needs no further shuffle.
    shift = F.max("move").over(Window.partitionBy("region", "k"))
    return _models_by_region(centers.repartition("region").withColumn("shift", shift), "shift")


def fit_models(blocks: DataFrame, ks: list[int], p: KMeansParams) -> DataFrame:
    """k-means for every region and every k of ``ks``: ``(region, k, cluster, c0..c3)``."""
    spark = blocks.sparkSession
    folder = scratch_path(spark, "kmeans")
    few = _few_centers(blocks, max(sum(ks), 2 * p.draws * _passes(ks, p)))
    model = _starting_models(blocks, ks, few, p, folder)
    settled = []

    def moving(c: Column) -> Column:
        return c["shift"] > p.tol * p.tol

    for i in range(p.max_iter):
        step = materialize(_lloyd_step(blocks, model, few), f"{folder}/iter-{i}")
        settled.append(step.select("region", F.inline(F.filter("cs", lambda c: ~moving(c)) if i + 1 < p.max_iter else F.col("cs"))))
        model = step.withColumn("cs", F.filter("cs", moving)).where(F.size("cs") > 0)
        if model.isEmpty():
            break
    centers = reduce(DataFrame.unionByName, settled).drop("shift")
    order = Window.partitionBy("region", "k").orderBy(*CENTER)
    result = materialize(centers.withColumn("cluster", (F.row_number().over(order) - 1).cast("int")), f"{folder}-centers")
    remove_path(spark, folder)
    return result


def fit_route_centers(trips: DataFrame, params: KMeansParams | None = None) -> DataFrame:
    """Fit k-means per region; returns ``(region, cluster, center ARRAY<DOUBLE>)``.

    The trips are any DataFrame with ``region`` and the four point columns.
    NULL regions and trips with a NULL coordinate are not fitted. A region with
    fewer than k distinct points gets one center for each.
    """
    p = params or KMeansParams()
    folder = scratch_path(trips.sparkSession, "points")
    blocks = materialize(packed_points(trips, [p.k], p), folder)
    try:
        return fit_models(blocks, [p.k], p).select("region", "cluster", F.array(*CENTER).alias("center"))
    finally:
        remove_path(trips.sparkSession, folder)


def compare_route_counts(trips: DataFrame, ks: list[int], params: KMeansParams | None = None) -> DataFrame:
    """How well k routes suit each region, for every k that its distinct points allow.

    ``cost`` is the total squared distance to the nearest center; ``silhouette``
    the mean of (b - a) / b over the trips, with a and b the distances to the
    nearest and second nearest center. ``best`` marks the region's highest
    silhouette, the smallest k on ties.
    """
    p = params or KMeansParams()
    _, two_nearest, by_k = _measures()

    def quality(points, _, centers):
        import numpy as np

        found = []
        for k, own in by_k(centers):
            _, a, b = two_nearest(points, own)
            a_b = np.sqrt(np.divide(a, b, out=np.ones_like(a), where=b > 0))
            found.append((k, len(a), a.sum(), (1 - a_b).sum()))
        return [np.array(c) for c in zip(*found)]

    folder = scratch_path(trips.sparkSession, "points")
    blocks = materialize(packed_points(trips, ks, p), folder)
    try:
        models = _centers_by_region(fit_models(blocks, ks, p), "k").where(F.size("cs") == F.col("k"))
        by_region = _models_by_region(models.select("region", "k", F.inline("cs")))
        parts = _over_blocks(blocks, by_region, _few_centers(blocks, sum(ks)), quality, "k int, points long, cost double, silhouette double")
        fits = parts.groupBy("region", "k").agg(
            F.sum("points").alias("points"), F.sum("cost").alias("cost"), (F.sum("silhouette") / F.sum("points")).alias("silhouette")
        )
        found = materialize(fits.join(models, ["region", "k"]), scratch_path(trips.sparkSession, "route-counts"))
    finally:
        remove_path(trips.sparkSession, folder)
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("silhouette"), "k"))
    centers = F.transform("cs", lambda c: F.array(*[c[x] for x in CENTER])).alias("centers")
    return found.select("region", "k", "points", centers, "cost", "silhouette", (rank == 1).alias("best"))


def center_table(centroids: DataFrame) -> DataFrame:
    """Saved centers as ``(region, cluster, c0..c3)``, one row per key."""
    return centroids.where(
        F.col("region").isNotNull() & F.col("cluster").isNotNull() & (F.size("center") == 4)
    ).dropDuplicates(["region", "cluster"]).select(
        "region",
        "cluster",
        *[F.col("center")[i].alias(c) for i, c in enumerate(CENTER)],
    )


def score_routes(trips: DataFrame, centroids: DataFrame, max_broadcast: int = MAX_BROADCAST_CENTERS) -> DataFrame:
    """Add ``cluster``, ``route`` and ``distance`` from a saved route model.

    A trip is scored when its region has centers and its four coordinates are
    known; otherwise the three columns are NULL. The model has a few rows per
    region; it is grouped to one row per region and broadcast after a count. Spark
    compiles the comparison when each center has columns of its own.
    """
    grouped = _centers_by_region(center_table(centroids))
    regions, most = grouped.agg(F.count(F.lit(1)), F.max(F.size("cs"))).first()
    if 0 < (most or 0) <= MAX_CENTER_COLUMNS:
        fields = [F.get("cs", F.lit(i))[c].alias(f"_{c}{i}") for i in range(most) for c in ("cluster", *CENTER)]
        centers = [{c: F.col(f"_{c}{i}") for c in ("cluster", *CENTER)} for i in range(most)]
        measured = F.array(*[F.when(c["cluster"].isNotNull(), _measured(c)) for c in centers])
    else:
        fields, measured = [F.col("cs").alias("_cs")], F.transform("_cs", _measured)
    model = grouped.select(F.col("region").alias("_model_region"), *fields)
    model = F.broadcast(model) if regions <= max_broadcast // 5 else model
    known = F.col("_model_region").isNotNull()
    for c in POINT_COLUMNS:
        known = known & F.col(c).isNotNull()
    return (
        trips.join(model, trips["region"] == model["_model_region"], "left")
        .withColumn("_best", F.when(known, F.array_min(measured)))
        .withColumn("cluster", F.col("_best")["cluster"])
        .withColumn("route", route_label(F.col("cluster")))
        .withColumn("distance", F.sqrt(F.col("_best")["d2"]))
        .drop("_best", *model.columns)
    )


def _measured(center: Column | dict[str, Column]) -> Column:
    """A trip's squared distance to a center, with the center's cluster."""
    d2 = sum((F.col(x) - center[c]) * (F.col(x) - center[c]) for x, c in zip(POINT_COLUMNS, CENTER))
    return F.struct(d2.alias("d2"), center["cluster"].alias("cluster"))


def route_costs(trips: DataFrame, centers: DataFrame) -> DataFrame:
    """Per region: trips used, number of clusters and total squared distance to the nearest center."""
    usable = trips.where(F.col("region").isNotNull())
    for c in POINT_COLUMNS:
        usable = usable.where(F.col(c).isNotNull())
    scored = score_routes(usable.select("region", *POINT_COLUMNS), centers)
    k = centers.groupBy("region").agg(F.count(F.lit(1)).cast("int").alias("k"))
    # Trips without a cluster add nothing; leaving them out first would compare every trip twice.
    cost = scored.groupBy("region").agg(F.count("cluster").alias("points"), F.sum(F.col("distance") * F.col("distance")).alias("cost"))
    return cost.join(k, "region").select("region", "points", "k", "cost")
