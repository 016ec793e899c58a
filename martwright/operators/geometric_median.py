"""Per-group geometric median: the position that minimizes the mean distance to a set of points.

The solver starts at the coordinate-wise median and takes damped Newton steps. Full damping gives
Weiszfeld's step, which always descends; damping decreases after each accepted step. Distances are
slightly smoothed so that the solver also converges when the optimum is one of the input points.

The stopping criterion bounds the error. The mean distance is convex and the distance to the optimum
is at most twice its value, so a gradient norm of g bounds the relative optimality gap by 2g.
Including the smoothing error, the result is within 0.1% plus 1e-6 of the true minimum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    count,
    expr,
    greatest,
    hypot,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    transform,
    when,
)

from martwright.functions.columns import task_shard
from martwright.operators.joins import skew_safe_join, filter_by_keys
from martwright.operators.sets import union_all
from martwright.session import shuffle_partitions
from martwright.sources.scratch import materialize, materialize_with_metrics

# Groups with at most this many points are collected into an array and solved in a single row.
MAX_IN_ROW_POINTS = 1024
_IN_ROW_ITERATIONS = 64
_MAX_PASSES = 200
_SHRINK_BELOW = 0.1

_GRADIENT_LIMIT = 2e-4
_SUM_FIELDS = ("distance", "cost", "pull_x", "pull_y", "stiffness", "xx", "xy", "yy")


def geometric_medians(
    points: DataFrame, key: str, max_in_row_points: int = MAX_IN_ROW_POINTS
) -> DataFrame:
    """Return the point count (`points`), geometric median (`x`, `y`) and `mean_distance` per `key`.

    Input coordinates `x` and `y` must be finite. Small groups iterate within a single pass. Larger
    groups are never collected into one task: each iteration is one distributed aggregation.
    """
    sites = materialize(points.groupBy(key, "x", "y").agg(count("*").alias("weight")))
    states = materialize(_init_search_state(points, key))
    states = _solve_small_groups(sites, states, key, max_in_row_points)
    converged, scanned_points = [], 0
    for _ in range(_MAX_PASSES):
        states, metrics = materialize_with_metrics(
            states,
            points=F.sum("points"),
            open_points=expr("sum(IF(state.settled, 0, points))"),
        )
        converged.append(states.filter("state.settled"))
        if not metrics["open_points"]:
            mean_sql = "state.sums.distance / points AS mean_distance"
            return union_all(converged).selectExpr(
                key, "points", "state.at.x", "state.at.y", mean_sql
            )

        states = states.filter("NOT state.settled")
        scanned_points = scanned_points or metrics["points"]
        # Once most points belong to converged groups, drop them so later passes scan less data.
        if metrics["open_points"] < scanned_points * _SHRINK_BELOW:
            sites = materialize(filter_by_keys(sites, states, [key]))
            scanned_points = metrics["open_points"]
        states = _run_distributed_step(sites, states, key)
    raise RuntimeError(f"some medians have not settled after {_MAX_PASSES} passes")


def _init_search_state(points: DataFrame, key: str) -> DataFrame:
    """Initialize each group's state at the approximate coordinate-wise median of its largest shard."""
    quartiles = [
        percentile_approx(axis, [0.25, 0.5, 0.75], 1000).alias(axis) for axis in "xy"
    ]
    state = struct(
        expr("max_by(struct(x[1] AS x, y[1] AS y), size)").alias("at"),
        _zero_sums().withField("stiffness", lit(1.0)).alias("sums"),
        lit(1.0).alias("damping"),
        lit(False).alias("settled"),
    )
    # In every shard, the minimum mean distance is at least a quarter of either interquartile range.
    spread = expr("sum(size * greatest(x[2] - x[0], y[2] - y[0])) / sum(size)")
    return (
        points.withColumn("shard", task_shard())
        .groupBy(key, "shard")
        .agg(count("*").alias("size"), *quartiles)
        .groupBy(key)
        .agg(
            F.sum("size").alias("points"),
            (5e-7 + 1e-4 * spread).alias("smoothing"),
            state.alias("state"),
        )
    )


def _solve_small_groups(
    sites: DataFrame, states: DataFrame, key: str, max_points: int
) -> DataFrame:
    def add_terms(acc: Column, offset: Column) -> Column:
        return struct(
            *(
                (acc[name] + term).alias(name)
                for name, term in _objective_terms(offset).items()
            )
        )

    def step(state: Column, _: Column) -> Column:
        def evaluate(trial: Column) -> Column:
            offsets = transform("sites", lambda site: _site_offset(site, trial))
            return aggregate(
                offsets,
                _zero_sums(),
                add_terms,
                lambda sums: _update_state(state, trial, sums),
            )

        # Wrap the trial position in a one-element array so it is evaluated once, not per point.
        next_state = transform(array(_next_trial_position(state)), evaluate)[0]
        return when(state.settled, state).otherwise(next_state)

    small_groups = states.filter(col("points") <= max_points)
    # The solver is CPU-heavy for its input size, so fix the partition count to prevent coalescing.
    num_partitions = shuffle_partitions(sites.sparkSession)
    updated_states = (
        skew_safe_join(sites, small_groups, [key], "left_semi")
        .repartition(num_partitions, key)
        .groupBy(key)
        .agg(collect_list(struct("x", "y", "weight")).alias("sites"))
        .join(small_groups, key)
        .withColumn(
            "state", aggregate(array_repeat(lit(0), _IN_ROW_ITERATIONS), "state", step)
        )
    )
    return updated_states.select(states.columns).union(
        states.filter(col("points") > max_points)
    )


def _run_distributed_step(sites: DataFrame, states: DataFrame, key: str) -> DataFrame:
    trials = states.withColumn("trial", _next_trial_position(col("state")))
    sums = (
        skew_safe_join(sites, trials.select(key, "trial", "smoothing"), [key], "inner")
        .withColumn("offset", _site_offset(struct("x", "y", "weight"), col("trial")))
        .groupBy(key)
        .agg(
            *(
                F.sum(term).alias(name)
                for name, term in _objective_terms(col("offset")).items()
            )
        )
    )
    next_state = _update_state(col("state"), col("trial"), struct(*_SUM_FIELDS))
    return trials.join(sums, key).withColumn("state", next_state).select(states.columns)


def _zero_sums() -> Column:
    return struct(*(lit(0.0).alias(name) for name in _SUM_FIELDS))


def _site_offset(site: Column, trial: Column) -> Column:
    """Return a site's offset from the trial position, with its smoothed distance `r` and weight."""
    dx = site.x - trial.x
    dy = site.y - trial.y
    smoothing = col("smoothing")
    r = sqrt(dx * dx + dy * dy + smoothing * smoothing)
    return struct(
        dx.alias("dx"), dy.alias("dy"), r.alias("r"), site.weight.alias("weight")
    )


def _objective_terms(offset: Column) -> dict[str, Column]:
    """Return one site's contributions to the total distance, its gradient and its Hessian."""
    dx = offset.dx
    dy = offset.dy
    r = offset.r
    weight = offset.weight
    ux = dx / r
    uy = dy / r
    weiszfeld_weight = weight / r
    return {
        "distance": weight * hypot(dx, dy),
        "cost": weight * r,
        "pull_x": weight * ux,
        "pull_y": weight * uy,
        "stiffness": weiszfeld_weight,
        "xx": weiszfeld_weight * ux * ux,
        "xy": weiszfeld_weight * ux * uy,
        "yy": weiszfeld_weight * uy * uy,
    }


def _next_trial_position(state: Column) -> Column:
    """Solve the 2 x 2 damped Newton system for the next trial position."""
    sums = state.sums
    newton_weight = 1 - state.damping
    xx = sums.stiffness - newton_weight * sums.xx
    yy = sums.stiffness - newton_weight * sums.yy
    xy = -newton_weight * sums.xy
    determinant = xx * yy - xy * xy
    return struct(
        (state.at.x + (yy * sums.pull_x - xy * sums.pull_y) / determinant).alias("x"),
        (state.at.y + (xx * sums.pull_y - xy * sums.pull_x) / determinant).alias("y"),
    )


def _update_state(state: Column, trial: Column, sums: Column) -> Column:
    """Accept the trial and reduce damping, or reject it and increase damping if the cost rose.

    A fully damped step is always accepted.
    """
    is_converged = hypot(sums.pull_x, sums.pull_y) <= col("points") * _GRADIENT_LIMIT
    # An accepted step that does not reduce the cost has hit the limit of floating-point precision.
    is_stalled = (state.sums.cost > 0) & (sums.cost >= state.sums.cost)
    accepted = struct(
        trial.alias("at"),
        sums.alias("sums"),
        greatest(state.damping / 4, lit(1e-9)).alias("damping"),
        (is_converged | is_stalled).alias("settled"),
    )
    rejected = state.withField("damping", least(state.damping * 8, lit(1.0)))
    return when(
        (state.damping >= 1) | (sums.cost <= state.sums.cost), accepted
    ).otherwise(rejected)
