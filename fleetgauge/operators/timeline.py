"""Ordered time series operators that avoid sorting all of a key's rows in one task.

A window partitioned by device sends all rows of the busiest device to a single task. These
operators split each timeline into time slices and partition their windows by key and slice. State
is carried across slice boundaries by a summary with one or two rows per slice.

Inputs must have one row per key and timestamp (see ``deduplicate_by_timestamp``) and no null
timestamps. A window's row count is then bounded by the slice width in ms, regardless of key skew.

Slicing costs several shuffles, and a sparse key has nearly as many slices as rows. Operators
therefore skip it when ``short`` indicates that all timelines are small (see ``joins.split_hot_keys``).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import interval_index
from fleetgauge.operators.rows import with_columns, summarize
from fleetgauge.session import SLICE_MS, get_limit


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of a column that can be carried across time slices.

    ``of_slice`` is its SQL expression for a group, and ``so_far`` its SQL expression for an ordered window.
    """

    column: str
    of_slice: str
    so_far: str


def total(column: str) -> RunningAggregate:
    """Build a running sum aggregate."""
    return RunningAggregate(column, f"sum({column})", f"sum({column})")


def running_max(column: str) -> RunningAggregate:
    """Build a running maximum aggregate."""
    return RunningAggregate(column, f"max({column})", f"max({column})")


def last_non_null(column: str) -> RunningAggregate:
    """Build an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        column,
        f"max_by({column}, IF({column} IS NULL, NULL, _at))",
        f"last({column}, true)",
    )


def deduplicate_by_timestamp(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the row with the highest ``point_id`` per key and ``date_epoch``."""
    return summarize(
        df,
        [*keys, "date_epoch"],
        **{name: f"max_by({name}, point_id)" for name in columns},
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    time_column: str = "date_epoch",
    inclusive: bool = True,
    short: bool = False,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a column per aggregate, computed over the key's preceding rows and, if ``inclusive``, the current row.

    Only ``short`` timelines may have duplicate timestamps. Ties are ordered by ``then_by``.
    """
    if len({agg.column for agg in aggregates.values()}) < len(aggregates):
        raise ValueError("each fold needs a column of its own")
    if short:
        window = _over_clause(
            keys, ", ".join([time_column, *then_by]), _cumulative_frame(inclusive)
        )
        accumulated = with_columns(
            df, **{name: f"{agg.so_far} {window}" for name, agg in aggregates.items()}
        )
        return accumulated.filter(f"{time_column} IS NOT NULL")
    sliced = _assign_time_slices(df, time_column)
    return _accumulate_within_slices(
        sliced,
        _compute_slice_seeds(sliced, keys, aggregates),
        keys,
        aggregates,
        "_at",
        inclusive,
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], short: bool = False
) -> DataFrame:
    """Add ``previous_<column>`` from the key's previous row. ``columns`` must not contain nulls."""
    if short:
        return with_columns(
            df,
            **{
                f"previous_{name}": f"lag({name}) {_over_clause(keys, 'date_epoch')}"
                for name in columns
            },
        )
    return _with_adjacent_values(
        df, keys, {f"previous_{name}": f"lag({name})" for name in columns}
    )


def with_next(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` from the key's next row. ``columns`` must not contain nulls."""
    return _with_adjacent_values(
        df, keys, {f"next_{name}": f"lead({name})" for name in columns}
    )


def as_of(
    facts: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Join each fact to the latest non-null value of each column in ``changes`` at or before its epoch."""
    aggregates = {name: last_non_null(name) for name in columns}
    sliced_changes = _assign_time_slices(
        changes.select(*keys, "date_epoch", *columns), "date_epoch"
    )
    sliced_facts = _assign_time_slices(with_columns(facts, _fact="true"), "date_epoch")
    # A slice needs a seed row even if it contains no changes.
    slices = (
        sliced_facts.select(*keys, "_slice")
        .distinct()
        .unionByName(sliced_changes, allowMissingColumns=True)
    )
    merged = sliced_facts.unionByName(sliced_changes, allowMissingColumns=True)
    filled = _accumulate_within_slices(
        merged,
        _compute_slice_seeds(slices, keys, aggregates),
        keys,
        aggregates,
        "_at, _fact",
        inclusive=True,
    )
    return filled.filter("_fact").drop("_fact")


def find_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_column: str,
    least: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` consecutive rows with the same state, which must not be null.

    Each run has its ``first_epoch``, ``last_epoch`` and ``length``, the minimum of each column in
    ``least``, and the ``next_epoch`` and ``next_state`` that end it (null for the key's last run).
    """
    single_row_runs = _assign_time_slices(df, "date_epoch").select(
        *keys, "_slice", "_at", state_column, *least
    )
    single_row_runs = with_columns(
        single_row_runs,
        first_epoch="_at",
        length="1L",
        next_epoch="NULL",
        next_state="NULL",
        _run="1L",
    )
    partial_runs = _merge_adjacent_runs(single_row_runs, keys, state_column, least)

    # Only a slice's first and last runs can span a boundary, so only those are merged across slices.
    partial_runs = with_columns(
        partial_runs, _slice="IF(_run > 1 AND next_epoch IS NOT NULL, _slice, NULL)"
    )
    meets_min_length = F.col("length") >= min_length
    runs = _merge_adjacent_runs(
        partial_runs.filter(F.isnull("_slice") | meets_min_length),
        keys,
        state_column,
        least,
    ).filter(meets_min_length)
    last_epoch = F.col("_at").alias("last_epoch")
    return runs.select(
        *keys,
        state_column,
        "next_epoch",
        "next_state",
        "first_epoch",
        last_epoch,
        "length",
        *least,
    )


def with_rolling_aggregates(
    df: DataFrame, keys: Sequence[str], window_ms: int
) -> DataFrame:
    """Replace each row's ``count``, ``total`` and ``least`` with aggregates over the trailing ``window_ms``.

    Spark recomputes a sliding frame for every row, which is quadratic for a dense key. Instead, time
    is split into blocks of ``window_ms``, so each window combines two running aggregates: a prefix of one
    block and a suffix of the previous one. Rows with a null ``count`` get a result but do not contribute.
    """
    exploded = with_columns(
        df, _ahead="explode(IF(count IS NULL, array(0), array(0, 1)))"
    )
    blocks = with_columns(
        exploded,
        _block=interval_index("date_epoch", window_ms) + F.col("_ahead"),
        _offset=f"pmod(date_epoch, {window_ms})",
    )
    prefix_window = _over_clause(
        [*keys, "_block"], "_offset", "RANGE UNBOUNDED PRECEDING"
    )
    suffix_window = _over_clause(
        [*keys, "_block"],
        "_offset DESC",
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )

    def build_partial_aggregates(aggregate: str, column: str) -> tuple[str, str]:
        return (
            f"{aggregate}(IF(_ahead = 0, {column}, NULL)) {prefix_window}",
            f"{aggregate}(IF(_ahead = 1, {column}, NULL)) {suffix_window}",
        )

    rolling = with_columns(
        blocks,
        count="coalesce({}, 0) + coalesce({}, 0)".format(
            *build_partial_aggregates("sum", "count")
        ),
        total="coalesce({}, 0) + coalesce({}, 0)".format(
            *build_partial_aggregates("sum", "total")
        ),
        least="least({}, {})".format(*build_partial_aggregates("min", "least")),
    )
    return rolling.filter("_ahead = 0").drop("_ahead", "_block", "_offset")


def _over_clause(partition_by: Sequence[str], order_by: str, frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"


def _cumulative_frame(inclusive: bool) -> str:
    return f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"


def _assign_time_slices(df: DataFrame, time_column: str) -> DataFrame:
    return with_columns(
        df,
        _at=time_column,
        _slice=interval_index(time_column, get_limit(df.sparkSession, SLICE_MS)),
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    state_column: str,
    least: Sequence[str],
) -> DataFrame:
    """Merge consecutive partial runs with the same state within each slice, and number the results as ``_run``.

    ``_at`` is a partial run's last timestamp. It can extend another only if its own ``_run`` is 1. Run
    aggregates are computed on the last partial run by windows sharing one sort, so no task holds a table of runs.
    """
    slice_window = _over_clause([*keys, "_slice"], "_at")
    cumulative_window = _over_clause(
        [*keys, "_slice"], "_at", _cumulative_frame(inclusive=True)
    )
    flagged = with_columns(
        partial_runs,
        _opens=f"_run > 1 OR NOT lag({state_column}) {slice_window} <=> {state_column}",
        _rows=f"sum(length) {cumulative_window}",
        next_epoch=f"coalesce(next_epoch, lead(first_epoch) {slice_window})",
        next_state=f"coalesce(next_state, lead({state_column}) {slice_window})",
    )
    accumulated = with_columns(
        flagged,
        _run=f"count_if(_opens) {cumulative_window}",
        first_epoch=f"max(IF(_opens, first_epoch, NULL)) {cumulative_window}",
        length=f"_rows - max(IF(_opens, _rows - length, NULL)) {cumulative_window}",
    )
    min_exprs = {
        name: f"(min(struct(-_run, {name} IS NULL, {name})) {cumulative_window}).{name}"
        for name in least
    }
    return (
        with_columns(accumulated, **min_exprs)
        .filter(f"NOT next_state <=> {state_column}")
        .drop("_opens", "_rows")
    )


def _with_adjacent_values(
    df: DataFrame, keys: Sequence[str], offset_exprs: Mapping[str, str]
) -> DataFrame:
    """Evaluate lag/lead expressions within each slice, then across the boundary rows of each key's slices."""
    slice_window = _over_clause([*keys, "_slice"], "_at")
    sliced = with_columns(
        _assign_time_slices(df, "date_epoch"),
        _is_edge=f"lag(_at) {slice_window} IS NULL OR lead(_at) {slice_window} IS NULL",
        **{name: f"{expr} {slice_window}" for name, expr in offset_exprs.items()},
    )
    # Both union branches reuse one shuffle, and only the boundary rows are shuffled again.
    cross_slice_exprs = {
        name: f"coalesce({name}, {expr} {_over_clause(keys, '_at')})"
        for name, expr in offset_exprs.items()
    }
    boundary_rows = with_columns(sliced.filter("_is_edge"), **cross_slice_exprs)
    return (
        sliced.filter("NOT _is_edge")
        .unionByName(boundary_rows)
        .drop("_at", "_slice", "_is_edge")
    )


def _compute_slice_seeds(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return one seed row per key and slice, aggregating all preceding slices."""
    summaries = summarize(
        sliced,
        [*keys, "_slice"],
        **{agg.column: agg.of_slice for agg in aggregates.values()},
    )
    preceding_window = _over_clause(keys, "_slice", _cumulative_frame(inclusive=False))
    return with_columns(
        summaries,
        **{
            agg.column: f"{agg.so_far} {preceding_window}"
            for agg in aggregates.values()
        },
    )


def _accumulate_within_slices(
    sliced: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    order_by: str,
    inclusive: bool,
) -> DataFrame:
    """Compute running aggregates within each slice. Seed rows have a null timestamp, so they sort first."""
    slice_window = _over_clause(
        [*keys, "_slice"], order_by, _cumulative_frame(inclusive)
    )
    seeded = sliced.unionByName(seeds, allowMissingColumns=True)
    accumulated = with_columns(
        seeded,
        **{name: f"{agg.so_far} {slice_window}" for name, agg in aggregates.items()},
    )
    return accumulated.filter("_at IS NOT NULL").drop("_at", "_slice")
