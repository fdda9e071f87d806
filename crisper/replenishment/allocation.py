"""Allocate units to bids subject to two shared capacity limits."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crisper.functions.numbers import positive_part, total
from crisper.operators.columns import union_tables
from crisper.operators.ordering import with_running_sums
from crisper.session import materialize

log = logging.getLogger(__name__)

# Maximum number of changed group keys to broadcast. Above this, all groups are recomputed.
MAX_CHANGED_GROUPS = 1_000_000


@dataclass(frozen=True)
class AllocationLimit:
    """A cap on total units for bids sharing the same `keys`; `amount` names the capacity column."""

    keys: Sequence[str]
    amount: str


def allocate(
    bids: DataFrame,
    priority: Sequence[str],
    first_limit: AllocationLimit,
    second_limit: AllocationLimit,
) -> DataFrame:
    """Allocate each bid's requested `units` in priority order, adding a `granted` column.

    The result matches sequential greedy allocation, but uses deferred acceptance (Gale and
    Shapley, 1962) to evaluate all groups in parallel. The first limit offers units to its
    highest-priority bids, and the second accepts the highest-priority offers up to its capacity.
    Rejected units are offered to other bids in the next iteration, until none are rejected. After
    the first iteration, only groups containing a changed bid are re-sorted.
    """
    state = materialize(bids.withColumn("open", F.col("units")))
    was_reduced = None
    while True:
        offered = _apply_limit(
            state, priority, first_limit, "open", "offered", was_reduced
        )
        offer_changed = (
            None if was_reduced is None else F.col("offered") != F.col("answered")
        )
        granted = _apply_limit(
            materialize(offered),
            priority,
            second_limit,
            "offered",
            "granted",
            offer_changed,
        )
        was_reduced = F.col("granted") < F.col("offered")
        observation = Observation()
        open_units = F.when(was_reduced, F.col("granted")).otherwise(F.col("open"))
        next_state = granted.withColumns(
            {"open": open_units, "answered": F.col("offered")}
        )
        rejected_units = total(F.col("offered") - F.col("granted")).alias("units")
        state = materialize(next_state.observe(observation, rejected_units))
        log.info("%d offered units found no room", observation.get["units"])
        if not observation.get["units"]:
            return state.drop("open", "offered", "answered")


def _apply_limit(
    bids: DataFrame,
    priority: Sequence[str],
    limit: AllocationLimit,
    request_col: str,
    output_col: str,
    has_changed: Column | None,
) -> DataFrame:
    """Cap bids at their group's remaining capacity; with `has_changed`, skip unchanged groups."""
    pending, unchanged = bids, []
    if has_changed is not None:
        groups = bids.filter(has_changed).select(*limit.keys).distinct()
        if (
            len(arrow_keys := groups.limit(MAX_CHANGED_GROUPS + 1).toArrow())
            <= MAX_CHANGED_GROUPS
        ):
            changed_keys = F.broadcast(bids.sparkSession.createDataFrame(arrow_keys))
            pending = bids.join(changed_keys, list(limit.keys), "left_semi")
            unchanged = [bids.join(changed_keys, list(limit.keys), "left_anti")]
    cumulative = with_running_sums(
        pending, priority, {"queue": F.col(request_col)}, by=limit.keys, like=bids
    )
    excess = positive_part(F.col("queue") - F.col(limit.amount))
    allocated = cumulative.withColumn(
        output_col, positive_part(F.col(request_col) - excess)
    ).drop("queue")
    return union_tables(allocated, *unchanged)
