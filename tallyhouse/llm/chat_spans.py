"""Split conversations of any length into spans of turns using only their token counts.

A window's end depends on its start, and therefore on all preceding windows. Prefix sums first give
the end of a candidate window starting at each turn. The actual windows are the candidates reachable
from the conversation's first turn, which are found by pointer jumping. No task holds more turns
than can fit in three windows, and no text is shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import named_struct
from tallyhouse.llm.storage import Store, steps, store


def plan_spans(
    turns: DataFrame, window_tokens: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Return each window's range of new turns, from ``position`` to ``end`` (exclusive).

    Args:
        turns: one row per turn, with its global ``position`` and ``tokens`` (at least 1), plus the
            conversation's ``start`` position, ``size`` in turns, and ``system_tokens`` (tokens in
            the leading system turn, or 0 if there is none). The last three are passed through.
    """
    with steps(turns.sparkSession, "chat_spans") as checkpoint:
        candidates = checkpoint(
            _candidate_spans(turns, window_tokens, history_turns, history_tokens)
        )
        return store(
            candidates.join(
                _find_reachable_positions(candidates, checkpoint), "position"
            ),
            "chat_spans",
        )


def _candidate_spans(
    turns: DataFrame, window_tokens: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Compute the ``end`` of the candidate window starting at each turn."""
    position = F.col("position")
    block_size = max(window_tokens, history_turns) + 2
    primary_block = F.expr(f"position div {block_size}")
    # Replicate turns so each block has all that its windows may repeat as history or extend to.
    blocks = F.sequence(
        primary_block - 1, F.expr(f"(position + {history_turns}) div {block_size}")
    )
    block_spec = Window.partitionBy("start", "block")
    ordered_spec = block_spec.orderBy(position)

    after_system = F.col("start") + (F.col("system_tokens") > 0).cast("int")
    tokens = F.when(position < after_system, 0).otherwise(F.col("tokens"))
    with_sums = turns.withColumn("block", F.explode(blocks))
    with_sums = with_sums.withColumn("through", F.sum(tokens).over(ordered_spec))
    end_offset = F.col("through")
    available_tokens = window_tokens - F.col("system_tokens")
    start_offset = end_offset - tokens
    history_offsets = F.collect_list(start_offset).over(
        ordered_spec.rowsBetween(-history_turns, 0)
    )
    min_offset = F.greatest(
        end_offset - available_tokens, start_offset - history_tokens
    )
    limit = (
        F.coalesce(
            F.array_min(F.filter("recent", lambda n: n >= min_offset)), start_offset
        )
        + available_tokens
    )

    # Sorting limits together with the running totals puts each right after the last turn that fits.
    events = named_struct(mark=end_offset, is_limit=F.lit(False)), named_struct(
        mark=limit, is_limit=F.lit(True)
    )
    with_events = with_sums.withColumn("recent", history_offsets).select(
        "*", F.inline(F.array(*events))
    )
    last_position = F.max(F.when(~F.col("is_limit"), position)).over(
        block_spec.orderBy("mark", "is_limit")
    )
    end = F.least(
        F.greatest(last_position, position, after_system) + 1,
        F.col("start") + F.col("size"),
    )
    with_end = with_events.withColumn("end", end)
    candidates = with_end.filter(F.col("is_limit") & (F.col("block") == primary_block))
    return candidates.select("position", "end", "start", "size", "system_tokens")


def _find_reachable_positions(candidates: DataFrame, checkpoint: Store) -> DataFrame:
    """Find the window positions reachable from each conversation's start by pointer jumping."""
    target = F.when(F.col("end") < F.col("start") + F.col("size"), F.col("end")).alias(
        "target"
    )
    pointers = candidates.select(
        "position", target, F.expr("position = start AS is_reached")
    )
    while not (
        active := pointers.filter("is_reached AND target IS NOT NULL")
    ).isEmpty():
        next_hops = pointers.select(
            F.col("position").alias("target"), F.col("target").alias("further")
        )
        newly_reached = active.select(
            F.col("target").alias("position"), F.lit(True).alias("is_new")
        )
        doubled = pointers.filter(F.isnotnull("target")).join(
            next_hops, "target", "left"
        )
        terminal = pointers.filter(F.isnull("target"))
        merged = doubled.unionByName(terminal, allowMissingColumns=True).join(
            newly_reached, "position", "left"
        )
        is_reached = (F.col("is_reached") | F.isnotnull("is_new")).alias("is_reached")
        pointers = checkpoint(
            merged.select("position", F.col("further").alias("target"), is_reached)
        )
    return pointers.filter("is_reached").select("position")
