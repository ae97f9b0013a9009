"""Interleave sources according to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. Block `k` of a source with weight `w` is released at slot
`floor(k / w)` and is due before slot `ceil((k + 1) / w)`, and each slot is assigned to the released block with
the earliest deadline. After any number of slots, every source is less than one block from its target share.

With integer weights the schedule repeats every *period* slots, where the period is the sum of the weights.
Only one period is computed: on the driver if it is short, and in parallel otherwise. Each block's slot is then
derived from its *turn*, its index among its source's blocks within the period.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cardledger.llm.deadlines import LAST_SLOT, assign_slots
from cardledger.llm.documents import document_id, document_key
from cardledger.llm.tasks import CHUNK_ROWS, map_partitions
from cardledger.operators.joins import skew_lookup_join
from cardledger.operators.ordering import with_row_numbers
from cardledger.operators.sizes import get_shuffle_partitions
from cardledger.sinks.scratch import materialize

# Periods of up to this many slots are faster to schedule sequentially on the driver.
SHORT_PERIOD = 10_000
MIN_SLICE_ROWS = 500

# Key for the null source. Other keys are hex-encoded, which preserves their order and sorts them before this one.
_DEFAULT_SOURCE_KEY = "~"

Weights = Mapping[str | None, float] | DataFrame


def compute_tempered_targets(documents: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a `weight` per `source` that downsamples large sources and can be met without repeating documents.

    A source's target is proportional to its size raised to `exponent`, capped at its actual size. Small sources
    are therefore used in full and only large ones are downsampled. The null source is treated like any other.
    """
    sizes = materialize(
        documents.groupBy(F.col("source").cast("string")).count(), "source-sizes"
    )
    total, tempered_total = sizes.agg(
        F.sum("count"), F.sum(F.pow("count", exponent))
    ).first()
    scale = total / tempered_total if total else 0
    target_count = F.least("count", F.round(F.pow("count", exponent) * scale)).cast(
        "bigint"
    )
    return sizes.select("source", target_count.alias("weight"))


def collect_tempered_weights(
    documents: DataFrame, exponent: float = 0.5
) -> dict[str | None, int]:
    """Collect `compute_tempered_targets` into a dict to inspect or adjust. With many sources, use the DataFrame."""
    return dict(compute_tempered_targets(documents, exponent).collect())


def compute_integer_quotas(weights: Sequence[float]) -> list[int]:
    """Return the smallest integer block counts per period that are exactly proportional to the weights."""
    exact_weights = [_to_fraction(weight) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    quotas = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*quotas)
    return [quota // divisor for quota in quotas]


def earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period. Deadline ties go to the source with the lowest index."""
    period = sum(quotas)
    slots: list[list[int]] = [[] for _ in quotas]
    pending = [(0, source) for source in range(len(quotas))]
    ready = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            deadline = math.ceil(
                Fraction((len(slots[source]) + 1) * period, quotas[source])
            )
            heapq.heappush(ready, (deadline, source))
        _, source = heapq.heappop(ready)
        slots[source].append(slot)
        heapq.heappush(pending, (len(slots[source]) * period // quotas[source], source))
    return slots


def schedule_mixture(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a slot in a mixture that ends at the first slot whose source is exhausted.

    Rows whose `source` is null or missing from the weights form a single source, whose weight is keyed by
    `None`. Rows from a source without a positive weight get no slot, and a weighted source with no rows is
    ignored. Duplicate rows count as separate documents. The `text` column is optional and only breaks ties
    between rows with the same id. Blocks past the end of the mixture still get a unique slot between their
    release and deadline.

    Args:
        weights: relative shares of blocks, as a mapping or a DataFrame of `source` and an integer `weight`.
            Weights so skewed that a deadline would overflow 64 bits raise an error.
        block_size: documents per block. A source's last block may have fewer.
        epochs: maximum number of passes over each source, all in the same order. Each row appears once per epoch.

    Returns:
        `document` (the input row as a struct), `weight` (its source's share), `epoch`, `block`, `place` (position
        in the block), `release`, `deadline`, `slot` and `selected` (whether the slot is before the mixture's end).
    """
    if block_size < 1 or epochs < 1 or not _are_valid_weights(weights):
        raise ValueError(
            "block size and epochs must be positive, with weights of 0 or more, whole ones in a table"
        )
    sources, plan, period = _build_source_plan(documents, weights, block_size, epochs)
    schedule = (
        _schedule_short_period(plan, period)
        if period <= SHORT_PERIOD
        else _schedule_long_period(plan, period)
    )

    def with_slots(blocks: DataFrame) -> DataFrame:
        # A period longer than LAST_SLOT never repeats, so clamping it does not change the offset.
        offset = F.expr("block div turns") * min(period, LAST_SLOT)
        joined = skew_lookup_join(
            blocks.withColumn("turn", F.expr("block % turns")),
            schedule,
            ["stream", "turn"],
        )
        return joined.withColumns(
            {name: offset + F.col(name) for name in ("release", "deadline", "slot")}
        )

    end_slot = (
        with_slots(plan.withColumn("block", F.col("blocks") * epochs))
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    keyed_docs = documents.select(
        F.struct("*").alias("document"),
        _source_key().alias("name"),
        F.xxhash64(F.lit(seed), "doc_id").alias("lot"),
        (document_key() if "text" in documents.columns else document_id()).alias("key"),
    )
    keyed_docs = skew_lookup_join(keyed_docs, sources.drop("size"), ["name"])
    total_rows = sources.agg(F.sum("size")).first()[0] or 0
    slice_rows = max(
        total_rows // (2 * get_shuffle_partitions(documents)), MIN_SLICE_ROWS
    )
    ranked = with_row_numbers(
        keyed_docs, "rank", ["lot", "key"], ["stream"], start=0, slice_rows=slice_rows
    )
    ranked = ranked.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    return with_slots(
        ranked.withColumn("block", F.expr(f"epoch * blocks + rank div {block_size}"))
    ).select(
        "document",
        F.coalesce("weight", F.lit(0.0)).alias("weight"),
        "epoch",
        "block",
        (F.col("rank") % block_size).alias("place"),
        "release",
        "deadline",
        "slot",
        F.coalesce(F.col("slot") < end_slot, F.lit(False)).alias("selected"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    block_size: int = 1,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by `schedule_mixture` in mixture order, preserving all columns."""
    schedule = schedule_mixture(documents, weights, block_size, epochs, seed)
    return schedule.filter("selected").orderBy("slot", "place").select("document.*")


def _to_fraction(weight: float) -> Fraction:
    """Convert a weight to a simple fraction (e.g. 1/3) if that round-trips, otherwise to its exact decimal value."""
    exact = Fraction(str(weight))
    simplified = exact.limit_denominator(10**6)
    return (
        simplified
        if isinstance(weight, float) and float(simplified) == weight
        else exact
    )


def _are_valid_weights(weights: Weights) -> bool:
    if isinstance(weights, DataFrame):
        return (
            isinstance(weights.schema["weight"].dataType, IntegralType)
            and weights.filter("weight < 0").isEmpty()
        )
    return all(weight >= 0 for weight in weights.values())


def _source_key() -> Column:
    return F.coalesce(F.hex(F.col("source").cast("string")), F.lit(_DEFAULT_SOURCE_KEY))


def _build_source_plan(
    documents: DataFrame, weights: Weights, block_size: int, epochs: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the per-source plan, the per-stream plan and the period. Sources not in `weights` share one stream."""
    if isinstance(weights, DataFrame):
        configured = weights.groupBy(_source_key().alias("stream")).agg(
            F.sum("weight").alias("turns")
        )
    else:
        names = documents.sparkSession.createDataFrame(
            pa.table({"source": pa.array(list(weights), pa.string())})
        )
        configured = names.withColumn("stream", _source_key())
    sizes = documents.groupBy(_source_key().alias("name")).agg(
        F.count("*").alias("size")
    )
    sources = sizes.join(
        configured.select("stream"), F.col("name") == F.col("stream"), "left"
    ).fillna(_DEFAULT_SOURCE_KEY, "stream")
    sources = materialize(sources, "source-streams")
    streams = sources.groupBy("stream").agg(
        F.expr(f"(sum(size) + {block_size - 1}) div {block_size}").alias("blocks")
    )
    streams = streams.join(configured, "stream")
    plan, period = (
        _quotas_from_table(streams)
        if isinstance(weights, DataFrame)
        else _quotas_from_mapping(streams, weights)
    )
    if period > SHORT_PERIOD:
        # Stop at the first turn for which a source has no block; later turns cannot affect the selected slots.
        plan = plan.withColumn("turns", F.least("turns", F.col("blocks") * epochs + 1))
    return (
        materialize(
            skew_lookup_join(sources, plan.drop("quota"), ["stream"]), "source-plan"
        ),
        plan,
        period,
    )


def _quotas_from_table(streams: DataFrame) -> tuple[DataFrame, int]:
    """Like `_quotas_from_mapping`, for streams that already have `turns`. Only the period is collected."""
    plan = materialize(streams.filter("turns > 0"), "stream-quotas")
    period = plan.agg(F.sum("turns")).first()[0] or 0
    return (
        plan.withColumns(
            {"quota": F.hex("turns"), "weight": F.col("turns") / max(period, 1)}
        ),
        period,
    )


def _quotas_from_mapping(
    streams: DataFrame, weights: Mapping[str | None, float]
) -> tuple[DataFrame, int]:
    """Return the positively weighted streams and the period. `quota` is hex-encoded because it may exceed 64 bits."""
    active_streams = [stream for stream in streams.collect() if weights[stream.source]]
    quotas = compute_integer_quotas(
        [weights[stream.source] for stream in active_streams]
    )
    period = sum(quotas)
    if any(
        stream.blocks * period > LAST_SLOT * quota
        for stream, quota in zip(active_streams, quotas)
    ):
        raise ValueError(
            "the weights are so far apart that a deadline would not fit in 64 bits"
        )
    plan = {
        "stream": pa.array([stream.stream for stream in active_streams], pa.string()),
        "blocks": pa.array([stream.blocks for stream in active_streams], pa.int64()),
        "turns": pa.array([min(quota, LAST_SLOT) for quota in quotas], pa.int64()),
        "quota": pa.array([f"{quota:X}" for quota in quotas], pa.string()),
        "weight": pa.array([quota / period for quota in quotas], pa.float64()),
    }
    return streams.sparkSession.createDataFrame(pa.table(plan)), period


def _scheduling_window(turn: int, quota: int, period: int) -> tuple[int, int]:
    """Return the release slot and deadline for a source's turn."""
    return turn * period // quota, ((turn + 1) * period + quota - 1) // quota


def _schedule_short_period(plan: DataFrame, period: int) -> DataFrame:
    """Return `release`, `deadline` and `slot` per `stream` and `turn`. Collects at most `period` streams."""
    quotas = dict(sorted(plan.select("stream", "turns").collect()))
    int_columns = ("turn", "release", "deadline", "slot")
    schema = pa.schema(
        {"stream": pa.string(), **dict.fromkeys(int_columns, pa.int64())}
    )
    rows = [
        dict(
            zip(
                schema.names,
                (stream, turn, *_scheduling_window(turn, quotas[stream], period), slot),
            )
        )
        for stream, slots in zip(quotas, earliest_deadline_first(list(quotas.values())))
        for turn, slot in enumerate(slots)
    ]
    return plan.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def _schedule_long_period(plan: DataFrame, period: int) -> DataFrame:
    """Distributed version of `_schedule_short_period`, for any number of slots and streams."""

    def generate_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for stream, quota_hex, num_turns, first_turn in rows:
            quota = int(quota_hex, 16)
            for turn in range(first_turn, min(first_turn + CHUNK_ROWS, num_turns)):
                yield stream, turn, *_scheduling_window(turn, quota, period)

    start = F.explode(
        F.sequence(F.lit(0), F.col("turns") - 1, F.lit(CHUNK_ROWS))
    ).alias("first")
    chunks = plan.select("stream", "quota", "turns", start).repartition(
        get_shuffle_partitions(plan), "stream", "first"
    )
    blocks = map_partitions(
        chunks,
        generate_windows,
        "stream string, turn bigint, release bigint, deadline bigint",
    )
    return materialize(assign_slots(blocks), "period")
