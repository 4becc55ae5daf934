"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Entropy balancing finds the document sampling rates that minimize per-word relative entropy to the
corpus, under linear constraints on the sampled words: every source meets its target, and the
word-weighted average document length of the resampled sources is preserved. The rates have the form

    min(max_copies, exp(level of the source + tilt * centred logarithm of the document's size))

The Lagrange multipliers minimize a convex dual by Newton's method, at one aggregation per step. See
Hainmueller, "Entropy Balancing for Causal Effects" (2012).

Rates are rounded to copy counts by Pareto order sampling (Rosén 1997). Every document gets the
integer part of its rate. Extra copies are assigned in a random priority order that favours large
fractional parts, until the source reaches its target. A document's copy count then depends only on
its own row and a few per-source parameters, so no text is shuffled. Only those parameters are
collected or broadcast.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from epipanel.errors import ConvergenceError, EpipanelError
from epipanel.llm.documents import word_count
from epipanel.session import materialize

Source = str | None
MAX_SOURCES = 100_000

# The length constraint is soft, since sources of very different lengths can make it infeasible.
_TILT_PENALTY = 0.25
_TOLERANCE = 1e-7
_MAX_PASSES = 200
_PRIORITY_BITS = 48
_RADIX_BITS = 8
# Sentinel levels that force the exponential to 0 or above any cap, regardless of the tilt.
_NOTHING, _EVERYTHING = -1e6, 1e6


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Assign ``pattern`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    names = [row.source for row in sources.take(MAX_SOURCES + 1)]
    if len(names) > MAX_SOURCES:
        raise EpipanelError(
            f"a mixture has at most {MAX_SOURCES} sources; group them first"
        )
    return dict(zip(names, cycle(pattern), strict=False))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate ``budget`` times the total of ``sizes`` across the sources by weight.

    Each source is capped at ``max_copies`` times its size, and any excess is redistributed.
    """
    targets = dict.fromkeys(sizes, 0.0)
    active = [source for source in weights if weights[source] > 0 and source in sizes]
    word_budget = budget * sum(sizes.values())
    total_weight = math.fsum(weights[s] for s in active)
    for source in sorted(active, key=lambda source: sizes[source] / weights[source]):
        allocation = word_budget * weights[source] / max(total_weight, weights[source])
        targets[source] = min(allocation, float(max_copies * sizes[source]))
        if allocation > targets[source]:
            word_budget = word_budget - targets[source]
            total_weight = total_weight - weights[source]
    return targets


def plan_mixture(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mixture of ``budget`` times the corpus word count.

    Returns one row per input row, with ``doc_id``, ``size`` (word count), ``source_size``,
    ``target`` (per source, see :func:`compute_source_targets`), ``taken`` (words contributed to the
    mixture), ``source``, ``rate`` and ``copies``. Other columns are ignored.

    The result is deterministic, and each source is within half a document of its target. Null text
    has size 0, and documents without words are never sampled. A null source uses the weight keyed
    by ``None``. Sources missing from ``weights`` are excluded from the mixture and its budget, and
    have a null ``source_size``. Duplicate rows get the same copy count, so they are rounded as one
    document.
    """
    inputs = materialize(_compute_sampling_inputs(docs, weights, seed, F.col("doc_id")))
    plan = _fit_mixture(inputs, weights.values(), budget, max_copies).with_copies(
        inputs
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    target = F.zeroifnull("target").alias("target")
    detail_cols = ("source", "rate", "copies")
    return plan.select(
        "doc_id", "size", "source_size", target, sampled_words, *detail_cols
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, repeating each full row by its copy count from :func:`plan_mixture`."""
    mixture = _fit_mixture(
        materialize(_compute_sampling_inputs(docs, weights, seed)),
        weights.values(),
        budget,
        max_copies,
    )
    plan = mixture.with_copies(
        _compute_sampling_inputs(docs, weights, seed, F.struct("*").alias("row"))
    )
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _compute_sampling_inputs(
    docs: DataFrame, sources: Iterable[Source], seed: int, *extra_cols: Column
) -> DataFrame:
    """Compute each document's ``size``, source index ``slot`` and seeded ``draw`` in (0, 1)."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    draw = (hash_bits + 0.5) / float(1 << 52)
    df = docs.select(
        *extra_cols, "source", word_count("text").alias("size"), draw.alias("draw")
    )
    names = F.posexplode(_typed_literal(list(sources), "array<string>")).alias(
        "slot", "name"
    )
    slot_lookup = F.broadcast(docs.sparkSession.range(1, numPartitions=1).select(names))
    return df.join(slot_lookup, F.col("source").eqNullSafe(F.col("name")), "left").drop(
        "name"
    )


@dataclass(frozen=True)
class _DualVariables:
    """The Lagrange multipliers that determine each document's sampling rate."""

    levels: dict[int, float]
    tilt: float
    centre: float
    max_copies: int

    def length(self) -> Column:
        return F.log(F.greatest("size", F.lit(1))) - self.centre

    def exponent(self) -> Column:
        return F.coalesce("level", F.lit(_NOTHING)) + self.tilt * self.length()

    def with_rates(self, df: DataFrame) -> DataFrame:
        rate = F.least(F.exp(self.exponent()), F.lit(float(self.max_copies)))
        with_levels = _with_source_fields(df, "level double", self.levels.items())
        return with_levels.withColumn(
            "rate", F.when(F.col("size") > 0, rate).otherwise(0.0)
        )

    def with_turns(self, inputs: DataFrame) -> DataFrame:
        """Add ``rate`` and, if it is fractional, the extra-copy priority ``turn`` (lowest first)."""
        fraction, draw = F.col("rate") % 1, F.col("draw")
        score = draw * (1 - fraction) / (draw * (1 - fraction) + (1 - draw) * fraction)
        priority = F.when(
            fraction > 0, F.floor(score * float((1 << _PRIORITY_BITS) - 1))
        )
        return self.with_rates(inputs).withColumn("turn", priority)

    def moved(
        self, level_steps: Mapping[int, float], tilt_step: float, scale: float
    ) -> _DualVariables:
        # Round away differences caused by partial-sum ordering, so reruns are bit-identical.
        levels = {
            s: round(level + scale * level_steps[s], 9)
            for s, level in self.levels.items()
        }
        return _DualVariables(
            levels,
            round(self.tilt + scale * tilt_step, 9),
            self.centre,
            self.max_copies,
        )


@dataclass(frozen=True)
class _Mixture:
    """Fitted rates, plus each source's size, target and priorities selected for an extra copy."""

    rates: _DualVariables
    sources: list[tuple]

    def with_copies(self, inputs: DataFrame) -> DataFrame:
        schema = "source_size long, target double, cutoff long, filler long"
        df = _with_source_fields(self.rates.with_turns(inputs), schema, self.sources)
        has_extra_copy = (F.col("turn") < F.col("cutoff")) | (
            F.col("turn") == F.col("filler")
        )
        return df.withColumn(
            "copies", F.floor("rate") + F.when(has_extra_copy, 1).otherwise(0)
        )


def _fit_mixture(
    inputs: DataFrame, weights: Iterable[float], budget: float, max_copies: int
) -> _Mixture:
    weights = dict(enumerate(weights))
    if max_copies < 1 or not all(
        0 <= value < math.inf for value in (budget, *weights.values())
    ):
        raise ValueError(
            "weights and budget are finite and not negative, max_copies at least 1"
        )
    weighted = inputs.dropna(subset="slot")
    histogram = materialize(
        weighted.groupBy("slot", "size").agg(F.sum("size").alias("words"))
    )
    log_words = F.sum(F.col("words") * F.log("size")).alias("log_words")
    totals = (
        histogram.groupBy("slot")
        .agg(F.sum("words").alias("words"), log_words)
        .collect()
    )
    sizes = {row.slot: row.words for row in totals}
    targets = compute_source_targets(sizes, weights, budget, max_copies)

    levels = {
        source: _EVERYTHING if target else _NOTHING
        for source, target in targets.items()
    }
    duals, cutoffs, fillers = _DualVariables(levels, 0.0, 0.0, max_copies), {}, {}
    if uncapped := {
        s: target for s, target in targets.items() if 0 < target < max_copies * sizes[s]
    }:
        centre = math.fsum(row.log_words for row in totals if row.slot in uncapped)
        centre = round(centre / sum(sizes[source] for source in uncapped), 9)
        initial_levels = {
            s: math.log(target / sizes[s]) for s, target in uncapped.items()
        }
        solution = _minimize_dual(
            histogram, uncapped, _DualVariables(initial_levels, 0.0, centre, max_copies)
        )
        duals = _DualVariables(
            levels | solution.levels, solution.tilt, centre, max_copies
        )
        cutoffs, fillers = _find_priority_cutoffs(solution.with_turns(inputs), uncapped)
    source_params = [
        (s, sizes[s], targets[s], cutoffs.get(s), fillers.get(s)) for s in sizes
    ]
    return _Mixture(duals, source_params)


def _minimize_dual(
    histogram: DataFrame, targets: Mapping[int, float], duals: _DualVariables
) -> _DualVariables:
    """Run Newton's method from ``duals``, halving a step while it increases the dual objective."""
    total = math.fsum(targets.values())
    penalty = _TILT_PENALTY * total
    best_objective = math.inf
    scale = 1.0
    for _ in range(_MAX_PASSES):
        sums = [
            row
            for row in _aggregate_dual_terms(histogram, duals)
            if row.slot in targets
        ]
        residuals = {row.slot: row.taken - targets[row.slot] for row in sums}
        tilt_grad = math.fsum(row.drift for row in sums) + penalty * duals.tilt
        errors = [
            tilt_grad / total,
            *(residuals[source] / targets[source] for source in targets),
        ]
        if max(map(abs, errors)) <= _TOLERANCE:
            return duals
        terms = (
            row.potential - duals.levels[row.slot] * targets[row.slot] for row in sums
        )
        objective = math.fsum(terms) + penalty * duals.tilt**2 / 2
        if objective <= best_objective + 1e-13 * total:
            best_duals = duals
            best_objective = objective
            scale = 1.0
            step = _newton_step(sums, residuals, tilt_grad, penalty)
        else:
            scale /= 2
        duals = best_duals.moved(*step, scale)
    raise ConvergenceError(
        f"the rates of the mixture did not settle in {_MAX_PASSES} passes"
    )


def _aggregate_dual_terms(histogram: DataFrame, duals: _DualVariables) -> list[Row]:
    """Aggregate each source's contribution to the dual objective, gradient and Hessian."""
    sampled_words = F.col("words") * F.col("rate")
    log_length = duals.length()
    over_cap = F.greatest(duals.exponent() - math.log(duals.max_copies), F.lit(0.0))
    curvature = F.when(over_cap == 0, sampled_words).otherwise(0.0)
    terms = {
        "potential": sampled_words * (1 + over_cap),
        "taken": sampled_words,
        "drift": sampled_words * log_length,
        "level_curvature": curvature,
        "coupling": curvature * log_length,
        "tilt_curvature": curvature * log_length * log_length,
    }
    sums = (F.sum(term).alias(name) for name, term in terms.items())
    return duals.with_rates(histogram).groupBy("slot").agg(*sums).collect()


def _newton_step(
    sums: Sequence[Row],
    residuals: Mapping[int, float],
    tilt_grad: float,
    penalty: float,
) -> tuple[dict[int, float], float]:
    """Compute the Newton step for the levels and the tilt using the Schur complement.

    Levels are coupled only through the tilt, so eliminating them leaves a single equation.
    """
    # Adding the residual keeps the step finite when all of a source's rates are capped.
    pivots = {
        row.slot: row.level_curvature + abs(residuals[row.slot]) + 1e-9 for row in sums
    }
    slope = tilt_grad - math.fsum(
        r.coupling * residuals[r.slot] / pivots[r.slot] for r in sums
    )
    curvature = math.fsum(
        r.tilt_curvature - r.coupling**2 / pivots[r.slot] for r in sums
    )
    tilt_step = -slope / (curvature + penalty)
    level_steps = {
        r.slot: -(residuals[r.slot] + r.coupling * tilt_step) / pivots[r.slot]
        for r in sums
    }
    return level_steps, tilt_step


def _find_priority_cutoffs(
    df: DataFrame, targets: Mapping[int, float]
) -> tuple[dict[int, int], dict[int, int]]:
    """Find each source's priority cutoff, and the priority that best fills the remaining gap.

    The cutoff marks the first priority that would exceed the source's target. It is found by radix
    selection on aggregated sums, which avoids sorting the documents.
    """
    base_words = F.sum(F.floor("rate") * F.col("size"))
    base_totals = df.dropna(subset="level").groupBy("slot").agg(base_words).collect()
    state = [(slot, 0, targets[slot] - words) for slot, words in base_totals]
    candidates = df.select("slot", "size", "turn").dropna(subset="turn")

    def with_state() -> DataFrame:
        return _with_source_fields(candidates, "cutoff long, gap double", state)

    for shift in range(_PRIORITY_BITS - _RADIX_BITS, -1, -_RADIX_BITS):
        digit = F.shiftright(F.col("turn") - F.col("cutoff"), shift)
        in_range = with_state().filter(digit.between(0, (1 << _RADIX_BITS) - 1))
        bucket_start = (F.col("cutoff") + F.shiftleft(digit, shift)).alias("start")
        buckets = in_range.groupBy("slot", "gap", bucket_start).agg(
            F.sum("size").alias("words"),
            (F.min("turn") == F.max("turn")).alias("single"),
        )
        running_total = F.sum("words").over(Window.partitionBy("slot").orderBy("start"))
        remaining_gap = F.col("gap") - (running_total - F.col("words"))
        reachable = buckets.withColumn("gap", remaining_gap).filter(F.col("gap") >= 0)
        boundary = reachable.groupBy("slot").agg(
            F.max("start"), F.min("gap"), F.max_by("single", "start")
        )
        boundary_rows = boundary.collect()
        state = [row[:-1] for row in boundary_rows]
        if all(is_resolved for *_, is_resolved in boundary_rows):
            break

    error = F.abs(F.col("size") - F.col("gap"))
    eligible = with_state().filter(
        (F.col("turn") >= F.col("cutoff")) & (error < F.col("gap"))
    )
    # Duplicate rows share a priority, so a filler's size is their combined word count.
    filler_sizes = eligible.groupBy("slot", "gap", "turn").agg(
        F.sum("size").alias("size")
    )
    by_source = filler_sizes.filter(error < F.col("gap")).groupBy("slot")
    fillers = by_source.agg(F.min_by("turn", F.struct(error, "turn"))).collect()
    return {slot: cutoff for slot, cutoff, _ in state}, dict(fillers)


def _with_source_fields(
    df: DataFrame, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Add the per-source columns in ``schema``, looked up from ``rows`` of ``(slot, *values)``."""
    names = [field.split()[0] for field in schema.split(",")]
    by_slot = {slot: dict(zip(names, values, strict=True)) for slot, *values in rows}
    entries = [by_slot.get(slot) for slot in range(max(by_slot, default=0) + 1)]
    source_entry = F.get(_typed_literal(entries, f"array<struct<{schema}>>"), "slot")
    return df.withColumns({name: source_entry[name] for name in names})


def _typed_literal(values: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), data_type)
