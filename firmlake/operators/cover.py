"""Greedy maximum coverage: at each step, select the option that covers the most uncovered items."""

import json
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import count, expr, from_json, inline, lit

from firmlake.sources.scratch import truncate_lineage

# Maximum number of options collected per scan. More options may take extra scans but do not affect correctness.
MAX_CANDIDATES = 1000


class _Choice(NamedTuple):
    option: str | Row
    gain: int


def _to_python_value(option: str | Row) -> Any:
    return option.asDict() if isinstance(option, Row) else option


def _compute_gains(
    patterns_df: DataFrame,
    selected: list[_Choice],
    predicted: list[_Choice],
    steps: int,
) -> dict[Any, list[int]]:
    """Compute the top candidates' marginal gains at each future step, assuming ``predicted`` holds up to that step.

    A single scan handles all steps, because an item contributes to every step up to the first that covers it.
    """
    plan_json = json.dumps(
        [_to_python_value(choice.option) for choice in selected + predicted]
    )
    cover_step_sql = "array_min(transform(options, option -> nullifzero(array_position(plan, option))))"
    gains_sql = ", ".join(f"sum(if(lasts > {step}, items, 0))" for step in range(steps))
    candidates_df = (
        patterns_df.withColumn(
            "plan", from_json(lit(plan_json), patterns_df.schema["options"].dataType)
        )
        .selectExpr(
            "options",
            "items",
            f"coalesce({cover_step_sql} - {len(selected)}, {steps}) AS lasts",
        )
        .selectExpr("explode(if(lasts > 0, options, NULL)) AS option", "items", "lasts")
        .groupBy("option")
        .agg(expr(f"array({gains_sql}) AS gains"))
        .orderBy(expr("-gains[0]"), "option")
    )
    return dict(candidates_df.take(MAX_CANDIDATES))


def _next_guess(
    gains: dict[Any, list[int]], predicted: list[_Choice], steps: int
) -> list[_Choice]:
    """Predict the best unused option at each step. An option picked earlier in ``predicted`` keeps that step's gain."""
    prior_steps = {choice.option: step for step, choice in enumerate(predicted)}
    unused, revised = sorted(gains), []
    for step in range(min(steps, len(gains))):
        choices = (
            _Choice(option, gains[option][min(step, prior_steps.get(option, step))])
            for option in unused
        )
        revised.append(max(choices, key=lambda choice: choice.gain))
        unused.remove(revised[-1].option)
    return revised


def _select_greedy_choices(patterns_df: DataFrame, steps: int) -> list[_Choice]:
    """Compute the exact greedy selection, using speculation to avoid one scan per step.

    Each scan validates a prediction of all remaining steps. Gains are exact for the first step, and for each
    later step as long as the prediction holds. An option excluded from the scan cannot gain more than the
    lowest first-step gain among the candidates, so any choice above that bound is safe to accept.
    """
    selected: list[_Choice] = []
    predicted: list[_Choice] = []
    while len(selected) < steps and (
        gains := _compute_gains(patterns_df, selected, predicted, steps)
    ):
        revised = _next_guess(gains, predicted, steps - len(selected))
        gain_bound = (
            min(gain[0] for gain in gains.values())
            if len(gains) == MAX_CANDIDATES
            else 0
        )
        num_confirmed = 1
        for predicted_choice, best_choice, next_choice in zip(
            predicted, revised, revised[1:], strict=False
        ):
            if (
                predicted_choice.option != best_choice.option
                or next_choice.gain <= gain_bound
            ):
                break
            num_confirmed += 1
        selected = selected + revised[:num_confirmed]
        predicted = revised[num_confirmed:]
    return selected


def greedy_cover(df: DataFrame, steps: int) -> DataFrame:
    """Return up to ``steps`` greedy choices: ``step_no``, ``option``, marginal ``gain`` and cumulative ``covered``.

    ``df`` has one row per item with a sorted array of the ``options`` (strings or structs of strings) that
    cover it, or null if it is already covered. Ties go to the lowest option, and options with zero gain are
    never selected. Items with identical options are pre-aggregated before the first step.
    """
    patterns_df = truncate_lineage(df.groupBy("options").agg(count("*").alias("items")))
    baseline = patterns_df.selectExpr(
        "coalesce(sum(items) FILTER (WHERE options IS NULL), 0)"
    ).first()[0]
    selected = _select_greedy_choices(patterns_df, steps)
    cumulative_gains = accumulate(choice.gain for choice in selected)
    rows = [
        {
            "step_no": step_no,
            "option": _to_python_value(choice.option),
            "gain": choice.gain,
            "covered": baseline + total_gain,
        }
        for step_no, (choice, total_gain) in enumerate(
            zip(selected, cumulative_gains, strict=True), start=1
        )
    ]
    option_type = df.schema["options"].dataType.elementType.simpleString()
    schema = (
        f"array<struct<step_no int, option {option_type}, gain bigint, covered bigint>>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )
