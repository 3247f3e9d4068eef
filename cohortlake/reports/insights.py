"""Insight rule evaluation for the last closed month and week.

To avoid scanning the fact tables once per rule, the required metrics are collected into one row per grain. A single
expression then evaluates all rules against that row and renders their messages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, format_number, lit, printf, row_number, when

from cohortlake.functions.formatting import format_decimals, format_signed
from cohortlake.operators.shaping import inline_records, conform_to_schema
from cohortlake.plans.calendar import last_closed_label
from cohortlake.plans.tables import INSIGHTS, Star
from cohortlake.reports.insight_figures import InsightMetrics
from cohortlake.reports.insight_rules import RULES, Rule
from cohortlake.session import map_concurrently

_OPERANDS = ("part", "whole", "base_part", "base_whole", "needs")
_PLACEHOLDERS = (
    "value",
    "signed",
    "level",
    "part",
    "whole",
    "subject",
    "period",
    "currency",
)
_FIGURE_SCHEMA = "grain string, name string, value double, subject string"
_RULE_SCHEMA = """rule_grain string, rule_id string, category string, part string, whole string, base_part string,
    base_whole string, needs string, scale int, positive_test string, positive_bound double, negative_test string,
    negative_bound double, decimals int, headline string, detail string, period_label string"""


def insight_feed(star: Star, as_of: date, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build the insights table, with ``feed_position`` giving the display order within each grain."""
    position = row_number().over(
        Window.partitionBy("grain").orderBy("category", "rule_id")
    )
    return conform_to_schema(
        evaluate_rules(star, as_of, rules).withColumn("feed_position", position),
        INSIGHTS.schema,
    )


def evaluate_rules(star: Star, as_of: date, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule with a defined value, including its sentiment, subject, headline and detail."""
    operands = (
        f"nvl2({name}, coalesce(figures[{name}].value, 0d), null) as {name}"
        for name in _OPERANDS
    )
    evaluated = (
        _build_metric_maps(star, as_of, rules)
        .select(
            "*",
            inline_records(
                [_rule_to_record(rule, as_of) for rule in rules], _RULE_SCHEMA
            ),
        )
        .filter(
            "grain = rule_grain and (whole is not null or map_contains_key(figures, part))"
        )
        .selectExpr(
            f"* except (figures, {', '.join(_OPERANDS)})",
            "figures[part].subject as subject",
            *operands,
        )
        .filter("least(whole, base_whole, needs, 1) > 0")
        .selectExpr("*", "scale * try_divide(part, coalesce(whole, 1)) as level")
        .selectExpr(
            "*",
            "level - coalesce(scale * try_divide(base_part, base_whole), 0) as rule_value",
        )
    )
    template_args = {
        "value": format_decimals(evaluated.rule_value, evaluated.decimals),
        "signed": format_signed(evaluated.rule_value, evaluated.decimals),
        "level": format_decimals(evaluated.level, evaluated.decimals),
        "part": format_number("part", 0),
        "whole": format_number("whole", 0),
        "subject": evaluated.subject,
        "period": evaluated.period_label,
        "currency": lit(star.rules.currency),
    }
    sentiment = (
        when(_meets_threshold("positive"), "positive")
        .when(_meets_threshold("negative"), "negative")
        .otherwise("neutral")
    )
    messages = {
        field: printf(field, *map(template_args.get, _PLACEHOLDERS))
        for field in ("headline", "detail")
    }
    rendered = evaluated.withColumns({"sentiment": sentiment, **messages})
    return rendered.select(
        "grain",
        "period_label",
        "rule_id",
        "category",
        "rule_value",
        "subject",
        "sentiment",
        "headline",
        "detail",
    )


def _meets_threshold(sentiment: str) -> Column:
    """Check ``rule_value`` against the threshold for ``sentiment`` using the rule's operator, such as ``>=``.

    The difference is rounded so that floating-point error does not break equality at the threshold.
    """
    comparison = f"element_at(array('<', '=', '>'), int(signum(round(rule_value - {sentiment}_bound, 11))) + 2)"
    return expr(f"contains({sentiment}_test, {comparison})")


def _rule_to_record(rule: Rule, as_of: date) -> dict[str, object]:
    """Convert a rule to a ``_RULE_SCHEMA`` record, translating its message templates to ``printf`` format strings."""
    record = asdict(rule) | asdict(rule.formula)
    record["rule_grain"] = rule.grain
    record["period_label"] = last_closed_label(as_of, rule.grain)
    format_specs = {
        name: f"%{position}$s" for position, name in enumerate(_PLACEHOLDERS, 1)
    }
    for field in ("headline", "detail"):
        record[field] = record[field].replace("%", "%%").format(**format_specs)
    for sentiment in ("positive", "negative"):
        record[f"{sentiment}_test"], record[f"{sentiment}_bound"] = record[
            sentiment
        ] or (None, None)
    return record


def _build_metric_maps(star: Star, as_of: date, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per grain, with a ``figures`` map from each required metric name to its value and subject."""
    required = defaultdict(set)
    for rule in rules:
        required[rule.grain].update(
            filter(None, (getattr(rule.formula, operand) for operand in _OPERANDS))
        )
    plans = [
        plan
        for grain, names in required.items()
        for plan in InsightMetrics(star, as_of, grain, names).plans()
    ]
    # Safe to collect to the driver: the result is a few dozen values regardless of fact table size.
    results = map_concurrently(
        star.spark, lambda plan: [row.asDict() for row in plan().collect()], plans
    )
    metrics = star.spark.sql("select 1").select(
        inline_records(list(chain(*results.values())), _FIGURE_SCHEMA)
    )
    metric_map = expr(
        "map_from_entries(collect_list(struct(name, struct(value, subject)))) as figures"
    )
    return metrics.groupBy("grain").agg(metric_map)
