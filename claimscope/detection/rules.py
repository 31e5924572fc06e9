"""The first detection layer: rules that check claim events for known fraud indicators."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    isnan,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from claimscope.claims.features import VAGUE_ICD_CODES
from claimscope.detection.events import SAVE_VERSION_COLUMNS
from claimscope.detection.serving import add_event_features
from claimscope.functions.columns import as_column, null_on_error
from claimscope.functions.numeric import safe_ratio
from claimscope.operators.joins import lookup
from claimscope.operators.ordering import add_ordered_window_columns
from claimscope.sources.scratch import materialize

logger = logging.getLogger(__name__)

# ICD codes too vague to justify a high-value claim.
LEAST_SPECIFIC_ICD_CODES = ("Z51.9", "Z00.0", "Z76.9")

# Maps the field names allowed in a rule table to event columns.
NUMERIC_FIELDS = {
    "claimed_amount": "claimed_amount",
    "approved_amount": "approved_amount",
    "claim_to_service_lag_days": "claim_lag_days",
    "invoice_vs_benchmark_ratio": "amount_vs_benchmark",
}
TEXT_FIELDS = {"icd_code": "icd_code", "icd_code_1": "icd_code_1"}

REASONS_TYPE = "array<struct<name:string,description:string>>"


class Rule(NamedTuple):
    """A detection rule that fires when `condition` is true, but not when it is false or null."""

    name: str
    description: str
    condition: Column


def get_builtin_rules(
    max_lag_days: int = 90, max_inflation: float = 3, high_value: float = 20_000
) -> list[Rule]:
    """Return the five built-in rules, with reviewer-facing descriptions."""
    icd_code = col("icd_code")
    return [
        Rule(
            f"Claim lag exceeds {max_lag_days} days",
            f"Over {max_lag_days} days passed between treatment and filing. Check for backdating.",
            datediff("date_claimed", "date_from") > max_lag_days,
        ),
        Rule(
            f"Invoice inflation above {max_inflation:g}x",
            f"The bill is over {max_inflation:g} times what was approved. Check for overbilling.",
            safe_ratio("claimed_amount", "approved_amount") > max_inflation,
        ),
        Rule(
            "Vague ICD code used",
            "The diagnosis is a catch-all code. Ask what was actually treated.",
            icd_code.isin(*VAGUE_ICD_CODES),
        ),
        Rule(
            "Claim filed after audit date",
            "The claim was audited before it was filed. One of the dates is wrong or was altered.",
            col("date_claimed") > col("audit_date"),
        ),
        Rule(
            "High-value claim with vague diagnosis",
            f"Over {high_value:,.0f} is claimed on a catch-all code. Ask for clinical records.",
            (col("claimed_amount") > high_value)
            & icd_code.isin(*LEAST_SPECIFIC_ICD_CODES),
        ),
    ]


def build_rule(
    name: str,
    field: str,
    operator: str,
    threshold: float | Sequence[str],
    description: str = "",
) -> Rule:
    """Build a rule that checks whether `field` is 'greater_than' a number or 'in_list' of values."""
    column = as_column(NUMERIC_FIELDS.get(field, field))
    if operator == "greater_than":
        return Rule(name, description, ~isnan(column) & (column > threshold))
    if operator == "in_list":
        return Rule(name, description, column.isin(*threshold))
    raise ValueError(f"operator must be 'greater_than' or 'in_list', got {operator!r}")


def apply_rules(events: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add `rule_flag_reasons`, `rule_names` and `is_rule_flagged`, listing fired rules in order.

    A rule that fails analysis (e.g. it references a missing column) is logged and skipped. A rule
    that raises a runtime error on an event (e.g. division by zero) does not fire for that event.
    """
    if rules is None:
        rules = get_builtin_rules()
    else:
        spark = events.sparkSession
        rules = [
            rule._replace(condition=null_on_error(spark, rule.condition))
            for rule in rules
        ]
    try:
        evaluated_events = events.withColumn(
            "rule_flag_reasons", _fired_rule_reasons(rules)
        )
    except AnalysisException:
        applicable_rules = [rule for rule in rules if _is_rule_applicable(events, rule)]
        evaluated_events = events.withColumn(
            "rule_flag_reasons", _fired_rule_reasons(applicable_rules)
        )
    return evaluated_events.withColumns(
        {
            "rule_names": col("rule_flag_reasons.name"),
            "is_rule_flagged": size("rule_flag_reasons") > 0,
        }
    )


def _fired_rule_reasons(rules: Sequence[Rule]) -> Column:
    reasons = [
        when(condition, struct(lit(name), lit(description)))
        for name, description, condition in rules
    ]
    return array_compact(array(*reasons).cast(REASONS_TYPE))


def _is_rule_applicable(events: DataFrame, rule: Rule) -> bool:
    try:
        events.select(_fired_rule_reasons([rule]))
    except AnalysisException as error:
        logger.warning("skipping rule %r: %s", rule.name, error.getCondition())
        return False
    return True


def apply_rule_table(events: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per matching pair of event and configured rule.

    The table is joined rather than compiled, so it can be any size and its contents are never
    executed. A rule with an unknown field or operator, or no valid threshold, matches nothing.
    """
    # A numeric rule joins on its field alone; a list rule is exploded to one join key per value.
    join_terms = expr(
        "if(rule_operator = 'in_list', array_distinct(threshold_list), array(''))"
    )
    exploded_rules = configs.withColumn("term", explode(join_terms)).drop(
        "threshold_list"
    )
    stack_rows = [
        f"'{field}', 'greater_than', '', {column}"
        for field, column in NUMERIC_FIELDS.items()
    ]
    stack_rows += [
        f"'{field}', 'in_list', {column}, NULL" for field, column in TEXT_FIELDS.items()
    ]
    unpivoted_events = events.selectExpr(
        "save_id",
        "claim_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (field_name, rule_operator, term, number)",
    )
    return (
        lookup(
            unpivoted_events,
            exploded_rules,
            ["field_name", "rule_operator", "term"],
            "inner",
        )
        .filter("rule_operator = 'in_list' OR number > threshold")
        .select("save_id", "rule_id", "claim_id", "rule_name", "description")
    )


class RuleTable(NamedTuple):
    """Administrator-configured rules and the invoice benchmarks they compare against."""

    configs: DataFrame
    benchmarks: DataFrame

    def apply(self, events: DataFrame) -> DataFrame:
        """Add `rule_ids`, `rule_flag_reasons` and `is_rule_flagged` to deduplicated saves."""
        events = materialize(add_event_features(events, self.benchmarks), "events")
        hit = struct("rule_id", struct("rule_name", "description").alias("reason"))
        rule_hits = apply_rule_table(events, self.configs).groupBy("save_id")
        rule_hits = rule_hits.agg(sort_array(collect_list(hit)).alias("hits"))
        result_cols = {
            "rule_ids": coalesce("hits.rule_id", array()),
            "rule_flag_reasons": coalesce(
                col("hits.reason").cast(REASONS_TYPE), array()
            ),
            "is_rule_flagged": isnotnull("hits"),
        }
        return (
            events.join(rule_hits, "save_id", "left")
            .withColumns(result_cols)
            .drop("hits")
        )


def build_decision_history(evaluated_saves: DataFrame) -> DataFrame:
    """Return each claim's first save and those that changed `rule_names`. Requires deduplicated saves."""
    ordered_saves = add_ordered_window_columns(
        evaluated_saves.select("claim_id", *SAVE_VERSION_COLUMNS, "rule_names"),
        SAVE_VERSION_COLUMNS,
        ["claim_id"],
        number="save_no",
        previous={"earlier_names": "rule_names"},
    )
    return ordered_saves.filter("NOT (rule_names <=> earlier_names)").selectExpr(
        "save_id",
        "claim_id",
        "save_no",
        "saved_at",
        "rule_names",
        "coalesce(array_except(rule_names, earlier_names), rule_names) AS added_rules",
        "coalesce(array_except(earlier_names, rule_names), array()) AS cleared_rules",
    )
