"""Group fairness metrics for predictions with ``y_true``, ``y_pred`` and a protected attribute.

Rows outside the compared groups are ignored, and a rate with a zero denominator is 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelward.functions.measures import f1, safe_divide
from modelward.functions.sql import literal, to_sql_literals, named, quoted
from modelward.operators.joins import lookup_join
from modelward.operators.metrics import (
    classification_metrics,
    label_summary,
    threshold_counts,
)
from modelward.operators.scoring import apply_threshold

Groups = Sequence[int] | Sequence[str]
BINARY_GROUPS = (0, 1)
GAP_COLUMNS = ("demographic_parity_diff", "equal_opportunity_diff")

# Per-group counts: all rows, predicted positives, actual positives and true positives.
_COUNT_CONDITIONS = {
    "rows": "true",
    "flagged": "y_pred = 1",
    "positives": "y_true = 1",
    "caught": "y_pred = 1 AND y_true = 1",
}


def join_attributes(
    predictions: DataFrame, attributes: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join attributes to predictions by id. The predictions may be heavily skewed on that key."""
    return lookup_join(predictions, attributes, [on], how)


def cohort_counts(
    df: DataFrame, group: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the size and base rate of every cohort; see ``label_summary`` for the columns."""
    return label_summary(df, label, [*by, group])


def group_count_exprs(
    group: str, groups: Groups = BINARY_GROUPS, size: str = "1"
) -> dict[str, str]:
    """Build the additive aggregates for ``with_fairness_gaps``, weighting each row by ``size``."""
    return {
        f"{count_name}_{value}": f"sum(if({quoted(group)} = {literal(value)} AND {condition}, {size}, 0))"
        for value in groups
        for count_name, condition in _COUNT_CONDITIONS.items()
    }


def with_fairness_gaps(
    counts: DataFrame, group: str, groups: Groups = BINARY_GROUPS
) -> DataFrame:
    """Add both fairness gaps and each group's ``positive_rate_*`` and ``tpr_*``.

    ``counts`` must contain the aggregates from ``group_count_exprs``.
    """
    positive_rates = {
        f"positive_rate_{group}_{g}": safe_divide(f"`flagged_{g}`", f"`rows_{g}`")
        for g in groups
    }
    tprs = {
        f"tpr_{group}_{g}": safe_divide(f"`caught_{g}`", f"`positives_{g}`")
        for g in groups
    }
    gaps = named(
        demographic_parity_diff=F.greatest(*positive_rates.values())
        - F.least(*positive_rates.values()),
        equal_opportunity_diff=F.greatest(*tprs.values()) - F.least(*tprs.values()),
    )
    return counts.select("*", *gaps, *named(**positive_rates, **tprs))


def fairness_gaps(
    predictions: DataFrame,
    group: str,
    groups: Groups = BINARY_GROUPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute both fairness gaps and the underlying rates in a single aggregation."""
    count_exprs = group_count_exprs(group, groups)
    return with_fairness_gaps(
        predictions.groupBy(*by).agg(*named(**count_exprs)), group, groups
    ).drop(*count_exprs)


def fairness_report(
    predictions: DataFrame,
    attributes: DataFrame,
    on: str,
    group: str,
    by: Sequence[str] = (),
    groups: Groups = BINARY_GROUPS,
) -> DataFrame:
    """Join the protected attribute to the predictions by id, then compute ``fairness_gaps``."""
    joined = join_attributes(predictions, attributes.select(on, group), on)
    return fairness_gaps(joined, group, groups, by)


def metrics_with_gaps(
    scores: DataFrame, group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``classification_metrics`` and ``fairness_gaps`` in a single scan of the scores."""
    count_exprs = group_count_exprs(group)
    metrics = classification_metrics(apply_threshold(scores), by, counts=count_exprs)
    return with_fairness_gaps(metrics, group).drop(*count_exprs)


def demographic_parity_diff(
    predictions: DataFrame,
    group: str,
    groups: Groups = BINARY_GROUPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the highest minus the lowest predicted positive rate across groups."""
    return fairness_gaps(predictions, group, groups, by).select(
        *by, "demographic_parity_diff"
    )


def equal_opportunity_diff(
    predictions: DataFrame,
    group: str,
    groups: Groups = BINARY_GROUPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the highest minus the lowest true positive rate across groups."""
    return fairness_gaps(predictions, group, groups, by).select(
        *by, "equal_opportunity_diff"
    )


def positive_rate(
    predictions: DataFrame,
    group: str,
    groups: Groups = BINARY_GROUPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per listed group with its ``positive_rate``, the fraction predicted 1."""
    return _rate_per_group(predictions, group, groups, by, "positive_rate")


def true_positive_rate(
    predictions: DataFrame,
    group: str,
    groups: Groups = BINARY_GROUPS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per listed group with its ``tpr``, the fraction of positives predicted 1."""
    return _rate_per_group(predictions, group, groups, by, "tpr")


def _rate_per_group(
    predictions: DataFrame, group: str, groups: Groups, by: Sequence[str], rate: str
) -> DataFrame:
    stack_args = ", ".join(
        f"{literal(g)}, {quoted(f'{rate}_{group}_{g}')}" for g in groups
    )
    stack_expr = f"stack({len(groups)}, {stack_args}) AS ({quoted(group)}, {rate})"
    return fairness_gaps(predictions, group, groups, by).selectExpr(
        *map(quoted, by), stack_expr
    )


def _cohort_rates(
    predictions: DataFrame,
    attributes: Sequence[str],
    by: Sequence[str],
    cohorts: Sequence[str],
) -> DataFrame:
    """Compute counts and rates per cohort, each given as a SQL struct of ``name`` and ``member``.

    Rows are pre-aggregated by their attributes. Each aggregate is then paired with every cohort,
    regardless of membership, so that empty cohorts still get a row.
    """
    counts = named(
        **{
            count_name: f"count_if({condition})"
            for count_name, condition in _COUNT_CONDITIONS.items()
        }
    )
    rates = named(
        positive_rate=safe_divide("flagged", "rows"),
        tpr=safe_divide("caught", "positives"),
    )
    return (
        predictions.groupBy(*by, *attributes)
        .agg(*counts)
        .selectExpr(
            *map(quoted, (*by, *_COUNT_CONDITIONS)),
            f"inline(array({', '.join(cohorts)}))",
        )
        .groupBy(*by, "name")
        .agg(
            *named(
                **{
                    count_name: f"sum(if(member, {count_name}, 0))"
                    for count_name in _COUNT_CONDITIONS
                }
            )
        )
        .select("*", *rates)
    )


def intersection_rates(
    predictions: DataFrame, attributes: Mapping[str, Groups], by: Sequence[str] = ()
) -> DataFrame:
    """Compute rates for every combination of the attributes' groups; 'all' matches any value."""
    cohorts: list[tuple[list[str], str]] = [([], "true")]
    for attribute, groups in attributes.items():
        conditions = {str(g): f"{quoted(attribute)} = {literal(g)}" for g in groups} | {
            "all": "true"
        }
        cohorts = [
            ([*names, name], f"{predicate} AND {condition}")
            for names, predicate in cohorts
            for name, condition in conditions.items()
        ]
    structs = [
        f"struct(array({to_sql_literals(names)}) AS name, {predicate} AS member)"
        for names, predicate in cohorts
    ]
    group_exprs = {
        f"{attribute}_group": f"name[{index}]"
        for index, attribute in enumerate(attributes)
    }
    return _cohort_rates(predictions, list(attributes), by, structs).select(
        *by,
        *named(**group_exprs, n_rows="rows", n_positive="positives"),
        "positive_rate",
        "tpr",
    )


def attribute_gaps(
    predictions: DataFrame,
    attributes: Mapping[str, Groups | None],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_groups`` and both fairness gaps for each ``attribute`` in a single scan.

    If an attribute's groups are None, its distinct non-null values are used.
    """
    structs = [
        f"struct(array({literal(attribute)}, string({value})) AS name,"
        f" {quoted(attribute)} = {value} AS member)"
        for attribute, groups in attributes.items()
        for value in ([quoted(attribute)] if groups is None else map(literal, groups))
    ]

    def gap_sql(rate: str) -> str:
        group_rate = f"if(name[1] IS NULL, NULL, {rate})"
        return f"coalesce(max({group_rate}) - min({group_rate}), 0D)"

    return (
        _cohort_rates(predictions, list(attributes), by, structs)
        .groupBy(*by, *named(attribute="name[0]"))
        .agg(
            *named(
                n_groups="count(name[1])",
                demographic_parity_diff=gap_sql("positive_rate"),
                equal_opportunity_diff=gap_sql("tpr"),
            )
        )
    )


def threshold_sweep(
    predictions: DataFrame, group: str, by: Sequence[str], n_steps: int = 100
) -> DataFrame:
    """Compute ``n_flagged``, ``f1`` and both gaps at each threshold ``step / n_steps`` from 0 to 1.

    Scores in [0, 1] are first bucketed by the highest threshold they meet, so only the bucket
    counts are exploded across all thresholds.
    """
    nearest_step = f"floor(y_score * {n_steps} + 0.5D)"
    max_step = named(
        reach=f"{nearest_step} - int(y_score < {nearest_step} / {n_steps})"
    )
    binary_group = named(
        **{group: f"if({quoted(group)} IN (0, 1), {quoted(group)}, NULL)"}
    )
    counts = named(
        n_flagged="sum(y_pred * n)",
        tp="sum(y_pred * y_true * n)",
        n_positive="sum(y_true * n)",
        **group_count_exprs(group, size="n"),
    )
    step_counts = (
        predictions.groupBy(*by, "y_true", *binary_group, *max_step)
        .agg(*named(n="count(*)"))
        .selectExpr("*", f"explode(sequence(0, {n_steps})) AS step")
        .withColumn("y_pred", F.expr("int(reach >= step)"))
        .groupBy(*by, "step")
        .agg(*counts)
    )
    return with_fairness_gaps(step_counts, group).select(
        *by,
        "step",
        "n_flagged",
        *named(f1=f1(fp="n_flagged - tp", fn="n_positive - tp")),
        "demographic_parity_diff",
        "equal_opportunity_diff",
    )


def recall_thresholds(
    predictions: DataFrame, by: Sequence[str], recall: float = 0.8
) -> DataFrame:
    """Find each group's highest observed score that, as a threshold, achieves at least ``recall``."""
    required_tp = f"n_positive * {recall!r}BD"
    rates = named(
        tpr="tp / n_positive", positive_rate="(tp + fp) / (n_positive + n_negative)"
    )
    return (
        threshold_counts(predictions, by)
        .filter(f"tp >= {required_tp} AND tp - positives < {required_tp}")
        .select(*by, "n_positive", "threshold", *rates)
    )
