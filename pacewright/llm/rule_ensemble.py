"""A sparse ensemble of rules over numeric columns (Friedman and Popescu, Ann. Appl. Stat. 2008).

The path to each node in a forest of shallow trees is a conjunction of thresholds. Lasso-regularized
logistic regression selects a few of these rules, which compile into a single column expression, so
inference needs no ML library or Python worker.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import inf, log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewright.operators.frames import aggregate
from pacewright.sources.folders import Folder, materialize

# A conjunction of (column, exclusive lower bound, inclusive upper bound) conditions.
Rule = tuple[tuple[str, float, float], ...]

_TRAINING_TASKS = 4
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds of label 1 are the intercept plus the matching rules' weights."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        terms = [
            f"if({rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-{_balanced_sum([f'({self.intercept!r}D)', *terms])}))"
        )

    def reasons(self) -> Column:
        """Return an array column of each matching ``rule`` and its ``weight``, lowest weight first."""
        reason_exprs = (
            f"if({rule_to_sql(rule)}, struct('{rule_to_sql(rule)}' AS rule, {weight!r}D AS weight), NULL)"
            for rule, weight in sorted(self.weights.items(), key=lambda item: item[1])
        )
        reasons_col = F.expr(f"array({', '.join(reason_exprs)})")
        return F.array_compact(
            reasons_col.cast("array<struct<rule: string, weight: double>>")
        )

    def write(self, file: Folder) -> None:
        """Write the model to a new JSON file, with infinite bounds as the strings ``inf`` and ``-inf``."""
        if file.exists():
            raise FileExistsError(f"{file.path} exists already")
        rules = [
            {
                "weight": weight,
                "bounds": {name: list(map(repr, bounds)) for name, *bounds in rule},
            }
            for rule, weight in self.weights.items()
        ]
        file.write_lines([json.dumps({"intercept": self.intercept, "rules": rules})])

    @classmethod
    def read(cls, file: Folder) -> "RuleEnsemble":
        if not file.exists():
            raise ValueError(f"no model is stored at {file.path}")
        payload = json.loads("".join(file.lines()))
        weights = {}
        for entry in payload["rules"]:
            rule = tuple(
                (name, *map(float, bounds)) for name, bounds in entry["bounds"].items()
            )
            if not all(name.isidentifier() for name, _, _ in rule):
                raise ValueError(
                    f"{file.path} has a rule on something other than a column"
                )
            weights[rule] = float(entry["weight"])
        return cls(float(payload["intercept"]), weights)

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {rule_to_sql(rule)}" for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def rule_to_sql(rule: Rule) -> str:
    """Convert a rule to a SQL predicate."""
    predicates = []
    for column, lower, upper in rule:
        predicates += [f"{column} > {lower!r}D"] * (lower > -inf)
        predicates += [f"{column} <= {upper!r}D"] * (upper < inf)
    return " AND ".join(predicates)


def fit_rules(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    *,
    n_trees: int = 24,
    depth: int = 3,
    penalty: float = 1.0,
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts a 0/1 ``label`` from ``feature_cols``, which must be non-null.

    ``penalty`` is the log-likelihood gain a rule must provide per unit of weight. The training data
    is ordered deterministically so that the rules do not depend on the input partitioning. Unless
    both classes are present, the model has no rules and predicts the smoothed rate of label 1.
    """
    train_df = _repartition_deterministically(train_df.select(*feature_cols, "label"))
    n_positive, n = train_df.selectExpr("count_if(label = 1)", "count(*)").first()
    rules = (
        _extract_tree_rules(train_df, feature_cols, n_trees, depth)
        if 0 < n_positive < n
        else []
    )
    if not rules:
        return RuleEnsemble(log((n_positive + 1) / (n - n_positive + 1)), {})

    indicators = F.array(
        *(F.expr(f"double({rule_to_sql(rule)})") for rule in rules)
    ).alias("holding")
    counts_df = aggregate(
        train_df.select(indicators, "label"), ["holding", "label"], "count(*) AS n"
    )
    lasso = LogisticRegression(
        weightCol="n",
        regParam=penalty / n,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=80,
    ).fit(
        _repartition_deterministically(counts_df).withColumn(
            "features", array_to_vector(F.col("holding"))
        )
    )
    rule_weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in rule_weights if weight}
    )


def _repartition_deterministically(df: DataFrame) -> DataFrame:
    partitioned_df = df.repartition(_TRAINING_TASKS, *df.columns).sortWithinPartitions(
        *df.columns
    )
    return materialize(partitioned_df).coalesce(_TRAINING_TASKS)


def _extract_tree_rules(
    df: DataFrame, feature_cols: Sequence[str], n_trees: int, depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, maxBins=128, minInstancesPerNode=2, seed=0
    ).fit(df.withColumn("features", array_to_vector(F.array(*feature_cols))))
    return sorted(set(_paths(forest.toDebugString, feature_cols)))


def _paths(debug_string: str, feature_cols: Sequence[str]) -> Iterator[Rule]:
    """Yield each node's rule by parsing a forest's debug string, where indentation encodes depth."""
    bounds_by_depth: dict[int, dict[str, tuple[float, float]]] = {}
    for indent, feature_index, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        column = feature_cols[int(feature_index)]
        split_value = float(threshold)
        parent_bounds = bounds_by_depth.get(len(indent) - 1, {})
        lower, upper = parent_bounds.get(column, (-inf, inf))
        interval = (
            (max(lower, split_value), upper)
            if op == ">"
            else (lower, min(upper, split_value))
        )
        bounds_by_depth[len(indent)] = bounds = parent_bounds | {column: interval}
        yield tuple((name, *limits) for name, limits in sorted(bounds.items()))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, since a long chain would cause deep optimizer recursion."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
