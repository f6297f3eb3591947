"""Named row validation rules. A row fails a rule if its condition is true; null passes."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

REASON = "reason"

# Maps rule names to rejection conditions (columns or SQL expressions), in evaluation order.
Rules = Mapping[str, Column | str]


def _to_condition(rule: Column | str) -> Column:
    return expr(rule) if isinstance(rule, str) else rule


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule that rejects the row, or null if the row passes."""
    return coalesce(*[when(_to_condition(rule), name) for name, rule in rules.items()])


def passes_all(rules: Rules) -> Column:
    """Check that a row passes all rules, as a conjunction Spark pushes down to scans and joins."""
    false_lit = lit(False)
    predicates = [~coalesce(_to_condition(rule), false_lit) for rule in rules.values()]
    return reduce(operator.and_, predicates)
