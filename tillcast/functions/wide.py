"""SQL builders for the wide sum and array expressions used by the models.

Whole-stage code generation compiles a projection into a single method. With a few dozen terms, that method
exceeds the JVM's JIT size limit and runs ten times slower. A projection that contains a lambda is split into
many short methods instead, so these helpers wrap their first term in an identity lambda.
"""

import json
from collections.abc import Iterable, Sequence


def sum_sql(terms: Iterable[str]) -> str:
    """Build a SQL expression that sums one or more terms."""
    return f"({' + '.join(_force_codegen_split(terms))})"


def double_array_sql(terms: Iterable[str]) -> str:
    """Build a SQL array of one or more terms, each cast to double."""
    return (
        f"array({', '.join(_force_codegen_split(f'double({term})' for term in terms))})"
    )


def double_literal(value: float) -> str:
    """Build an exact SQL literal for a double, including infinite values."""
    return f"double('{value}')"


def double_array_literal(values: Sequence[float]) -> str:
    """Build a SQL literal for an array of doubles."""
    return json_literal(list(values), "array<double>")


def json_literal(value: object, data_type: str) -> str:
    """Build a SQL expression for a nested value that is constant-folded into one literal regardless of size."""
    escaped_json = json.dumps(value).replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{escaped_json}', '{data_type}')"


def _force_codegen_split(terms: Iterable[str]) -> list[str]:
    first, *rest = terms
    return [
        f"transform(array({first}), term -> term)[0]",
        *(f"({term})" for term in rest),
    ]
