"""Access auditing for tagged data, including violations of role restrictions."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from wardlake.functions import clock
from wardlake.functions.numbers import first_match, total
from wardlake.operators.periods import filter_since
from wardlake.operators.scanning import CLASSIFICATIONS

COMPLIANCE_CATEGORIES = ("HIPAA", "PCI", "GENERAL", "AUDIT_REQUIRED")

# The target of a tag or role restriction: (database,) or (database, schema).
Scope = tuple[str, ...]

_SCOPE_COLUMNS = ("database_name", "schema_name")
_LEVELS = {1: "DATABASE", 2: "SCHEMA"}


def tagged_access_review(
    query_history: DataFrame,
    classifications: Mapping[Scope, str],
    categories: Mapping[Scope, str],
    denied_scopes: Mapping[str, Iterable[Scope]],
    as_of: datetime,
    days: int = 90,
) -> DataFrame:
    """Aggregate recent queries by schema, user and role, with each schema's own or inherited tags.

    ``denied_scopes`` maps each role to the scopes it must not query. Raises ``ValueError`` for an
    unknown tag value.
    """
    _validate_tags(classifications, CLASSIFICATIONS)
    _validate_tags(categories, COMPLIANCE_CATEGORIES)
    violation_cases = [
        ((col("role_name") == role) & _is_in_scope(scope), True)
        for role, scopes in denied_scopes.items()
        for scope in scopes
    ]
    group_keys = [*_SCOPE_COLUMNS, "user_name", "role_name"]
    aggregations = {
        "query_count": count("*"),
        "successful_count": count_if(col("execution_status") == "SUCCESS"),
        "rows_produced": total("rows_produced"),
        "last_access": F.max("start_time"),
    }
    return (
        filter_since(query_history, clock.days_ago(as_of, days))
        .groupBy(*group_keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(
            *group_keys,
            _resolve_tag(classifications).alias("classification"),
            _resolve_tag(categories).alias("compliance_category"),
            _resolve_tag({scope: _LEVELS[len(scope)] for scope in categories}).alias(
                "category_level"
            ),
            *aggregations,
            first_match([*violation_cases, (lit(True), False)]).alias("barred"),
        )
    )


def _validate_tags(tags: Mapping[Scope, str], allowed: tuple[str, ...]) -> None:
    for value in tags.values():
        if value not in allowed:
            raise ValueError(f"{value!r} is not one of {', '.join(allowed)}")


def _is_in_scope(scope: Scope) -> Column:
    if len(scope) not in _LEVELS:
        raise ValueError(f"{scope} is neither a database nor a schema")
    return array(*_SCOPE_COLUMNS[: len(scope)]) == lit(list(scope))


def _resolve_tag(tags: Mapping[Scope, str]) -> Column:
    """Return the schema-level tag, falling back to the database-level tag."""
    cases = [
        (_is_in_scope(scope), tags[scope])
        for scope in sorted(tags, key=len, reverse=True)
    ]
    return first_match([*cases, (lit(True), None)]).cast("string")
