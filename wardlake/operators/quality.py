"""Data quality checks: row counts, declared constraints and referential integrity."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    expr,
    grouping,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from wardlake.functions.numbers import ratio, total
from wardlake.operators.combine import union_with_label, union_all
from wardlake.sources.schemas import ENCOUNTERS, LAB_RESULTS, PATIENTS


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    row_count = F.count("*").alias("row_count")
    return union_with_label({name: df.agg(row_count) for name, df in tables.items()})


def reconcile_load(stored: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Compare the keys of ``stored`` with the unique keys of ``expected`` in one summary row."""
    stored_count = col("held")
    expected_count = col("due")
    tagged_keys = [
        df.select(key, lit(is_stored).alias("is_stored"))
        for df, is_stored in ((stored, True), (expected, False))
    ]
    return (
        union_all(tagged_keys)
        .groupBy(key)
        .agg(
            count_if("is_stored").alias("held"),
            count_if(~col("is_stored")).alias("due"),
        )
        .agg(
            total(stored_count).alias("stored_rows"),
            total(expected_count).alias("expected_rows"),
            count_if(stored_count == 0).alias("missing_rows"),
            count_if(expected_count == 0).alias("surplus_rows"),
            total(when(stored_count > 1, stored_count - 1)).alias("duplicate_rows"),
        )
        .withColumn("load_ok", expr("missing_rows + surplus_rows + duplicate_rows = 0"))
    )


def dataset_profile(
    patients: DataFrame, encounters: DataFrame, labs: DataFrame
) -> DataFrame:
    """Return one row with the three tables' row counts and the ratios between them."""
    tables = {
        "patient_count": patients,
        "encounter_count": encounters,
        "lab_result_count": labs,
    }
    counts = {name: count_if(col("table_name") == name) for name in tables}
    return union_with_label({name: df.select() for name, df in tables.items()}).agg(
        *(count.alias(name) for name, count in counts.items()),
        ratio(counts["encounter_count"], counts["patient_count"]).alias(
            "encounters_per_patient"
        ),
        ratio(counts["lab_result_count"], counts["encounter_count"]).alias(
            "labs_per_encounter"
        ),
    )


@dataclass(frozen=True)
class Constraints:
    """The constraints declared on a table. Lengths are in code points."""

    primary_key: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


# Constraints declared on the source database's tables.
DECLARED_CONSTRAINTS = {
    PATIENTS: Constraints(
        "patient_id",
        not_null=("first_name", "last_name", "date_of_birth"),
        max_length={
            "patient_id": 50,
            "first_name": 100,
            "last_name": 100,
            "gender": 20,
            "ssn": 11,
            "address": 200,
            "city": 100,
            "state": 2,
            "zip_code": 10,
            "phone": 20,
            "email": 100,
        },
    ),
    ENCOUNTERS: Constraints(
        "encounter_id",
        not_null=("patient_id", "encounter_date"),
        max_length={
            "encounter_id": 50,
            "patient_id": 50,
            "encounter_type": 50,
            "chief_complaint": 500,
            "primary_diagnosis_code": 20,
            "diagnosis_description": 500,
            "encounter_status": 20,
        },
    ),
    LAB_RESULTS: Constraints(
        "lab_result_id",
        not_null=("patient_id", "test_name", "result_date"),
        max_length={
            "lab_result_id": 50,
            "encounter_id": 50,
            "patient_id": 50,
            "test_name": 200,
            "test_code": 20,
            "result_value": 100,
            "result_unit": 50,
            "reference_range": 100,
            "abnormal_flag": 10,
        },
    ),
}


def _aggregate_report(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Aggregate ``df`` in one pass, emitting one row per spec of labels and aggregates."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count the violations of each constraint. A key occurring n times counts as n - 1 violations.

    Row-level checks share one scan without a shuffle. Each uniqueness check shuffles only its key
    column.
    """
    key = constraints.primary_key
    row_count = F.count("*")

    def build_check(
        column: str, rule: str, violations: Column
    ) -> dict[str, Column | str]:
        return dict(
            column_name=column, rule=rule, rows_checked=row_count, violations=violations
        )

    check_groups = [[build_check(key, "primary_key", row_count - count_distinct(key))]]
    for name in constraints.unique:
        check_groups.append(
            [build_check(name, "unique", F.count(name) - count_distinct(name))]
        )
    null_checks = [
        build_check(name, "not_null", row_count - F.count(name))
        for name in constraints.not_null
    ]
    length_checks = [
        build_check(name, "max_length", count_if(length(name) > limit))
        for name, limit in constraints.max_length.items()
    ]
    check_groups.append(null_checks + length_checks)
    return union_all(_aggregate_report(df, checks) for checks in check_groups if checks)


def broken_references(
    patients: DataFrame, encounters: DataFrame, child_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count foreign keys that are null, orphaned, or reference another patient's encounter.

    Joining on the foreign keys would skew on placeholder values, sending all their rows to one
    task. Instead, rows from all tables are counted per patient and per encounter, and a key exists
    if its parent table has a nonzero count.
    """
    referencing_tables = {ENCOUNTERS.name: encounters, **child_tables}
    parent_tables = {"patient_id": PATIENTS.name, "encounter_id": ENCOUNTERS.name}

    def build_check(table: str, foreign_key: str) -> dict[str, Column | str]:
        def count_rows(condition: Column, count_col: str = table) -> Column:
            return total(when((col("link") == foreign_key) & condition, col(count_col)))

        encounter_has_patient = col("has_patient") & isnotnull("encounter_id")
        return {
            "table_name": table,
            "column_name": foreign_key,
            "row_count": count_rows(lit(True)),
            "null_refs": count_rows(isnull(foreign_key)),
            "unknown_refs": count_rows(
                isnotnull(foreign_key) & (col(parent_tables[foreign_key]) == 0)
            ),
            "other_patient_refs": count_rows(
                encounter_has_patient, f"{table}_unconfirmed"
            ),
        }

    checks = [build_check(name, "patient_id") for name in referencing_tables]
    checks += [build_check(name, "encounter_id") for name in child_tables]
    return _aggregate_report(
        _count_references({PATIENTS.name: patients, **referencing_tables}), checks
    )


def _count_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows per referenced patient and per referenced encounter.

    A row is unconfirmed if it has a patient id but its (patient, encounter) pair is not in the
    encounters table.
    """
    foreign_keys = ["patient_id", "encounter_id"]
    key_projections = {
        name: df.select(*(key for key in foreign_keys if key in df.columns))
        for name, df in tables.items()
    }
    pair_counts = (
        union_with_label(key_projections)
        .groupBy(*foreign_keys)
        .agg(*(count_if(col("table_name") == name).alias(name) for name in tables))
    )
    is_confirmed = when(isnotnull("patient_id"), col(ENCOUNTERS.name) > 0)
    grouping_key = when(grouping("patient_id") == 0, "patient_id").otherwise(
        "encounter_id"
    )
    return (
        pair_counts.withColumn("confirmed", is_confirmed)
        .groupingSets([[name] for name in foreign_keys], *foreign_keys)
        .agg(
            grouping_key.alias("link"),
            bool_or("confirmed").alias("has_patient"),
            *(F.sum(name).alias(name) for name in tables),
            *(
                F.sum(when(~col("confirmed"), col(name))).alias(f"{name}_unconfirmed")
                for name in tables
            ),
        )
    )
