"""Related demo tables of configurable size, modeled on a hospital's source database."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, timestamp_add, when

from wardlake.functions import clock
from wardlake.functions.draws import RowRandom
from wardlake.operators import synthetic
from wardlake.operators.synthetic import numbered

ENCOUNTER_TYPES = ("Emergency", "Outpatient", "Inpatient", "Urgent Care")
FACILITIES = ("Amberfield Hospital", "Brightwater Medical Center", "Coldbrook Clinic")
LABORATORIES = (
    "Amberfield Core Laboratory",
    "Greywell Pathology",
    "Highmeadow Analytics",
)


class SeedSizes(NamedTuple):
    """Row counts for the demo tables."""

    patients: int = 1000
    encounters: int = 2500
    lab_results: int = 5000

    @classmethod
    def for_patients(cls, patient_count: int) -> "SeedSizes":
        """Scale the default sizes proportionally to ``patient_count`` patients."""
        defaults = cls()
        return cls(*(size * patient_count // defaults.patients for size in defaults))


def generate_seed_tables(
    spark: SparkSession,
    sizes: SeedSizes,
    as_of: datetime,
    user: str,
    seed: int = synthetic.DEFAULT_SEED,
) -> dict[str, DataFrame]:
    """Generate adult patients, their encounters in the last year, and the related lab results.

    Every foreign key is valid, and each lab result has the same patient as its encounter. No join
    is needed: an encounter's random values are recomputed deterministically from its index.
    """
    if (sizes.encounters and not sizes.patients) or (
        sizes.lab_results and not sizes.encounters
    ):
        raise ValueError(f"{sizes} leaves rows without a parent")
    now = clock.timestamp_lit(as_of)
    audit_columns = [now.alias("created_at"), lit(user).alias("created_by")]

    def generate_patient_id(rng: RowRandom) -> Column:
        patient_index = rng.integer("patient", 0, max(sizes.patients - 1, 0))
        return numbered("PAT-", patient_index).alias("patient_id")

    def generate_start_time(rng: RowRandom) -> Column:
        return timestamp_add("DAY", -rng.integer("days ago", 1, 365), now)

    def generate_provider_name(rng: RowRandom) -> Column:
        return concat(lit("Dr. "), rng.choice("provider", synthetic.LAST_NAMES))

    row_rng = RowRandom(seed, "id")
    patients = spark.range(sizes.patients).select(
        numbered("PAT-", "id").alias("patient_id"),
        numbered("MRN", "id").alias("mrn"),
        *synthetic.invented_person(row_rng, as_of, min_age=18, max_age=80),
        now.alias("updated_at"),
        *audit_columns,
    )

    encounter_type = row_rng.choice("type", ENCOUNTER_TYPES)
    admission_date = when(encounter_type == "Inpatient", generate_start_time(row_rng))
    stay_hours = row_rng.integer("stay", 6, 24)
    encounters = spark.range(sizes.encounters).select(
        numbered("ENC-", "id").alias("encounter_id"),
        generate_patient_id(row_rng),
        generate_start_time(row_rng).alias("encounter_date"),
        encounter_type.alias("encounter_type"),
        *synthetic.invented_diagnosis(row_rng),
        generate_provider_name(row_rng).alias("provider_name"),
        row_rng.choice("facility", FACILITIES).alias("facility_name"),
        admission_date.alias("admission_date"),
        timestamp_add("HOUR", stay_hours, admission_date).alias("discharge_date"),
        when(admission_date.isNotNull(), stay_hours / 24)
        .cast("decimal(5,2)")
        .alias("length_of_stay_days"),
        row_rng.integer("charges", 500, 15_000)
        .cast("decimal(10,2)")
        .alias("total_charges"),
        lit("Completed").alias("status"),
        *audit_columns,
    )

    encounter_rng = RowRandom(seed, "encounter")
    test_index = row_rng.integer("test", 0, len(synthetic.LAB_TESTS) - 1)
    result_date = timestamp_add(
        "HOUR", row_rng.integer("report", 1, 24), generate_start_time(encounter_rng)
    )
    lab_results = (
        spark.range(sizes.lab_results)
        .withColumn(
            "encounter", row_rng.integer("encounter", 0, max(sizes.encounters - 1, 0))
        )
        .select(
            numbered("LAB-", "id").alias("lab_result_id"),
            numbered("ENC-", "encounter").alias("encounter_id"),
            generate_patient_id(encounter_rng),
            *synthetic.invented_result(row_rng, test_index),
            result_date.alias("result_date"),
            row_rng.choice("laboratory", LABORATORIES).alias("performing_lab"),
            generate_provider_name(encounter_rng).alias("ordering_provider"),
            lit("Final").alias("status"),
            *audit_columns,
        )
    )
    return {"patients": patients, "encounters": encounters, "lab_results": lab_results}
