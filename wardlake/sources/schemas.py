"""Schema definitions for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

TEXT = "string"
LONG = "bigint"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
CREDITS = "decimal(38,4)"

CDC_COLUMNS = {"_cdc_timestamp": TIMESTAMP, "_cdc_operation": TEXT, "_cdc_seq": LONG}
LIFECYCLE_COLUMNS = {
    "created_at": TIMESTAMP,
    "updated_at": TIMESTAMP,
    "deleted_at": TIMESTAMP,
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Source:
    """A named input table with its column types."""

    name: str
    columns: Mapping[str, str] = field(compare=False, repr=False)

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


@dataclass(frozen=True)
class Entity(Source):
    """A change log in which each row is a full record image plus the CDC metadata columns."""

    @property
    def key(self) -> str:
        """The primary key column."""
        return next(iter(self.columns))

    @property
    def record_columns(self) -> dict[str, str]:
        """The source database columns, excluding CDC metadata."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in CDC_COLUMNS
        }


def require_columns(df: DataFrame, columns: Mapping[str, str], table: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has all ``columns`` with their declared types."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in columns.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def evolve_schema(schema: Mapping[str, str], df: DataFrame, table: str) -> DataFrame:
    """Align ``df`` with ``schema``, appending any new source columns.

    Missing columns are filled with nulls. A type change raises ``SchemaError``.
    """
    present = set(df.columns)
    require_columns(
        df, {name: schema[name] for name in schema if name in present}, table
    )
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in present
    }
    added = [name for name in df.columns if name not in schema]
    return df.withColumns(missing).select(*(f"`{name}`" for name in [*schema, *added]))


def _make_entity(name: str, **columns: str) -> Entity:
    return Entity(name, {**columns, **LIFECYCLE_COLUMNS, **CDC_COLUMNS})


def _source(name: str, **columns: str) -> Source:
    return Source(name, columns)


PATIENTS = _make_entity(
    "patient_changes",
    patient_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    date_of_birth=DATE,
    gender=TEXT,
    ssn=TEXT,
    phone=TEXT,
    email=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
    insurance_id=TEXT,
)
ENCOUNTERS = _make_entity(
    "encounter_changes",
    encounter_id=TEXT,
    patient_id=TEXT,
    encounter_type=TEXT,
    encounter_date=TIMESTAMP,
    facility_id=TEXT,
    provider_id=TEXT,
    primary_diagnosis_code=TEXT,
    secondary_diagnosis_codes="array<string>",
    encounter_status=TEXT,
    admission_date=TIMESTAMP,
    discharge_date=TIMESTAMP,
    total_charges="decimal(18,2)",
    chief_complaint=TEXT,
    diagnosis_description=TEXT,
)
PRESCRIPTIONS = _make_entity(
    "prescription_changes",
    prescription_id=TEXT,
    patient_id=TEXT,
    encounter_id=TEXT,
    medication_name=TEXT,
    medication_code=TEXT,
    dosage=TEXT,
    frequency=TEXT,
    start_date=DATE,
    end_date=DATE,
    prescribing_provider_id=TEXT,
    pharmacy_id=TEXT,
    refills_remaining=LONG,
    status=TEXT,
)
LAB_RESULTS = _make_entity(
    "lab_result_changes",
    lab_result_id=TEXT,
    patient_id=TEXT,
    encounter_id=TEXT,
    test_name=TEXT,
    test_code=TEXT,
    result_value=TEXT,
    result_unit=TEXT,
    reference_range=TEXT,
    abnormal_flag=TEXT,
    result_date=TIMESTAMP,
    ordering_provider_id=TEXT,
    lab_facility_id=TEXT,
    test_date=TIMESTAMP,
)
VITAL_SIGNS = _make_entity(
    "vital_sign_changes",
    vital_sign_id=TEXT,
    patient_id=TEXT,
    encounter_id=TEXT,
    measurement_date=TIMESTAMP,
    blood_pressure_systolic=LONG,
    blood_pressure_diastolic=LONG,
    heart_rate=LONG,
    temperature="decimal(4,1)",
    respiratory_rate=LONG,
    oxygen_saturation="decimal(5,2)",
    weight_kg="decimal(6,2)",
    height_cm="decimal(6,2)",
    bmi="decimal(5,2)",
)
CLINICAL_NOTES = _source(
    "clinical_notes",
    note_id=LONG,
    patient_id=TEXT,
    encounter_id=TEXT,
    note_type=TEXT,
    note_date=TIMESTAMP,
    note_text=TEXT,
    phi_spans="array<struct<span_start:int,span_end:int,kind:string>>",
)
OUTSIDE_NOTES = _source(
    "outside_notes",
    **{
        name: dtype
        for name, dtype in CLINICAL_NOTES.columns.items()
        if name != "encounter_id"
    },
)
METERING = _source(
    "warehouse_metering",
    start_time=TIMESTAMP,
    warehouse_name=TEXT,
    warehouse_size=TEXT,
    state=TEXT,
    credits_used=CREDITS,
    credits_used_compute=CREDITS,
    credits_used_cloud_services=CREDITS,
    bytes_scanned=LONG,
)
QUERY_HISTORY = _source(
    "query_history",
    query_id=TEXT,
    query_text=TEXT,
    query_type=TEXT,
    query_name=TEXT,
    user_name=TEXT,
    role_name=TEXT,
    database_name=TEXT,
    schema_name=TEXT,
    warehouse_name=TEXT,
    warehouse_size=TEXT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    total_elapsed_time=LONG,
    bytes_scanned=LONG,
    rows_produced=LONG,
    credits_used_cloud_services=CREDITS,
    execution_status=TEXT,
)
POLICY_LOG = _source(
    "policy_log",
    policy_name=TEXT,
    policy_kind=TEXT,
    object_name=TEXT,
    object_domain=TEXT,
    query_id=TEXT,
    user_name=TEXT,
    policy_log_time=TIMESTAMP,
)
REFRESH_LOG = _source(
    "refresh_log",
    table_schema=TEXT,
    table_name=TEXT,
    refresh_mode=TEXT,
    warehouse=TEXT,
    target_lag=TEXT,
    data_timestamp=TIMESTAMP,
    last_refresh_time=TIMESTAMP,
)
MONTHLY_BUDGETS = _source(
    "monthly_budgets",
    budget_month=DATE,
    warehouse_name=TEXT,
    monthly_budget_usd="decimal(10,2)",
    alert_threshold_pct="decimal(5,2)",
)
STATE_GRANTS = _source("state_grants", user_name=TEXT, state=TEXT)

ENTITIES = (PATIENTS, ENCOUNTERS, PRESCRIPTIONS, LAB_RESULTS, VITAL_SIGNS)
CURATED_ENTITIES = (PATIENTS, ENCOUNTERS, LAB_RESULTS)
SOURCES = (
    *ENTITIES,
    CLINICAL_NOTES,
    OUTSIDE_NOTES,
    METERING,
    QUERY_HISTORY,
    POLICY_LOG,
    REFRESH_LOG,
    MONTHLY_BUDGETS,
    STATE_GRANTS,
)
