"""PHI masking, detection, redaction and de-identification queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs import publish
from wardlake.jobs.audit_log import AuditTrail
from wardlake.operators import access, research, scanning
from wardlake.operators.access import ANALYST, ENGINEER, Principal
from wardlake.operators.combine import union_with_label
from wardlake.operators.scanning import ClassificationTag
from wardlake.plans.layers import AS_OF, Layers
from wardlake.session import run_concurrently, new_work_dir
from wardlake.sources import schemas
from wardlake.sources.schemas import CLINICAL_NOTES, ENCOUNTERS, LAB_RESULTS, PATIENTS
from wardlake.sources.tables import Table

# For demos only. Production extracts require a secret key.
DEMO_KEY = "demo-key"

READERS = (
    Principal("engineer_001", ENGINEER),
    Principal("analyst_001", ANALYST),
    Principal("analyst_002", ANALYST),
    Principal("analyst_005", ANALYST),
)
RESEARCH_SERVICE = Principal("research_service", ENGINEER)

TAGS = (
    ClassificationTag("PHI"),
    ClassificationTag("PHI", ("RAW_DATA",)),
    ClassificationTag("PHI", ("RAW_DATA", PATIENTS.name, "ssn")),
    ClassificationTag("PHI", ("RAW_DATA", PATIENTS.name, "email")),
    ClassificationTag("CONFIDENTIAL", ("ANALYTICS",)),
)


def mask_columns(spark: SparkSession, data_dir: str, role: str = ANALYST) -> DataFrame:
    """Return the raw patient changes with SSN, email, phone and names masked for ``role``."""
    changes = Layers(spark, data_dir).raw(PATIENTS).drop(*schemas.LIFECYCLE_COLUMNS)
    return access.mask_columns(changes, access.PATIENT_MASKS, role)


def secured_patients_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish the staged patient table and return the secured view for each of ``READERS``."""
    layers = Layers(spark, data_dir)
    work_dir = new_work_dir(spark, "secured")
    patients = Table(spark, f"{work_dir}/patients").replace(
        layers.staged(PATIENTS, as_of)
    )
    grants = layers.raw(schemas.STATE_GRANTS)

    def read_as(principal: Principal) -> tuple[str, DataFrame]:
        audit = AuditTrail(spark, f"{work_dir}/access_log", principal, as_of)
        return principal.user, publish.read_secured_patients(patients, grants, audit)

    secured_df = union_with_label(
        dict(run_concurrently(spark, read_as, READERS)), "user_name"
    )
    return secured_df.select(
        "user_name", "patient_id", "last_name", "state", "email", "phone"
    )


def scan_phi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in the clinical and log tables that contain SSNs, emails or phone numbers."""
    sources = (*schemas.ENTITIES, CLINICAL_NOTES, schemas.QUERY_HISTORY)
    return scanning.scan_phi(Layers(spark, data_dir).raw_tables(*sources))


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each text column's inherited tag and flag identifiers not covered by a PHI tag."""
    layers = Layers(spark, data_dir)
    fact_columns = [
        "patient_id",
        "first_name",
        "last_name",
        "gender",
        "state",
        "email",
        "phone",
    ]
    tables = {
        ("RAW_DATA", PATIENTS.name): layers.raw(PATIENTS),
        ("RAW_DATA", ENCOUNTERS.name): layers.raw(ENCOUNTERS),
        ("AUDIT", schemas.QUERY_HISTORY.name): layers.raw(schemas.QUERY_HISTORY),
        ("ANALYTICS", "patients_fact"): layers.current(PATIENTS).select(*fact_columns),
    }
    return scanning.classify_columns(tables, TAGS)


def redact_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the clinical notes to a table that also contains their redacted text."""
    notes = Layers(spark, data_dir).raw(CLINICAL_NOTES)
    return publish.redact_table(notes, "note_text", new_work_dir(spark, "notes")).drop(
        "phi_spans"
    )


def deidentify_patients(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, key: str = DEMO_KEY
) -> DataFrame:
    """De-identify patients with pseudonyms, generalized age and ZIP code, and relative dates."""
    return research.deidentify_patients(
        Layers(spark, data_dir).curated(PATIENTS), as_of, key
    )


def deidentify_encounters(
    spark: SparkSession, data_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """De-identify encounters with pseudonyms, a redacted chief complaint and relative dates."""
    return research.deidentify_encounters(
        Layers(spark, data_dir).curated(ENCOUNTERS), key
    )


def deidentify_labs(
    spark: SparkSession, data_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """De-identify labs with pseudonyms and relative dates, leaving result values unchanged."""
    return research.deidentify_labs(Layers(spark, data_dir).curated(LAB_RESULTS), key)


def research_cohort(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, key: str = DEMO_KEY
) -> DataFrame:
    """Build the strict research cohort, which suppresses city and, for ages 90+, birth year."""
    curated = map(Layers(spark, data_dir).curated, schemas.CURATED_ENTITIES)
    return research.build_cohort_from_curated(*curated, as_of, key)


def trial_cohort(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, key: str = DEMO_KEY
) -> DataFrame:
    """Select 500 de-identified trial candidates aged 45+ in three states with frequent visits."""
    return research.trial_cohort(research_cohort(spark, data_dir, as_of, key))


def research_extract_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, key: str = DEMO_KEY
) -> DataFrame:
    """Publish the three de-identified tables and the cohort built on them; return the cohort."""
    layers = Layers(spark, data_dir)
    work_dir = new_work_dir(spark, "extract")
    curated = [layers.curated(entity) for entity in schemas.CURATED_ENTITIES]
    audit = AuditTrail(spark, f"{work_dir}/access_log", RESEARCH_SERVICE, as_of)
    return publish.publish_research_extract(
        *curated, key, f"{work_dir}/research", audit
    )


def reidentification_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count patients who are unique or nearly unique on a release's quasi-identifiers."""
    return research.reidentification_risk(
        Layers(spark, data_dir).curated(PATIENTS), as_of
    )
