"""Tests for serving and publishing patient data. All names and numbers are synthetic."""

from datetime import date

import pytest

from tests.support import index_by_key, make_df, values
from wardlake.functions.masks import mask_ssn
from wardlake.functions.text import pseudonymize
from wardlake.jobs import publish
from wardlake.jobs.audit_log import AuditTrail
from wardlake.operators import access
from wardlake.operators.access import ANALYST, ENGINEER, Principal
from wardlake.operators.curated import conform_curated
from wardlake.operators.scanning import ClassificationTag, classify_columns, scan_phi
from wardlake.plans.layers import AS_OF
from wardlake.sources.schemas import (
    ENCOUNTERS,
    LAB_RESULTS,
    PATIENTS,
    STATE_GRANTS,
    SchemaError,
)
from wardlake.sources.tables import Table

ADA = {
    "patient_id": "PAT-1",
    "first_name": "Ada",
    "date_of_birth": date(1934, 6, 1),
    "email": "ada.penrose@x.example",
    "phone": "(212) 555-0134",
    "city": "Amberfield",
    "state": "NY",
    "zip_code": "10027",
}


def test_columns_are_masked_by_role(spark):
    patients_df = make_df(spark, PATIENTS, [ADA])
    columns = ("email", "phone", "first_name", "ssn")
    masked_df = access.mask_columns(patients_df, access.PATIENT_MASKS, ANALYST)
    assert values(masked_df, *columns) == [
        ("ad***@x.example", "***-***-0134", "A****", "***-**-****")
    ]
    for role in ("ACCOUNTADMIN", "CLINICAL_DATA_ENGINEER"):
        assert values(
            access.mask_columns(patients_df, access.PATIENT_MASKS, role)
        ) == values(patients_df)


def test_masking_unknown_column_raises_schema_error(spark):
    with pytest.raises(SchemaError):
        access.mask_columns(make_df(spark, PATIENTS, []), {"snn": mask_ssn}, ANALYST)


def test_each_read_is_filtered_masked_and_logged(spark, tmp_path):
    patients_df = make_df(
        spark, PATIENTS, [ADA, {**ADA, "state": "NJ"}, {**ADA, "state": None}]
    )
    grant_rows = [{"user_name": "ny", "state": state} for state in ("NY", "NY", None)]
    grants_df = make_df(spark, STATE_GRANTS, grant_rows)

    def read_as(user, role):
        audit = AuditTrail(spark, str(tmp_path), Principal(user, role), AS_OF)
        return values(
            publish.read_secured_patients(patients_df, grants_df, audit),
            "state",
            "phone",
        )

    assert read_as("ny", ANALYST) == [("NY", "***-***-0134")]
    assert read_as("stranger", ANALYST) == []
    assert read_as("admin", ENGINEER) == [
        (state, ADA["phone"]) for state in (None, "NJ", "NY")
    ]
    audit_log_df = Table(spark, str(tmp_path)).read()
    assert index_by_key(audit_log_df, "user_name", "role_name", "rows_accessed") == {
        "ny": (ANALYST, 1),
        "stranger": (ANALYST, 0),
        "admin": (ENGINEER, 3),
    }


def test_extract_omits_secret_key_and_identifiers_and_leak_blocks_publish(
    spark, tmp_path
):
    audit = AuditTrail(
        spark, f"{tmp_path}/log", Principal("researcher", ENGINEER), AS_OF
    )
    encounter = {"patient_id": "PAT-1", "encounter_id": "ENC-1"}
    lab_result = {**encounter, "lab_result_id": "LAB-1"}

    def publish_extract(patient, **options):
        row_by_entity = {
            PATIENTS: patient,
            ENCOUNTERS: encounter,
            LAB_RESULTS: lab_result,
        }
        curated_dfs = [
            conform_curated(make_df(spark, entity, [row]), entity)
            for entity, row in row_by_entity.items()
        ]
        output_dir = f"{tmp_path}/out"
        return publish.publish_research_extract(
            *curated_dfs, "made-up-key", output_dir, audit, **options
        )

    def read_published_tables():
        paths = tmp_path.glob("out/*")
        return {path.name: values(Table(spark, str(path)).read()) for path in paths}

    cohort_df = publish_extract(ADA, strict=True)
    assert values(cohort_df.drop("patient_hash_id", "gender")) == [
        (None, "90+", None, "NY", "100**", 1, 1, None, None)
    ]
    first_extract = read_published_tables()
    assert len(first_extract) == 4
    assert not any(
        value in str(first_extract)
        for value in ("made-up-key", "PAT-1", "ENC-1", "LAB-1", "Ada")
    )

    with pytest.raises(publish.IdentifierLeakError, match="^PHONE in city$"):
        publish_extract({**ADA, "city": "call 212-555-0134"})
    assert read_published_tables() == first_extract
    statuses = values(Table(spark, audit.path).read(), "execution_status")
    assert statuses == ["FAIL"] + ["SUCCESS"] * 4


def test_pseudonymize_rejects_empty_key(spark):
    with pytest.raises(ValueError):
        pseudonymize("patient_id", "")


def test_unknown_classification_is_rejected():
    with pytest.raises(ValueError, match="SECRET"):
        ClassificationTag("SECRET")


def test_untagged_phi_column_is_flagged_as_exposed(spark):
    patients_df = make_df(spark, PATIENTS, [ADA]).select("email", "phone", "city")
    classified_df = classify_columns(
        {("S", "T"): patients_df}, [ClassificationTag("PHI", ("S", "T", "email"))]
    )
    assert index_by_key(
        classified_df, "column_name", "tag_level", "phi_rows", "exposed"
    ) == {
        "email": ("COLUMN", 1, False),
        "phone": (None, 1, True),
        "city": (None, 0, False),
    }


def test_table_without_string_columns_has_no_phi_findings(spark):
    assert scan_phi({"numbers": spark.range(3)}).isEmpty()
