"""Jobs that publish masked, de-identified or redacted patient data to users and researchers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardlake.functions.identifiers import register_redaction
from wardlake.functions.masks import Mask
from wardlake.jobs.audit_log import AuditTrail
from wardlake.operators import research
from wardlake.operators.access import CONTACT_MASKS, apply_access_policies
from wardlake.operators.redaction import redact_notes
from wardlake.operators.scanning import find_phi_matches
from wardlake.session import run_concurrently
from wardlake.sources.tables import Table

COHORT_TABLE = "research_cohort"


class IdentifierLeakError(RuntimeError):
    """Raised when a table about to be published contains an SSN, email address or phone number."""


def read_secured_patients(
    patients: DataFrame,
    grants: DataFrame,
    audit: AuditTrail,
    masks: Mapping[str, Mask] = CONTACT_MASKS,
) -> DataFrame:
    """Apply ``audit.principal``'s access policies to the staged patients, and log the read."""
    secured = apply_access_policies(patients, grants, audit.principal, masks)
    audit.access("READ", {"patients": secured})
    return secured


def publish_research_extract(
    patients: DataFrame,
    encounters: DataFrame,
    labs: DataFrame,
    key: str,
    folder: str,
    audit: AuditTrail,
    strict: bool = False,
) -> DataFrame:
    """Publish three de-identified curated tables and the derived cohort, and return the cohort.

    All four are staged first, and committed to ``folder`` only if the cohort passes a PHI scan.
    Otherwise ``IdentifierLeakError`` is raised and the previous extract is left unchanged.
    """
    extracts = {
        "patients": research.deidentify_patients(patients, audit.as_of, key, strict),
        "encounters": research.deidentify_encounters(encounters, key),
        "lab_results": research.deidentify_labs(labs, key),
    }
    tables = {
        name: Table(audit.spark, f"{folder}/{name}")
        for name in [*extracts, COHORT_TABLE]
    }
    parts = run_concurrently(
        audit.spark, lambda name: tables[name].stage(extracts[name]), extracts
    )
    staged = {name: tables[name].preview(part) for name, part in zip(extracts, parts)}
    parts.append(tables[COHORT_TABLE].stage(research.research_cohort(*staged.values())))
    staged[COHORT_TABLE] = tables[COHORT_TABLE].preview(parts[-1])

    leaks = find_phi_matches(staged[COHORT_TABLE]).distinct().collect()
    if leaks:
        error = IdentifierLeakError(
            ", ".join(f"{phi_type} in {column}" for column, phi_type in sorted(leaks))
        )
        audit.failure("PUBLISH_REFUSED", error)
        raise error
    audit.access("PUBLISH", staged)
    for table, part in zip(tables.values(), parts):
        table.commit(part)
    return staged[COHORT_TABLE]


def redact_table(
    df: DataFrame, text_column: str, target: str, name_columns: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``target`` with all of ``df`` plus its redacted text, and return the result.

    Also registers the redaction in the session as the SQL function ``redact_clinical_notes``.
    """
    redacted = redact_notes(df, text_column, name_columns)
    register_redaction(df.sparkSession)
    return Table(df.sparkSession, target).replace(redacted)
