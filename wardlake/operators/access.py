"""Access control: role-based column masking and row-level security by state.

These policies only apply to job output. Direct access to the stored files bypasses them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.functions.masks import Mask, mask_email, mask_name, mask_phone, mask_ssn
from wardlake.sources.schemas import TEXT, require_columns

ADMINISTRATOR = "ACCOUNTADMIN"
ENGINEER = "CLINICAL_DATA_ENGINEER"
ANALYST = "CLINICAL_ANALYST"
SCIENTIST = "CLINICAL_DATA_SCIENTIST"

# Roles exempt from row filtering and column masking.
PRIVILEGED_ROLES = (ADMINISTRATOR, ENGINEER)

CONTACT_MASKS = {"email": mask_email, "phone": mask_phone}
PATIENT_MASKS = {
    "ssn": mask_ssn,
    "first_name": mask_name,
    "last_name": mask_name,
    **CONTACT_MASKS,
}


@dataclass(frozen=True)
class Principal:
    """A user and the role they use to read data or run a job."""

    user: str
    role: str


def mask_columns(df: DataFrame, masks: Mapping[str, Mask], role: str) -> DataFrame:
    """Apply each column's mask unless ``role`` is privileged.

    A mask for a missing column raises an error, so a typo cannot leave a column unmasked.
    """
    require_columns(df, dict.fromkeys(masks, TEXT), "masked table")
    if role in PRIVILEGED_ROLES:
        return df
    return df.withColumns({name: mask(col(name)) for name, mask in masks.items()})


def filter_rows_by_entitlement(
    df: DataFrame, grants: DataFrame, principal: Principal, column: str = "state"
) -> DataFrame:
    """Return rows in the principal's granted states: none without a grant, all if privileged."""
    if principal.role in PRIVILEGED_ROLES:
        return df
    granted = (
        grants.filter(col("user_name") == principal.user)
        .select("state")
        .toDF("_granted")
    )
    return df.join(granted.distinct(), col(column) == col("_granted"), "left_semi")


def apply_access_policies(
    patients: DataFrame,
    grants: DataFrame,
    principal: Principal,
    masks: Mapping[str, Mask] = CONTACT_MASKS,
) -> DataFrame:
    """Apply row-level security and column masking to ``patients`` for ``principal``."""
    return mask_columns(
        filter_rows_by_entitlement(patients, grants, principal), masks, principal.role
    )
