"""Identity resolution for people with more than one patient record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    when,
)

from wardlake.functions.text import trim_lower
from wardlake.operators.components import connected_components
from wardlake.operators.skew import salted_join, with_group_totals
from wardlake.session import materialize


def _identity_keys() -> Column:
    """Return the normalized SSN and email as match keys, with nulls for invalid values.

    The two key types cannot collide, because only an email contains "@".
    """
    ssn_digits = regexp_replace("ssn", "[^0-9]", "")
    email = trim_lower("email")
    return array(
        when((length(ssn_digits) == 9) & (ssn_digits != "000000000"), ssn_digits),
        when(email.contains("@"), email),
    )


def patient_identity_groups(patients: DataFrame) -> DataFrame:
    """Group patients who share an SSN or an email, directly or transitively.

    ``person_id`` is the group's minimum patient id. Patients sharing a key are linked to that key's
    minimum patient id rather than pairwise, so even a hot key produces only one edge per patient.
    """
    patient_keys = materialize(
        patients.select("patient_id", _identity_keys().alias("keys"))
    )
    exploded_keys = patient_keys.select(
        "patient_id", explode("keys").alias("key")
    ).dropna()
    shared_keys = (
        exploded_keys.groupBy("key")
        .agg(F.min("patient_id").alias("least_holder"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = salted_join(exploded_keys, shared_keys, ["key"]).select(
        "patient_id", "least_holder"
    )
    duplicates = connected_components(edges).toDF("patient_id", "person_id")

    canonical = duplicates.select(
        col("person_id").alias("patient_id"), "person_id"
    ).distinct()
    identity_groups = with_group_totals(
        duplicates.unionByName(canonical), ["person_id"], count("*").alias("group_size")
    )
    return patient_keys.join(identity_groups, "patient_id", "left").select(
        "patient_id",
        coalesce("person_id", "patient_id").alias("person_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
