"""Regex-based detection and redaction of personal identifiers in free text."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length, regexp_replace

REDACTED = "[REDACTED]"

MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

URL = r"https?://\S+"
# Anchor matches to the start of a run of local-part characters or the end of the previous match.
# This finds the same addresses and keeps the search linear on a long token without an "@".
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
SSN = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
SSN_OR_NINE_DIGITS = r"(?<!\d)(?:\d{3}-\d{2}-\d{4}|\d{9})(?!\d)"
PHONE = r"(?:\(\d{3}\)\s?|(?<!\d)\d{3}[-.])\d{3}[-.]\d{4}(?!\d)"
DATE = (
    r"(?<!\d)(?:\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{2}-\d{2}|"
    + MONTH
    + r" \d{1,2}, \d{4})(?!\d)"
)
IP_ADDRESS = r"(?<!\d)\d{1,3}(?:\.\d{1,3}){3}(?!\d)"
RECORD_NUMBER = r"(?:MRN|ACCT|PAT)-?\d+"
CONTEXTUAL_NAME = r"(?=\p{Lu})(?<=Patient |Dr\. |Mr\. |Ms\. |Mrs\. )\p{Lu}[\p{L}'-]*(?: \p{Lu}[\p{L}'-]*)?"

# Order matters: URLs and emails go first so that any digits in them are redacted with them.
REDACTION_PATTERNS = (
    URL,
    EMAIL,
    SSN_OR_NINE_DIGITS,
    PHONE,
    DATE,
    IP_ADDRESS,
    RECORD_NUMBER,
    CONTEXTUAL_NAME,
)

# Identifier types that scans report. Plain nine-digit numbers cause too many false positives.
SCAN_PATTERNS = {"SSN": SSN, "EMAIL": EMAIL, "PHONE": PHONE}


def may_contain_identifier(value: Column) -> Column:
    """Return a cheap prefilter that rules out most values before ``SCAN_PATTERNS`` run.

    Emails contain an "@". SSNs and phone numbers are at least 11 bytes long and end with a
    separator and four digits.
    """
    may_be_ssn_or_phone = (octet_length(value) >= 11) & value.rlike(
        r"[-.](?<=\d.)\d{4}"
    )
    return value.contains("@") | may_be_ssn_or_phone


def contains_identifier(value: Column) -> Column:
    """Return whether ``value`` contains an SSN, an email address or a phone number."""
    return may_contain_identifier(value) & value.rlike("|".join(SCAN_PATTERNS.values()))


def redact(text: Column | str) -> Column:
    """Redact every match of ``REDACTION_PATTERNS`` in ``text``."""
    for pattern in REDACTION_PATTERNS:
        text = regexp_replace(text, pattern, REDACTED)
    return text


def register_redaction(spark: SparkSession) -> None:
    """Make ``redact`` callable from SQL as ``redact_clinical_notes(text)``."""
    body = "clinical_text"
    for pattern in REDACTION_PATTERNS:
        body = f"regexp_replace({body}, {_quote_sql_string(pattern)}, {_quote_sql_string(REDACTED)})"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION redact_clinical_notes(clinical_text STRING) "
        f"RETURNS STRING RETURN {body}"
    )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
