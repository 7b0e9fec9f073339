"""Tests for PHI detection and redaction in free text. All names and numbers are synthetic."""

import hashlib
import random
import time

import pytest
import regex
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    lit,
    regexp_replace,
    repeat,
)

from tests.awkward_data import generate_edge_case_tables
from tests.support import index_by_key, create_data_dir, make_df, values
from wardlake.functions.identifiers import (
    contains_identifier,
    redact,
    register_redaction,
)
from wardlake.functions.safe_harbor import RULES, Rule, redact_safe_harbor
from wardlake.operators.redaction import redact_notes
from wardlake.operators.scanning import find_phi_matches
from wardlake.plans.layers import Layers
from wardlake.plans.privacy import queries
from wardlake.sources.schemas import ENCOUNTERS, SchemaError

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

# Unoptimized reference patterns, evaluated with a different regex engine from Spark's.
PATTERNS_BY_TYPE = {
    "SSN": r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
    "EMAIL": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "PHONE": r"(?a)(\(\d{3}\)\s?|(?<!\d)\d{3}[-.])\d{3}[-.]\d{4}(?!\d)",
}
ORDERED_PATTERNS = [
    r"(?a)https?://\S+",
    PATTERNS_BY_TYPE["EMAIL"],
    r"(?a)(?<!\d)(\d{3}-\d{2}-\d{4}|\d{9})(?!\d)",
    PATTERNS_BY_TYPE["PHONE"],
    r"(?a)(?<!\d)(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{2}-\d{2}|("
    + MONTHS
    + r") \d{1,2}, \d{4})(?!\d)",
    r"(?a)(?<!\d)\d{1,3}(\.\d{1,3}){3}(?!\d)",
    r"(?a)(MRN|ACCT|PAT)-?\d+",
    r"(?<=(Patient|Dr\.|Mr\.|Ms\.|Mrs\.) )\p{Lu}[\p{L}'-]*( \p{Lu}[\p{L}'-]*)?",
]


def reference_redaction(text):
    for pattern in ORDERED_PATTERNS:
        text = text and regex.sub(pattern, "[REDACTED]", text)
    return text


@pytest.fixture(scope="module")
def jumble(spark):
    """Build fuzz inputs by randomly concatenating full and partial identifiers."""
    fragments = (
        "Patient |Dr. |Mrs. |Dr.|Ada|Élodie |O'Neil|𝐀nn|a@b.co|x.y|@|.|-| |\n| |\x0b|🙂|٣|7|"
        "900-11-2222|900112222|(212)|(212) |212-|555-0134|555.0134|1/2/2024|2024-01-15|"
        "May 5, 2024|10.0.0.1|MRN|PAT-|http://"
    ).split("|")
    rng = random.Random(8)
    texts = {"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(6000)}
    return make_df(spark, "text string", [{"text": text} for text in [None, *texts]])


def test_redacts_typical_sentence(spark):
    text = (
        "Patient Ada Penrose (SSN 900-45-6789) presented with chest pain on 01/15/2024"
    )
    register_redaction(spark)
    result = spark.sql("SELECT redact_clinical_notes(:text)", {"text": text}).first()[0]
    assert (
        result
        == "Patient [REDACTED] (SSN [REDACTED]) presented with chest pain on [REDACTED]"
    )


def test_python_and_sql_redaction_match_reference(spark, jumble):
    register_redaction(spark)
    results_df = jumble.select(
        "text", redact("text"), expr("redact_clinical_notes(text)")
    )
    for text, python_result, sql_result in results_df.collect():
        assert python_result == sql_result == reference_redaction(text)


def test_phi_scans_match_reference_patterns(jumble):
    texts = values(jumble.dropna(), "text")
    expected = sorted(
        (text, phi_type)
        for text in texts
        for phi_type in PATTERNS_BY_TYPE
        if regex.search(PATTERNS_BY_TYPE[phi_type], text)
    )
    assert (
        values(find_phi_matches(jumble, col("text").alias("whole")), "whole", "kind")
        == expected
    )
    flagged_texts = values(jumble.filter(contains_identifier(col("text"))), "text")
    assert set(flagged_texts) == {text for text, _ in expected}


@pytest.mark.parametrize("part", ["a1.", "Ab-"])
def test_long_token_is_fully_processed_in_linear_time(spark, part):
    text_col = concat(
        repeat(lit(part), (col("id") + 300_000).cast("int")), lit(" ada@b.co")
    )
    start_time = time.monotonic()
    results_df = spark.range(1).select(
        redact(text_col), redact_safe_harbor(text_col), contains_identifier(text_col)
    )
    assert tuple(results_df.first()) == (part * 300_000 + " [REDACTED]",) * 2 + (True,)
    assert time.monotonic() - start_time < 60


def test_all_sample_notes_are_fully_redacted(spark, sample):
    notes_df = queries.redact_notes(spark, sample("sf0.01"))
    results = index_by_key(notes_df, "note_id", "note_text", "note_text_redacted")
    assert (
        len(results)
        == spark.read.parquet(f"{sample('sf0.01')}/clinical_notes.parquet").count()
    )
    assert all(
        redacted == reference_redaction(text) for text, redacted in results.values()
    )

    redacted_col = col("note_text_redacted")
    assert notes_df.filter(
        contains_identifier(redacted_col) | (redact(redacted_col) != redacted_col)
    ).isEmpty()


def test_deidentified_encounters_match_python_reference(spark, tmp_path):
    data_dir = create_data_dir(tmp_path, generate_edge_case_tables(seed=4))
    active_rows = (
        Layers(spark, data_dir)
        .current(ENCOUNTERS)
        .filter("deleted_at IS NULL")
        .collect()
    )
    reference_date = min(
        row.encounter_date for row in active_rows if row.encounter_date
    ).date()

    def hash_id(value):
        return (
            None
            if value is None
            else hashlib.sha256(f"demo-key{value}".encode()).hexdigest()
        )

    def to_day_offset(timestamp):
        return timestamp and (timestamp.date() - reference_date).days

    assert set(values(queries.deidentify_encounters(spark, data_dir))) == {
        (
            hash_id(row.encounter_id),
            hash_id(row.patient_id),
            row.encounter_type and row.encounter_type.upper(),
            to_day_offset(row.encounter_date),
            hash_id(row.provider_id),
            hash_id(row.facility_id),
            reference_redaction(row.chief_complaint),
            row.primary_diagnosis_code,
            row.diagnosis_description,
            to_day_offset(row.discharge_date),
            row.encounter_status and row.encounter_status.upper(),
        )
        for row in active_rows
    }


def test_redacts_name_column_values_even_without_title(spark):
    rows = [
        {"text": "ADA slept; Adams did not.", "name": " Ada "},
        {"text": "Call 212-555-0134 (J. R.)", "name": "J. R."},
        {"text": "No name here.", "name": None},
        {"text": "Nor here.", "name": ""},
    ]
    redacted_df = redact_notes(
        make_df(spark, "text string, name string", rows), "text", ["name"]
    )
    assert values(redacted_df, "text_redacted") == [
        "Call [REDACTED] ([REDACTED])",
        "No name here.",
        "Nor here.",
        "[REDACTED] slept; Adams did not.",
    ]


def test_missing_text_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="note_text is missing"):
        redact_notes(spark.range(1), "note_text")


# Spans to redact are marked «like this»; all other text must be preserved.
SAFE_HARBOR_CASES = [
    "Seen by Dr. «Ada van Penrose» with her son «Milo».",
    "Dictated by «Lena Marlowe», MD.",
    "Next of kin: «J. Okonkwo», «+1 (212) 555-0134 x12».",
    "Lives at «12 Old Mill Road, Apt 4B», «Amberfield», NY «10027-1234».",
    "Born in «Greywell», works in «Foxhollow County», mail to «PO Box 77».",
    "Admitted «3rd of March 2021», left «Mar. 9».",
    "Seen «4/2/21» and on «5/14», last in «June» 2022.",
    "A «94»-year-old, whose sister is aged «91»; the son is 67 years old.",
    "Fax «212 555 0177» or pager «55012»; «ada@mail.example».",
    "SSN «900 11 2222», MRN: «4471902», member ID «XJH-220-A9», account #«88120».",
    "Licence no. «D4410-22», plate «7ABC123», found «1HGCM82633A004352».",
    "Pacemaker serial «PJN88213H», MAC «00:1A:2B:3C:4D:5E», from «192.0.2.7» or «2001:db8::7».",
    "See «www.portal.example/ada». Fingerprint template «FP-99812»; photo «ward/face_01.JPG».",
    "Study «123e4567-e89b-12d3-a456-426614174000», badge «A7731».",
    "Moved to Amberfield General Hospital in 2019; seen by Coldbrook Clinic.",
    "Sent on to Greywell County Hospital.",
    "Patient walks 100 metres at 10:30:15. Pressure 120/80, pain 7/10, on 1/2 tablet.",
    "Lot AB1234567 and lot 8916-00-89860 were used for COVID-19.",
    "Batch: QX480021 ran on pump model ZT903344.",
    "HbA1c 7.2, code E11.9. May repeat.",
    "Seen by Dr. «Alan Reed» Emergency Department.",
    "Patient «John Carter» Medical Record «4471902».",
    "Name: «Mary Jones» Unit 4 West",
    "Patient «Maria Elena Sofia Garcia Lopez» is a «123»-year-old.",
    f"Mrs. «Ada Pen{'rose' * 40}» called.",
    "DOB «15-Jan-1931», seen «15JAN2024».",
    "«JOHN CARTER» was admitted today.",
    "«Carter, John» was admitted from «Springfield».",
    "She is «94» and lives alone; insurance id «xjh220a9».",
    "She is 94 kg, and he is 89. The Patient was admitted from St. Brannock Hospital.",
]


def test_safe_harbor_rules_redact_only_identifiers(spark):
    expected = {
        regex.sub("[«»]", "", case): regex.sub("«.*?»", "[REDACTED]", case)
        for case in SAFE_HARBOR_CASES
    }
    texts_df = make_df(spark, "text string", [{"text": text} for text in expected])
    assert (
        index_by_key(
            texts_df.withColumn("left", redact_safe_harbor("text")), "text", "left"
        )
        == expected
    )


def test_rule_applies_only_when_prefilters_match(spark):
    rule = Rule(r"\w+", literals=["bed"], hint="#", start=r"(?=\d)")
    expected = {
        "bed 12": "bed 12",
        "room #12": "room #12",
        "bed #12": "bed #<12>",
        None: None,
    }
    texts_df = make_df(spark, "text string", [{"text": text} for text in expected])
    actual = index_by_key(
        texts_df.withColumn("left", rule.apply(col("text"), "<$2>")), "text", "left"
    )
    assert actual == expected
    assert all(rule.literals or rule.hint or rule.start for rule in RULES.values())


def test_prefilters_do_not_drop_matches(spark):
    prefixes = (
        "|Dr.|Patient|NEIGHBOUR:|caregiver,|next of kin|name is|Name IS|signed by|Resident Of"
        "|lives in|moved to|admitted from|on|since|until|Age|aged|age:|who is|she is now|TURNED"
        "|zip|ZIP code:|S/N|iris scan no.|id #|lot|Foxhollow, NY|Ada"
    )
    identifiers = [
        *(
            match
            for case in SAFE_HARBOR_CASES
            for match in regex.findall("«(.*?)»", case)
        ),
        *(
            "https://a.example/b",
            "a:b:c:d:e:f",
            "fe80::1",
            "+44 20 5550 0134",
            "1-212-555-0134",
        ),
        *(
            "900-11-2222",
            "abcdef12-e89b-12d3-a456-426614174000",
            "A123456",
            "Élise",
            "𝐀da",
        ),
        *MONTHS.replace("|", " 3|").split("|"),
    ]
    suffixes = [
        "",
        ", RN",
        " came in",
        " was seen",
        "yo",
        " Y/O",
        "-yr-old",
        ", NY 10027",
        " 2020",
    ]
    rows = [
        {"text": f"{prefix} {identifier}{suffix}".lstrip()}
        for prefix in prefixes.split("|")
        for identifier in identifiers
        for suffix in suffixes
    ]
    text_col, count_exprs = col("text"), []
    for rule in RULES.values():
        reference_col = regexp_replace(
            text_col, f"({rule.cue})({rule.value})", "$1<$2>"
        )
        is_mismatch = rule.apply(text_col, "<$2>") != reference_col
        count_exprs.append(
            array(count_if(reference_col != text_col), count_if(is_mismatch))
        )
    results = make_df(spark, "text string", rows).agg(*count_exprs).first()
    for name, (match_count, mismatch_count) in zip(RULES, results):
        assert match_count > 0 and mismatch_count == 0, name
