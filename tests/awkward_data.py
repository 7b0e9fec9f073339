"""A small dataset with many ties, boundary values, nulls, duplicates and orphaned foreign keys.

All names, numbers and addresses are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from wardlake.plans.layers import AS_OF
from wardlake.sources import schemas
from wardlake.sources.schemas import Entity, Source

# Start timestamps of the time windows used by the queries.
_BOUNDARY_TIMESTAMPS = [
    *(AS_OF - timedelta(days=days) for days in (0, 1, 7, 14, 30, 90)),
    *(datetime(2024, 1, day) for day in (1, 10, 23, 29, 30, 31)),
    *(datetime(2023, month, 30) for month in (1, 7, 10)),
    datetime(2023, 12, 1),
    datetime(2023, 12, 31),
    datetime(2022, 1, 30),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
]
_NAMES = [
    "Ada",
    " ada ",
    "\tÉlodie",
    "",
    "O'Neil",
    'a,"b"\\',
    "𝒜nna",
    "two\nlines",
    "\\N",
]
_LAGS = [
    "5 MINUTES",
    "1 Hour",
    "999999 hours",
    "1000000 hours",
    "5 minutes\n",
    "DOWNSTREAM",
]
_AMOUNTS = ["0", "0.01", "12.5", "25", "37.5", "100"]
_DECIMALS = {
    "total_charges": ["0", "-12.50", "100.01", "33.33"],
    "temperature": ["35.9", "36.0", "38.0", "38.1", "98.6"],
    "bmi": ["18.49", "18.50", "24.95", "25.00", "29.95", "30.00", "30.01"],
    "monthly_budget_usd": ["0", "100", "9000", "12000", "99999"],
    "alert_threshold_pct": ["10", "75", "120"],
}
_VALUES = {
    "patient_id": ["P0"] * 12 + [f"P{i}" for i in range(1, 24)] + ["p1", ""],
    "encounter_id": ["E0"] * 40 + [f"E{i}" for i in range(1, 300)],
    "prescription_id": [f"R{i}" for i in range(100)],
    "lab_result_id": ["L0"] * 400 + [f"L{i}" for i in range(1, 1000)],
    "vital_sign_id": [f"V{i}" for i in range(100)],
    "query_id": [f"Q{i}" for i in range(0, 500, 5)],
    "first_name": _NAMES,
    "last_name": _NAMES,
    "address": _NAMES + ["carriage\rreturn", "both\r\nkinds", "#1"],
    "medication_name": _NAMES,
    "date_of_birth": [
        date(2024 - age, 12, 31) for age in (17, 18, 44, 45, 64, 65, 89, 90, 123)
    ],
    "gender": ["F", "f", "M "],
    "ssn": [
        "000-00-0000",
        "12",
        *(f"900{s}11{s}222{n}" for s in ("", "-") for n in range(9)),
    ],
    "phone": ["(212) 555-0134", "212.555.0134", "1212-555-01345", "55", ""],
    "email": [
        "a@b@c.example",
        "nobody",
        "@",
        *(f" Ada{n}@mail.example" for n in range(12)),
    ],
    "state": ["NY", "NY", "ny", "NJ", "CT ", "CT"],
    "zip_code": ["10027", "10", ""],
    "encounter_type": [
        "EMERGENCY",
        "Emergency",
        "INPATIENT",
        "OUTPATIENT",
        " EMERGENCY",
    ],
    "encounter_status": ["DISCHARGED", "Discharged", "ADMITTED", "admitted "],
    "primary_diagnosis_code": ["E11.9", "E11", "e11.9", "I10", "J44.9", "E1"],
    "secondary_diagnosis_codes": [[], [None], ["I10", "E11"], ["E11", "I10"]],
    "chief_complaint": [
        "cough",
        "Patient Ada Penrose, 900-11-2222, 01/15/2024",
        "x" * 501,
    ],
    "status": ["ACTIVE", "ACTIVE", "active", "COMPLETED"],
    "test_name": ["Glucose"] * 4 + [" glucose"],
    "test_code": ["HBA1C", "HBA1C", "hba1c"],
    "result_value": [
        "7.0",
        " 8.25 ",
        "1e1",
        ".5",
        "+9.",
        "<5",
        "7,2",
        "7d",
        "NaN",
        "1e999",
        "8\n",
    ],
    "abnormal_flag": [
        "H",
        "h",
        "L",
        "A",
        "HIGH",
        "Normal",
        "Critical",
        "CRITICAL",
        " H",
        "",
    ],
    "blood_pressure_systolic": [0, 89, 90, 139, 140, 141],
    "blood_pressure_diastolic": [59, 60, 89, 90, 91],
    "warehouse_name": [
        "CLINICAL_CDC_WH",
        "CLINICAL_INIT_WH",
        "CLINICAL_X",
        "clinical_cdc_wh",
        "A",
    ],
    "warehouse_size": ["XSMALL", "MEDIUM", "6XLARGE", "X-Small"],
    "total_elapsed_time": [0, 1, 7, 99, 100, 60_000, 60_001, 45_000_000, 45_000_001],
    "query_text": ["select 1", "ssn = '900-11-2222'", "é" * 300 + " ada@mail.example"],
    "user_name": ["analyst_001", "analyst_002", "engineer_001"],
    "database_name": ["CLINICAL_DB", "clinical_db"],
    "execution_status": ["SUCCESS", "SUCCESS", "success", "FAIL"],
    "policy_kind": ["MASKING_POLICY", "ROW_ACCESS_POLICY"],
    "target_lag": _LAGS,
    "budget_month": [
        date(2024, 1, 1),
        date(2024, 1, 1),
        date(2024, 1, 2),
        date(2023, 12, 1),
    ],
    "phi_spans": [[]],
    "_cdc_operation": ["INSERT"] * 5 + ["UPDATE"] * 5 + ["DELETE", "insert"],
}

# Row count and non-null columns for each table.
_TABLES = {
    schemas.PATIENTS: (90, ["patient_id"]),
    schemas.ENCOUNTERS: (700, ["encounter_id"]),
    schemas.PRESCRIPTIONS: (150, ["prescription_id"]),
    schemas.LAB_RESULTS: (1500, ["lab_result_id"]),
    schemas.VITAL_SIGNS: (150, ["vital_sign_id"]),
    schemas.CLINICAL_NOTES: (10, ["note_id"]),
    schemas.METERING: (400, ["credits_used", "start_time", "warehouse_name"]),
    schemas.QUERY_HISTORY: (400, ["query_id", "start_time"]),
    schemas.POLICY_LOG: (200, ["policy_kind", "policy_log_time", "policy_name"]),
    schemas.REFRESH_LOG: (60, ["last_refresh_time", "table_name", "table_schema"]),
    schemas.MONTHLY_BUDGETS: (60, []),
    schemas.STATE_GRANTS: (12, []),
}


def _random_timestamp(rng: random.Random) -> datetime:
    jitter_seconds = [
        0,
        0,
        0,
        1e-6,
        -1e-6,
        59,
        3600,
        -3600,
        rng.randrange(-40, 3) * 86_400,
    ]
    return rng.choice(_BOUNDARY_TIMESTAMPS) + timedelta(
        seconds=rng.choice(jitter_seconds)
    )


def _random_value(rng: random.Random, column: str, dtype: str):
    if column in _VALUES:
        return rng.choice(_VALUES[column])
    if dtype.startswith("decimal"):
        return Decimal(rng.choice(_DECIMALS.get(column, _AMOUNTS)))
    if dtype in (schemas.TIMESTAMP, schemas.DATE):
        return (
            _random_timestamp(rng)
            if dtype == schemas.TIMESTAMP
            else _random_timestamp(rng).date()
        )
    return (
        rng.randrange(2**40)
        if dtype == schemas.LONG
        else rng.choice(["a", "A", "b ", ""])
    )


def _rows(rng: random.Random, source: Source) -> list[dict]:
    num_rows, non_null_columns = _TABLES[source]
    rows = []
    for i in range(num_rows):
        row = {
            column: _random_value(rng, column, dtype)
            for column, dtype in source.columns.items()
            if column in (*non_null_columns, *schemas.CDC_COLUMNS)
            or rng.random() < (0.1 if column == "deleted_at" else 0.9)
        }
        if isinstance(source, Entity):
            row["_cdc_seq"] = i
        elif source == schemas.QUERY_HISTORY:
            row["query_id"] = f"Q{i}"
        elif source == schemas.CLINICAL_NOTES:
            row["note_id"] = i
        elif source == schemas.REFRESH_LOG:
            row["last_refresh_time"] = AS_OF - timedelta(seconds=45 * i + 1500)
        rows.append(row)
    if source not in (schemas.QUERY_HISTORY, schemas.CLINICAL_NOTES):
        rows += rng.choices(rows[:10], k=num_rows // 5)
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int) -> dict[Source, list[dict]]:
    rng = random.Random(seed)
    return {source: _rows(rng, source) for source in _TABLES}
