"""Tests for the ML models: holdout quality, data leakage and reproducibility."""

import json
import re
import statistics
import time
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import year

from tests.awkward_data import generate_edge_case_tables
from tests.support import at, index_by_key, create_data_dir, make_df, values
from wardlake.jobs import learning
from wardlake.models.note_tagger import NoteTagger
from wardlake.models.readmission_risk import RiskModel, build_labelled_stays
from wardlake.operators.spend import daily_credits
from wardlake.plans.layers import AS_OF, Layers
from wardlake.plans.learned import queries
from wardlake.sources.schemas import CLINICAL_NOTES, ENCOUNTERS, METERING, PATIENTS


@pytest.fixture(scope="module")
def tagging(spark, sample, tmp_path_factory):
    """Train on the sample notes; return the output directory and notes with their redactions."""
    output_dir = tmp_path_factory.mktemp("tagger")
    notes_df = Layers(spark, sample("sf0.1")).raw(CLINICAL_NOTES)
    redacted_df = learning.run_note_redaction_training(notes_df, str(output_dir))
    return output_dir, notes_df.join(redacted_df, "note_id").collect()


def offsets(text, spans):
    return {
        i for span in spans for i in range(span[0], span[1]) if not text[i].isspace()
    }


def assert_consistent(text, spans, redacted):
    if text is None:
        assert spans is None and redacted is None
        return
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    assert boundaries == sorted(boundaries) and all(start < end for start, end in spans)
    assert redacted == "[REDACTED]".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def test_tagger_detects_holdout_identifiers_and_reports_precision_and_recall(tagging):
    output_dir, notes = tagging
    true_positives = labelled_count = predicted_count = 0
    for note in notes:
        assert_consistent(note.note_text, note.spans, note.note_text_redacted)
        if note.note_id % 5 == 0 and None not in (note.phi_spans, note.note_text):
            labelled, predicted = (
                offsets(note.note_text, spans) for spans in (note.phi_spans, note.spans)
            )
            true_positives += len(labelled & predicted)
            labelled_count += len(labelled)
            predicted_count += len(predicted)
    assert (
        true_positives / labelled_count >= 0.95
        and true_positives / predicted_count >= 0.90
    )
    metrics = json.loads((output_dir / "quality.json").read_text())
    assert metrics == pytest.approx(
        {
            "recall": true_positives / labelled_count,
            "precision": true_positives / predicted_count,
        }
    )


def test_saved_tagger_handles_unseen_and_edge_case_notes(spark, tagging):
    # All names are synthetic.
    sentence = (
        "🙂 Spoke with Ada Penrose about Zorbatrex. "
        "Moved here from Lena Marlowe Hospital overnight."
    )
    texts = [
        sentence,
        None,
        "",
        " \n",
        f"\t{sentence}  \r\n",
        " ".join([sentence] * 2000),
    ]
    rows = [
        {"note_id": note_id, "note_text": text} for note_id, text in enumerate(texts)
    ]
    notes_df = make_df(spark, CLINICAL_NOTES, rows)
    tagger = NoteTagger.load(spark, str(tagging[0] / "model"))
    results = index_by_key(
        tagger.redact(notes_df), "note_id", "spans", "note_text_redacted"
    )
    for note_id, text in enumerate(texts):
        assert_consistent(text, *results[note_id])
    assert results[0][1] == sentence.replace("Ada Penrose", "[REDACTED]")
    assert len(results[5][0]) == 2000


def test_large_note_is_fully_tagged_in_linear_time(spark, tagging):
    # The name is synthetic.
    sentence = "🙂 Reviewed by Dr. {} on {}. Lungs clear. "
    text = sentence.format("Penrose", "08/15/2023") * 60_000
    note_df = make_df(spark, CLINICAL_NOTES, [{"note_id": 1, "note_text": text}])
    start_time = time.monotonic()
    result = NoteTagger.load(spark, str(tagging[0] / "model")).redact(note_df).first()
    assert (
        result.note_text_redacted.count(sentence.format("[REDACTED]", "[REDACTED]"))
        == 60_000
    )
    assert time.monotonic() - start_time < 90


def test_token_offsets_and_context_share_one_window_operator(spark, tagging, capsys):
    notes_df = make_df(
        spark, CLINICAL_NOTES, [{"note_id": 1, "note_text": "Lungs clear."}]
    )
    NoteTagger.load(spark, str(tagging[0] / "model")).redact(notes_df).explain()
    window_nodes = [
        line for line in capsys.readouterr().out.splitlines() if "Window [" in line
    ]
    assert ["sum(" in node for node in window_nodes if "lead(word" in node] == [True]


def test_rules_and_tagger_redact_holdout_notes(spark, sample, tagging):
    output_dir, notes = tagging
    holdout_df = (
        Layers(spark, sample("sf0.1")).raw(CLINICAL_NOTES).filter("note_id % 5 = 0")
    )
    tables = {"notes": holdout_df.select("note_id", "note_text")}
    redacted_df = learning.redact_free_text(
        tables, NoteTagger.load(spark, str(output_dir / "model"))
    )
    results = index_by_key(redacted_df, "record_id", "text_redacted")

    exact_matches = []
    for note in notes:
        if note.note_id % 5 == 0 and note.phi_spans is not None and note.note_text:
            phi_offsets = offsets(note.note_text, note.phi_spans)
            expected = "".join(
                char for i, char in enumerate(note.note_text) if i not in phi_offsets
            )
            actual = results[str(note.note_id)].replace("[REDACTED]", "")
            exact_matches.append("".join(actual.split()) == "".join(expected.split()))
    assert statistics.mean(exact_matches) >= 0.95


def test_rules_override_tagger_false_positives_and_false_negatives(spark, tagging):
    # All names and numbers are synthetic.
    cases = {
        "Moved to Amberfield General Hospital at 10:30.": None,
        "Fax 212 555 0177, Dr. Ward": "Fax [REDACTED], Dr. [REDACTED]",
        "Spoke with Ada Penrose about it.": "Spoke with [REDACTED] about it.",
        "\ufdd2plate 7ABC123": "plate [REDACTED]",
        "": None,
        None: None,
    }
    texts = [*cases, *cases]
    texts_df = make_df(
        spark,
        "id long, text string",
        [{"id": i, "text": text} for i, text in enumerate(texts)],
    )
    tagger = NoteTagger.load(spark, str(tagging[0] / "model"))
    redacted_df = learning.redact_free_text({"t": texts_df}, tagger)
    expected = {str(i): cases[text] or text for i, text in enumerate(texts)}
    assert index_by_key(redacted_df, "record_id", "text_redacted") == expected


def test_rules_and_tagger_redact_external_holdout_notes(spark, sample, tmp_path):
    tables = Layers(spark, sample("sf0.1")).notes()
    tagger = learning.run_safe_harbor_training(tables, str(tmp_path))
    for name in tables:
        assert (
            min(json.loads((tmp_path / name / "quality.json").read_text()).values())
            >= 0.98
        )
    annotated_df = tables["outside_notes"].dropna(subset=["phi_spans", "note_text"])
    holdout_df = annotated_df.filter("note_id % 5 = 0")
    redacted_df = learning.redact_free_text(
        {"notes": holdout_df.select("note_id", "note_text")}, tagger
    )
    results = index_by_key(redacted_df, "record_id", "text_redacted")

    phi_count = non_phi_count = leaked = over_redacted = 0
    for note in holdout_df.collect():
        phi_offsets = offsets(note.note_text, note.phi_spans)
        words = list(re.finditer(r"\w+", note.note_text))
        expected = Counter(word[0] for word in words if word.start() not in phi_offsets)
        actual = Counter(
            re.findall(r"\w+", results[str(note.note_id)].replace("[REDACTED]", " "))
        )
        phi_count = phi_count + len(words) - expected.total()
        non_phi_count = non_phi_count + expected.total()
        leaked = leaked + (actual - expected).total()
        over_redacted = over_redacted + (expected - actual).total()
    assert (
        phi_count > 4000
        and leaked < 0.01 * phi_count
        and over_redacted < 0.01 * non_phi_count
    )


def test_tagger_training_excludes_holdout_labels(spark, tmp_path, monkeypatch):
    def raise_with_note_ids(annotated_df):
        raise LookupError(values(annotated_df, "note_id"))

    monkeypatch.setattr(NoteTagger, "train", raise_with_note_ids)
    rows = [{"note_id": note_id, "phi_spans": []} for note_id in (-5, 0, 4, 5, 6)] + [
        {"note_id": 7}
    ]
    with pytest.raises(LookupError, match=r"^\[4, 6\]$"):
        learning.run_note_redaction_training(
            make_df(spark, CLINICAL_NOTES, rows), str(tmp_path)
        )


def test_spend_forecast_beats_mean_baseline_and_flags_spikes(spark, sample):
    daily_df = daily_credits(Layers(spark, sample("sf0.1")).raw(METERING))
    training_df = daily_df.filter("usage_date < '2024-01-24'")
    means = dict(values(training_df.groupBy("warehouse_name").avg("credits")))
    rows = queries.learned_cost_anomalies(spark, sample("sf0.1")).collect()
    model_error = statistics.median(
        abs(float(row.credits) - row.expected_credits) for row in rows
    )
    baseline_error = statistics.median(
        abs(row.credits - means[row.warehouse_name]) for row in rows
    )
    spike_flags = [
        row.is_anomaly for row in rows if row.credits > 3 * means[row.warehouse_name]
    ]
    assert len(rows) >= 200 and model_error <= 0.8 * float(baseline_error)
    assert statistics.mean(row.is_anomaly for row in rows) <= 0.15
    assert statistics.mean(spike_flags) >= 0.8


def test_spend_forecast_does_not_train_on_scored_days_and_handles_edge_cases(
    spark, tmp_path
):
    histories = {
        "steady": {days_ago: 5 for days_ago in range(7, 21)},
        "too new": {days_ago: 5 for days_ago in range(7, 20)},
        "idle": {days_ago: 0 for days_ago in range(7, 40)},
        "refunds": {days_ago: -4 for days_ago in range(7, 40)},
        "one weekday": {days_ago: 8 for days_ago in range(8, 120, 7)},
    }
    rows = [
        {
            "warehouse_name": name,
            "start_time": AS_OF - timedelta(days_ago),
            "credits_used": credits,
        }
        for name, history in histories.items()
        for days_ago, credits in {**history, 0: 6}.items()
    ]
    scored_df = queries.learned_cost_anomalies(
        spark, create_data_dir(tmp_path, {METERING: rows})
    )
    assert index_by_key(
        scored_df, "warehouse_name", "expected_credits", "upper_credits", "is_anomaly"
    ) == {
        "steady": (5, 6.25, False),
        "idle": (0, 0, True),
        "refunds": (-4, -3, True),
        "one weekday": (8, 10, False),
    }


def test_spend_forecast_uses_full_history_weighted_by_recency(spark, tmp_path):
    def forecast(name, older_days, older_credits):
        recent = {days_ago: 10 + 10 * (days_ago // 7 % 2) for days_ago in range(7, 91)}
        history = {
            0: 1,
            **recent,
            **dict.fromkeys(range(91, 91 + older_days), older_credits),
        }
        rows = [
            {
                "warehouse_name": "W",
                "start_time": AS_OF - timedelta(days_ago),
                "credits_used": credits,
            }
            for days_ago, credits in history.items()
        ]
        data_dir = create_data_dir(tmp_path / name, {METERING: rows})
        return queries.learned_cost_anomalies(spark, data_dir).first().expected_credits

    assert (forecast("low", 120, 1), forecast("high", 120, 99)) == (10, 20)


def test_risk_model_learns_weight_for_rarest_diagnosis(spark):
    stays_df = spark.range(3020).selectExpr(
        "string(id) AS encounter_id",
        "'P' AS patient_id",
        "printf('D%02d', id div 100) AS diagnosis",
        "id >= 3000 OR id % 10 = 0 AS readmitted",
        "'INPATIENT' AS encounter_type",
        *(
            f"TIMESTAMP_NTZ '2023-01-01' AS {name}_date"
            for name in ("encounter", "discharge")
        ),
        *(f"1 AS {name}" for name in ("age", "visits_ever", "visits_30", "visits_365")),
    )
    model = RiskModel.train(stays_df)
    risks = index_by_key(model.score(stays_df), "encounter_id", "risk")
    assert len(model.diagnoses) == 31 and risks["3000"] > 2 * risks["0"]


def test_readmission_labels_and_visit_counts_match_brute_force(
    spark, tmp_path, every_key_hot
):
    tables = generate_edge_case_tables(seed=10)
    tables[ENCOUNTERS] = tables[ENCOUNTERS][:250]
    layers = Layers(spark, create_data_dir(tmp_path, tables))
    encounters_df = layers.curated(ENCOUNTERS)
    patients_df = layers.curated(PATIENTS)
    visits = encounters_df.collect()
    patient_ids = values(patients_df, "patient_id")
    expected = {}
    for stay in visits:
        discharged_at = stay.status == "DISCHARGED" and stay.discharge_date
        if (
            discharged_at
            and stay.encounter_type in ("INPATIENT", "EMERGENCY")
            and stay.patient_id in patient_ids
        ):
            patient_visits = [
                v
                for v in visits
                if v.patient_id == stay.patient_id and v.encounter_date
            ]
            later_visit_times = [
                v.encounter_date
                for v in patient_visits
                if v is not stay and v.encounter_date > discharged_at
            ]
            expected[stay.encounter_id] = (
                any(
                    (timestamp.date() - discharged_at.date()).days <= 30
                    for timestamp in later_visit_times
                ),
                sum(
                    discharged_at - timedelta(30) <= v.encounter_date < discharged_at
                    for v in patient_visits
                ),
            )
    stays_df = build_labelled_stays(encounters_df, patients_df)
    assert {readmitted for readmitted, _ in expected.values()} == {True, False}
    assert index_by_key(stays_df, "encounter_id", "readmitted", "visits_30") == expected


def test_risk_model_meets_holdout_auc_threshold_and_is_reproducible(
    spark, sample, tmp_path
):
    layers = Layers(spark, sample("sf0.1"))
    encounters_df = layers.curated(ENCOUNTERS)
    patients_df = layers.curated(PATIENTS)
    split_dates = at("2023-10-01"), at("2023-11-01")
    scored_df = learning.train_and_score_readmission_risk(
        encounters_df, patients_df, *split_dates, AS_OF, str(tmp_path)
    )
    rows = values(
        scored_df.filter(year("discharge_date") == 2023), "risk", "readmitted"
    )
    positive_scores = [risk for risk, readmitted in rows if readmitted]
    negative_scores = [risk for risk, readmitted in rows if not readmitted]
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert len(rows) >= 1000 and auc >= 0.65 and 0 <= rows[0][0] <= rows[-1][0] <= 1
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["auc"] == pytest.approx(auc, abs=0.01)

    training_df = build_labelled_stays(encounters_df, patients_df).filter(
        "discharge_date < '2023-10-01'"
    )
    retrained_model = RiskModel.train(training_df.repartition(3).checkpoint())
    assert RiskModel.load(spark, f"{tmp_path}/model.json") == retrained_model
