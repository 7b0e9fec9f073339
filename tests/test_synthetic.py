"""Tests that synthetic data is deterministic per seed, with the expected shape and distributions."""

import math
import re
import statistics
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import index_by_key, values
from wardlake.operators.seed import SeedSizes, generate_seed_tables
from wardlake.plans.layers import AS_OF
from wardlake.sources.schemas import PATIENTS


def assert_proportions(samples, expected_proportions):
    counts = Counter(samples)
    assert set(counts) == set(expected_proportions)
    for value, proportion in expected_proportions.items():
        standard_error = math.sqrt(proportion * (1 - proportion) / counts.total())
        assert abs(counts[value] / counts.total() - proportion) <= 5 * standard_error


def assert_clamped_poisson(counts, mean, max_count):
    pmf = [math.exp(-mean) * mean**k / math.factorial(k) for k in range(60)]
    expected_mean = sum(min(max(k, 1), max_count) * prob for k, prob in enumerate(pmf))
    assert 1 <= min(counts) and max(counts) <= max_count
    assert abs(statistics.mean(counts) - expected_mean) <= 5 * math.sqrt(
        mean / len(counts)
    )


def whole(unit, durations):
    """Return the min and max of ``durations`` in ``unit``, asserting all are whole numbers."""
    amounts = {duration / timedelta(**{unit: 1}) for duration in durations}
    assert all(amount.is_integer() for amount in amounts)
    return min(amounts), max(amounts)


def test_seed_tables_have_referential_integrity(spark):
    tables = generate_seed_tables(spark, SeedSizes(20, 50, 100), AS_OF, "demo")
    patients = index_by_key(tables["patients"], "patient_id", "mrn")
    patient_by_encounter = index_by_key(
        tables["encounters"], "encounter_id", "patient_id"
    )
    labs = index_by_key(
        tables["lab_results"], "lab_result_id", "encounter_id", "patient_id"
    )
    assert (len(set(patients.values())), len(patient_by_encounter), len(labs)) == (
        20,
        50,
        100,
    )
    assert set(patient_by_encounter.values()) <= set(patients)
    assert all(
        patient_by_encounter[encounter] == patient
        for encounter, patient in labs.values()
    )
    with pytest.raises(ValueError):
        generate_seed_tables(spark, SeedSizes(0, 1, 0), AS_OF, "demo")
