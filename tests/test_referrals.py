"""Provider pairs against a plain join of all encounters of a patient."""

import random

import duckdb
import pytest

from medledger.operators.history import current_rows
from medledger.plans.referrals import PROVIDER_PATIENT_SHARING_SQL, STEP, provider_patient_sharing
from medledger.plans.silver import Silver

SCHEMA = ("EncounterKey string, hospital_source string, PatientID string, ProviderID string, EncounterDate long,"
          " is_current boolean, is_quarantined boolean")


def compare(rows):
    encounters = current_rows(rows).where("ProviderID is not null").select(
        "EncounterKey", "hospital_source", "PatientID", "ProviderID", "EncounterDate").toPandas()
    with duckdb.connect() as db:
        db.register("encounters", encounters)
        want = db.sql(PROVIDER_PATIENT_SHARING_SQL).fetchall()
    got = [tuple(r) for r in provider_patient_sharing(rows).collect()]
    assert sorted(got) == sorted(want)
    return got


def test_pairs_equal_a_plain_join(spark):
    # Invented encounters: one patient holds most rows; dates meet the window's edges and lie before 1970 too.
    pick = random.Random(5)
    dates = [k * STEP // 3 + d for k in range(-9, 9) for d in (-1, 0, 1)]
    rows = [(f"e{k}", "ab"[k % 7 == 0], "p0" if k % 3 else f"p{k % 11}", pick.choice(["x", "y", "z", "Z", None]),
             pick.choice([*dates, pick.randrange(-STEP * 3, STEP * 3)]), k % 13 > 0, k % 17 == 0) for k in range(500)]
    got = compare(spark.createDataFrame([*rows, ("n", "a", None, "x", 1, True, False), ("m", "a", "p0", "x", None, True, False)],
                                        SCHEMA))
    assert len(got) > 10


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pairs_of_the_feeds_equal_a_plain_join(spark, folder, request):
    assert compare(Silver(spark, request.getfixturevalue(folder)).encounters)


def test_no_encounters(spark):
    assert provider_patient_sharing(spark.createDataFrame([], SCHEMA)).count() == 0
