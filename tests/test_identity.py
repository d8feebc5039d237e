"""Patients registered twice, over records that are made up for the tests."""

import datetime as dt

from somnus.plans import identity

KIND = ("patient_id string, first_name string, last_name string, date_of_birth date, gender string, email string, "
        "phone string, clinic_id string, is_active boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
BORN, OTHER, NOBODY = dt.date(1980, 2, 3), dt.date(2004, 5, 6), dt.date(1900, 1, 1)
PHONE = "(514) 555-0101"


def record(i, first, last, born=BORN, phone=None, email=None, updated=1):
    at = updated and dt.datetime(2024, 1, updated)
    return (i, first, last, born, None, email, phone, "C1", True, dt.datetime(2023, 1, 1), at)


def test_one_person_has_one_id(spark, tmp_path):
    rows = [record("b", "Zoé", "Tremblay", phone=PHONE, email="z@example.org", updated=1),
            record("a", "zoé ", "Temblay", updated=3), record("c", "Zoé", "Trembley", updated=None),  # typing errors
            record("d", "Max", "Tremblay", phone=PHONE, email="z@example.org"),                       # a twin
            record("e", "Zoé", "Tremblay", born=OTHER, phone=PHONE),                                  # a daughter
            record("f", "Ann", "Roy", born=NOBODY, phone=PHONE), record("g", "Ann", "Ro", born=None, phone="514.555.0101"),
            record("h", "Ann", "Roy", born=NOBODY), record("i", None, None), record("j", None, None),
            record("k", "Jo", "Li", born=OTHER, phone=PHONE), record("l", "Jo", "Li", born=BORN, phone=PHONE),
            record("m", "Jo", "Li", born=None, phone=PHONE)]                                          # either of two
    got = identity.merge_duplicate_patients(spark.createDataFrame(rows, KIND), str(tmp_path))
    person = {r["patient_id"]: r["person_id"] for r in got.collect()}
    assert person == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f", "g": "f", "h": "h", "i": "i", "j": "j",
                      "k": "k", "l": "l", "m": "m"}
    merged = {r["person_id"]: r for r in identity.VersionedTable(spark, f"{tmp_path}/persons").read().collect()}
    assert len(merged) == 10
    assert (merged["a"]["last_name"], merged["a"]["phone"], merged["a"]["email"], merged["a"]["records"]) == (
        "Temblay", PHONE, "z@example.org", 3)
