"""Hand-made edge cases of the cleaning, linking and rate rules (made-up rows)."""

from tests.tables import D, T, adm, write_extracts
from wardline.functions.dates import working_day
from wardline.operators.categories import lump_min, top_levels
from wardline.plans import cleaning
from wardline.plans.stages import impute_nutrition


def test_reversed_stay_has_no_class_and_no_days(spark, scratch_dir):
    folder = write_extracts(spark, scratch_dir, admissions=[adm(1, 10, T(2020, 3, 5, 12), T(2020, 3, 4, 12))])
    assert cleaning.clean_admissions(spark, folder).collect()[0].patient_class is None
    assert cleaning.expand_stay_days(spark, folder).count() == 0


def test_open_stay_censoring_points(spark, scratch_dir):
    folder = write_extracts(
        spark, scratch_dir,
        admissions=[adm(1, 10, T(2020, 9, 1, 8), None), adm(2, 11, T(2020, 9, 6, 10), T(2020, 9, 10, 12))],
    )
    s = {r.encounter_key: r for r in cleaning.clean_admissions(spark, folder).collect()}
    assert s[1].hosp_days_adms == 10 and s[1].is_censored and s[1].end_datetime == T(2020, 9, 10, 12)
    assert cleaning.expand_stay_days(spark, folder).where("encounter_key = 1").count() == 6


def test_short_same_day_repeats(spark, scratch_dir):
    folder = write_extracts(
        spark, scratch_dir,
        admissions=[
            adm(1, 10, T(2020, 1, 6, 9), T(2020, 1, 6, 9, 59)),
            adm(2, 10, T(2020, 1, 6, 11), T(2020, 1, 6, 12)),
            adm(3, 11, T(2020, 1, 6, 9), T(2020, 1, 6, 9, 5)),
        ],
    )
    keys = sorted(r.encounter_key for r in cleaning.clean_admissions(spark, folder).collect())
    assert keys == [2, 3]


def test_ambiguous_duplicates_all_go_and_null_matches_null(spark, scratch_dir):
    folder = write_extracts(
        spark, scratch_dir,
        admissions=[
            adm(1, 10, T(2020, 1, 6, 9), T(2020, 1, 8, 9)),
            adm(2, 10, T(2020, 1, 6, 15), T(2020, 1, 8, 15)),
            adm(3, 10, T(2020, 2, 6, 9), T(2020, 2, 8, 9)),
        ],
    )
    keys = sorted(r.encounter_key for r in cleaning.clean_admissions(spark, folder).collect())
    assert keys == [3]


def test_working_day_flags(spark):
    df = spark.createDataFrame([(D(2020, 5, 8),), (D(2020, 5, 9),), (D(2020, 5, 11),), (None,)], "d date")
    assert [r[0] for r in df.select(working_day("d")).collect()] == [0, 0, 1, 1]


def test_order_week_groups_by_year_and_iso_week(spark, scratch_dir):
    folder = write_extracts(
        spark, scratch_dir,
        orders=[
            {"order_id": 1, "project_id": 10, "start_datetime": T(2019, 1, 2, 9), "drug_code": 5, "drug_name": "A"},
            {"order_id": 2, "project_id": 10, "start_datetime": T(2019, 12, 30, 9), "drug_code": 5, "drug_name": "A"},
        ],
    )
    got = {r.order_id: r.first_day_of_week for r in cleaning.clean_medication_orders(spark, folder).collect()}
    assert got == {1: D(2019, 1, 2), 2: D(2019, 1, 2)}


def test_blocklist_is_case_sensitive_and_drops_null_names(spark, scratch_dir):
    names = ["DUMMY DRUG X", "dummy drug", None]
    folder = write_extracts(
        spark, scratch_dir,
        orders=[{"order_id": i, "project_id": 1, "start_datetime": T(2020, 1, 1), "drug_code": 1, "drug_name": n} for i, n in enumerate(names)],
    )
    assert [r.drug_name for r in cleaning.clean_medication_orders(spark, folder).collect()] == ["dummy drug"]


def test_nutrition_keyword_is_a_substring(spark):
    df = spark.createDataFrame(
        [("PNEUMOCOCCAL VACCINE", None, None, None), ("X PARENTERAL", None, None, None), ("PN BAG", "Keep", None, None)],
        "drug_name string, drug_therapeutic_class_name string, drug_pharmaceutical_class_name string, drug_pharmaceutical_subclass_name string",
    )
    got = [tuple(r) for r in impute_nutrition(df).collect()]
    assert got[0] == ("PNEUMOCOCCAL VACCINE", "Parenteral nutrition", "Parenteral nutrition", "Parenteral nutrition")
    assert got[1] == ("X PARENTERAL", "Parenteral nutrition", None, None)
    assert got[2] == ("PN BAG", "Keep", "Parenteral nutrition", "Parenteral nutrition")


def test_top_levels_keep_ties(spark):
    df = spark.createDataFrame([(x,) for x in "aaabbccd"], "c string")
    assert sorted(r.level for r in top_levels(df, "c", 2).collect()) == ["a", "b", "c"]


def test_lump_min_leaves_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), (None,)], "c string")
    assert sorted(r.c or "" for r in lump_min(df, "c", 3).distinct().collect()) == ["", "Other/missing", "a"]
    assert sorted(r.c for r in lump_min(df, "c", 3, null_as_other=True).distinct().collect()) == ["Other/missing", "a"]


def _dose(i, patient, when, code=7, name="DRUG"):
    return {"admin_id": i, "project_id": patient, "start_datetime": when, "drug_code": code, "drug_name": name, "recorded_datetime": when}
