"""Jobs that count linked orders and doses do not keep a row for each pair of stay-day and event (made-up rows)."""

from tests.tables import D, T, adm, dem, write_extracts
from wardline.operators import cleaning, spreading
from wardline.plans import pathways
from wardline.plans.stages import Study
from wardline.sources.extracts import read_extracts


def _crowded(spark, folder):
    """Two overlapping stays of one patient, with 30 orders and 40 doses on their common date."""
    drug = {"project_id": 10, "start_datetime": T(2020, 1, 6, 12), "drug_code": 1, "drug_name": "X"}
    return write_extracts(
        spark, folder,
        admissions=[adm(1, 10, T(2020, 1, 5, 9), T(2020, 1, 7, 9)), adm(2, 10, T(2020, 1, 6, 9), T(2020, 1, 8, 9))],
        demographics=[dem(10)],
        orders=[drug | {"order_id": i, "medication_order_mode_name": "Inpatient", "drug_therapeutic_class_name": "A", "drug_pharmaceutical_class_name": "B",
                        "admins_this_period": 2} for i in range(30)],
        admins=[drug | {"admin_id": i, "recorded_datetime": T(2020, 1, 6, 13)} for i in range(40)],
    )


def test_stay_days_meet_doses_that_are_already_gathered(spark, scratch_dir):
    st = Study(read_extracts(spark, _crowded(spark, scratch_dir)), persist=False)
    plan = st.stay_day_doses._jdf.queryExecution().optimizedPlan().toString()
    # the plan is printed from its result down: nothing is grouped after the join
    assert plan.index("Join") < plan.index("Aggregate")


def test_stay_days_are_counted_in_more_tasks_the_more_doses_there_are(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", 1)
    st = Study(read_extracts(spark, _crowded(spark, scratch_dir)), persist=False)
    assert "RepartitionByExpression [__p#" in (plan := st.stay_day_doses._jdf.queryExecution().optimizedPlan().toString())
    assert "], 40" in plan


def test_courses_are_found_in_more_tasks_the_more_doses_there_are(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(spreading, "TASK_ROWS", 1)
    courses = pathways.treatment_courses(spark, _crowded(spark, scratch_dir))
    assert courses.rdd.getNumPartitions() == 40
    assert [tuple(r) for r in courses.collect()] == [(10, "B", D(2020, 1, 6), D(2020, 1, 6), 1, 40, 1)]


def test_only_rows_of_repeated_keys_are_merged(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "d"), (3, "e")], "id long, v string")
    merged = []

    def merge(part):
        merged.append(part.count())
        return part.distinct()

    expected = [(1, "a"), (2, "b"), (3, "e"), (None, "c"), (None, "d")]
    by_text = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert by_text(cleaning.merge_repeats(rows, "id", merge)) == sorted(expected, key=str)
    monkeypatch.setattr(cleaning, "REPEATED_KEYS", 1)
    assert by_text(cleaning.merge_repeats(rows, "id", merge)) == sorted(expected, key=str)
    assert merged == [4, 6]
