"""Properties of the interval rules on random made-up stays."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import sort_key
from tests.tables import adm, dem, write_extracts
from wardline.plans import cohort
from wardline.plans.stages import study_for

BASE = dt.datetime(2020, 1, 1)

stay = st.tuples(
    st.integers(0, 40),            # start day offset
    st.integers(0, 23 * 60),       # start minute of day
    st.one_of(st.none(), st.integers(-600, 12 * 1440)),  # length in minutes, NULL for open stays
    st.integers(1, 5),             # patient
)
SETTINGS = dict(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _folder(spark, stays):
    rows = []
    for i, (day, minute, length, patient) in enumerate(stays):
        start = BASE + dt.timedelta(days=day, minutes=minute)
        end = None if length is None else start + dt.timedelta(minutes=length)
        rows.append(adm(i + 1, patient, start, end))
    patients = [dem(p) for p in range(1, 6)]
    return write_extracts(spark, tempfile.mkdtemp(prefix="wardline-prop-"), admissions=rows, demographics=patients)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=sort_key)


@settings(**SETTINGS)
@given(st.lists(stay.filter(lambda x: x[2] is not None and x[2] >= 0), min_size=1, max_size=10))
def test_bed_nights_are_bed_days_minus_stays(spark, stays):
    folder = _folder(spark, stays)
    weeks = cohort.weekly_bed_days_nights(spark, folder).collect()
    cohort_stays = study_for(spark, folder).study_stays.count()
    assert sum(r.weekly_bed_days for r in weeks) - sum(r.weekly_bed_nights for r in weeks) == cohort_stays
