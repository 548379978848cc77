"""Builds small raw extracts for tests and writes them as Parquet.

All rows in these tests are made up for the test; none come from real records.
"""

import datetime as dt
import os

from wardline.sources.extracts import EXTRACT_SCHEMAS

D = dt.date
T = dt.datetime


def write_extracts(spark, folder: str, **tables) -> str:
    """Writes each extract (rows as dicts; missing columns NULL; missing tables empty) to ``folder``."""
    short = {
        "admissions": "patient_hospital_admissions", "episodes": "patient_episodes", "orders": "patient_medication_orders",
        "admins": "patient_medication_admins", "theatre": "patient_theatre_list", "demographics": "patient_demographics",
    }
    given = {short.get(k, k): v for k, v in tables.items()}
    for name, schema in EXTRACT_SCHEMAS.items():
        rows = [tuple(r.get(f) for f in schema.fieldNames()) for r in given.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def adm(key, patient, start, end, cls="Inpatient", **kw):
    return {"encounter_key": key, "project_id": patient, "start_datetime": start, "end_datetime": end, "patient_class": cls, **kw}


def dem(patient, birth=D(2015, 1, 1), sex="F"):
    return {"project_id": patient, "date_of_birth": birth, "sex": sex}
