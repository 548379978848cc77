"""Shared helpers for comparing DataFrames."""

import math

import duckdb

TABLES = (
    "patient_hospital_admissions", "patient_episodes", "patient_medication_orders",
    "patient_medication_admins", "patient_theatre_list", "patient_demographics",
)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=sort_key)
