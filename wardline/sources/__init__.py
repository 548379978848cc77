"""Reading the raw extracts and writing stage tables."""

from wardline.sources.extracts import (
    EXTRACT_SCHEMAS,
    Extracts,
    checkpoint_dir,
    ingest_csv_extract,
    read_extracts,
    read_stage,
    write_routed,
    write_stage,
)

__all__ = [
    "EXTRACT_SCHEMAS", "Extracts", "checkpoint_dir", "ingest_csv_extract", "read_extracts",
    "read_stage", "write_routed", "write_stage",
]
