"""Small hand-made sample frames for unit tests; the values are made up."""

from datetime import datetime, timezone

from waterline.schemas import MEASUREMENT_SCHEMA


def ts(text):
    if text is None:
        return None
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def samples(spark, rows):
    """rows: (site, program, type, ph, so4, ca, anc, ingested) tuples."""
    full = [
        (site, program, ts("2020-01-02 00:00:00"), "OUTLET", "ROUTINE", wtype, ph, so4, ca, anc, ts(ingested), 1)
        for site, program, wtype, ph, so4, ca, anc, ingested in rows
    ]
    return spark.createDataFrame(full, MEASUREMENT_SCHEMA)
