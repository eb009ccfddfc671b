"""Build small input tables in a scratch folder, in the declared schemas."""

from __future__ import annotations

import datetime as dt
import uuid

from tickwise.sources.tables import SCHEMAS

# Epoch millisecond 1587314570000, so that s seconds after it lines up windows as in the
# recorded examples (3 s windows end at s = 4, 7, 10, 13).
EPOCH = dt.datetime.fromtimestamp(1587314570, tz=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def rel(ts: dt.datetime) -> float:
    """Seconds after the test epoch of a timestamp returned by Spark (UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH).total_seconds()


def write_tables(spark, root: str, **tables: list[dict]) -> str:
    """Write each keyword as a table of dict rows (one file each); returns a fresh folder."""
    folder = f"{root}/{uuid.uuid4().hex}"
    for name, rows in tables.items():
        append_rows(spark, f"{folder}/{name}.parquet", name, rows)
    return folder


def append_rows(spark, path: str, name: str, rows: list[dict]) -> None:
    """Append dict rows of table ``name`` to ``path`` as one more file."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(path)


def reading(rid, rack, temp, ts, seq, kind="temperature", arrival=None, voltage=None):
    return {"reading_id": rid, "rack_id": rack, "kind": kind,
            "temperature": temp if kind == "temperature" else None,
            "voltage": voltage if kind == "power" else None,
            "ts": at(ts), "arrival_ts": at(arrival if arrival is not None else ts), "seq": seq}


def event(eid, account, kind, ts, seq, status=None, attempts=None, detail=None, amount=None):
    return {"event_id": eid, "account_id": account, "kind": kind, "status": status,
            "ip": "192.0.2.1", "attempts": attempts, "detail": detail, "amount": amount,
            "ts": at(ts), "seq": seq}
