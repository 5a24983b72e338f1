"""A written history ends up the same however its fetches are split into updates."""

import datetime as dt
import random

from trackscope.operators.versions import update_history, versions

SCHEMA = (
    "id string, fetched_at timestamp_ntz, origin int, seq long, name string, popularity long, duration_ms long, explicit boolean, release_date string"
)


def made_up_fetches():
    """Fetches made up for the test: one record fetched very often, some at the same time, few different values."""
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1)
    rows = []
    for seq in range(600):
        record = "hot" if seq % 3 else f"id{rng.randrange(9)}"
        when = start + dt.timedelta(minutes=20 * rng.randrange(60))
        rows.append((record, when, rng.randrange(2), seq, rng.choice(["a", None]), rng.choice([1, None]), 5, None, None))
    return rows


def plain_versions(rows):
    out, last = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        if r[0] in last and last[r[0]]["values"] == r[4:]:
            last[r[0]]["fetches"] += 1
            continue
        new = {"id": r[0], "version": 1, "from": r[1], "to": None, "fetches": 1, "values": r[4:]}
        if r[0] in last:
            last[r[0]]["to"], new["version"] = r[1], last[r[0]]["version"] + 1
        last[r[0]] = new
        out.append(new)
    return sorted((v["id"], v["version"], v["from"], v["to"], v["to"] is None, v["fetches"], *v["values"]) for v in out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_versions_in_one_load_and_in_batches(spark, tmp_path):
    rows = made_up_fetches()
    expected = plain_versions(rows)
    assert rows_of(versions(spark.createDataFrame(rows, SCHEMA))) == expected
    random.Random(6).shuffle(rows)
    for part in (rows[:250], rows[200:420], rows[:1], rows[420:], rows[420:]):
        written = update_history(spark.createDataFrame(part, SCHEMA), str(tmp_path / "history"))
    assert rows_of(written) == expected
    assert versions(spark.createDataFrame([], SCHEMA)).count() == 0
