"""Operators on small hand-built tables, including odd rows, checked against brute-force answers."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tablesync.functions import is_known_reference, json_object_state, ref_id
from tablesync.operators import (
    delete_missing,
    follow_chain,
    latest_per_key,
    merge_upsert,
    prune_history,
    reconcile_soft_deletes,
)
from tablesync.plans import duty_logs, time_off
from tablesync.session import read_table


def walk(pages):
    """Brute-force page walk per listing."""
    by_key = {}
    for listing, tok, nxt in pages:
        by_key[(listing, tok)] = nxt
    out = []
    for listing in sorted({p[0] for p in pages}):
        if (listing, None) not in by_key:
            continue
        tok, seen, n = None, set(), 1
        while (listing, tok) in by_key and tok not in seen:
            seen.add(tok)
            out.append((listing, tok, n))
            n += 1
            tok = by_key[(listing, tok)]
            if tok is None:
                break
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_follow_chain_matches_walk(spark, seed):
    rnd = random.Random(seed)
    pages = []
    for listing in range(4):
        n = rnd.randint(1, 40)
        toks = [None] + [f"t{listing}-{i}" for i in range(1, n)]
        for i, tok in enumerate(toks):
            nxt = toks[i + 1] if i + 1 < n else None
            pages.append((listing, tok, nxt))
        # a stale page pointing into the chain, an unknown token and a cycle back
        pages.append((listing, f"stale{listing}", toks[min(2, n - 1)] or None))
        if n > 3 and listing % 2 == 0:
            pages[-2] = (listing, toks[-1], toks[2])
    pages.append((9, "orphan", None))  # a listing without a first page
    pages += pages[:3]  # copies
    df = spark.createDataFrame(pages, "listing long, page_token string, nextPageToken string")
    got = follow_chain(df, ["listing"], "page_token", "nextPageToken", "page_no").collect()
    assert sorted([tuple(r) for r in got], key=str) == walk(pages)


def test_latest_per_key_breaks_ties_in_order(spark):
    df = spark.createDataFrame(
        [("a", 1, 1, "x"), ("a", 2, 1, "y"), ("a", 2, 2, "z"), ("b", None, 5, "p"), ("b", 0, 1, "q"), ("c", None, 1, "r")],
        "k string, s int, i int, v string",
    )
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["s", "i"]).collect()}
    assert got == {"a": "z", "b": "q", "c": "r"}


def test_merge_overwrites_with_nulls_and_keeps_repeats(spark):
    target = spark.createDataFrame(
        [("k1", "old", True), ("k1", "old2", False), ("k2", "keep", None), (None, "nullkey", True)],
        "k string, v string, flag boolean",
    )
    source = spark.createDataFrame([("k1", None), ("k3", "new"), (None, "srcnull")], "k string, v string")
    got = sorted([tuple(r) for r in merge_upsert(target, source, "k", ["k", "v"]).collect()], key=str)
    assert got == sorted([("k1", None, True), ("k1", None, False), ("k2", "keep", None), (None, "nullkey", True),
                          ("k3", "new", None), (None, "srcnull", None)], key=str)


def test_soft_deletes_set_and_clear_only_in_scope(spark):
    target = spark.createDataFrame(
        [("a", "2024-02-01", True), ("b", "2024-02-01", None), ("c", "2023-12-31", None), (None, "2024-05-01", False),
         ("d", "2024-01-01 09:30:00", None), ("e", None, True)],
        "record_id string, date_submitted string, record_deleted boolean",
    )
    present = spark.createDataFrame([("a",), ("a",), (None,)], "record_id string")
    got = {r[0]: r[2] for r in reconcile_soft_deletes(target, present, "record_id", time_off.in_scope()).collect()}
    assert got == {"a": False, "b": True, "c": None, None: False, "d": True, "e": True}


def test_delete_missing_has_not_in_semantics(spark):
    target = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    def run(keys):
        src = spark.createDataFrame([(k,) for k in keys], "k string")
        return sorted([r[0] for r in delete_missing(target, src, "k").collect()], key=str)
    assert run(["a"]) == sorted(["a", None], key=str)
    assert run([]) == []
    assert run(["a", None]) == sorted(["a", "b", None], key=str)


def test_prune_history_uses_one_table_wide_floor(spark):
    log = spark.createDataFrame(
        [("a", 1), ("a", 5), ("b", 3), ("b", 2), ("c", None), ("d", None), ("d", 4)], "id string, _synced int"
    )
    got = sorted([tuple(r) for r in prune_history(log, "id").collect()], key=str)
    # winners: a 5, b 3, c NULL, d 4 -> floor 3
    assert got == sorted([("a", 5), ("b", 3), ("c", None), ("d", None), ("d", 4)], key=str)


def test_json_references(spark):
    # Made-up raw references as the telematics service sends them, plus broken text.
    texts = ['{"id": "b1"}', '"b2"', "{}", '{"id": "UnknownDriverId"}', None, '{"id": null}', "broken", "[1]", '{"id": 7}']
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select(ref_id("d"), is_known_reference("d"), json_object_state("d", ["id"])).collect()
    assert [tuple(r) for r in rows] == [
        ("b1", True, "ok"), ("b2", False, "invalid"), (None, True, "empty"), ("UnknownDriverId", False, "ok"),
        (None, False, "null"), (None, True, "missing"), (None, False, "invalid"), (None, False, "invalid"),
        ("7", True, "ok"),
    ]


def test_retype_rejects_other_text(spark):
    df = spark.createDataFrame([("2024-01-05", 1), ("2024-01-06 09:30:00", 2), (None, 3)], "date_submitted string, n int")
    out = time_off.retype_submit_date(df)
    assert out.columns == ["n", "date_submitted"]
    assert [str(r[1]) for r in out.orderBy("n").collect()] == ["2024-01-05", "2024-01-06", "None"]
    bad = spark.createDataFrame([("05/01/2024", 1)], "date_submitted string, n int")
    with pytest.raises(Exception):
        time_off.retype_submit_date(bad).collect()


def test_approx_distinct_within_tolerance(spark, sf001):
    logs = read_table(spark, sf001, "hos_logs")
    approx = {r[0]: r[1] for r in duty_logs.distinct_drivers_per_day(logs).collect()}
    exact = {
        r[0]: r[1]
        for r in logs.select(F.to_date(F.col("dateTime")).alias("d"), ref_id("driver").alias("x"))
        .groupBy("d").agg(F.count_distinct("x")).collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_dates_and_local_time_across_daylight_saving(spark):
    import datetime as dt

    from tablesync.functions import local_date, local_time_text, utc_date

    utc = dt.timezone.utc
    instants = [
        dt.datetime(2024, 3, 10, 6, 59, 59, tzinfo=utc),   # 01:59:59 EST, before spring forward
        dt.datetime(2024, 3, 10, 7, 0, 0, tzinfo=utc),     # 03:00:00 EDT
        dt.datetime(2024, 11, 3, 5, 30, 0, tzinfo=utc),    # 01:30 EDT, first pass of the repeated hour
        dt.datetime(2024, 11, 3, 6, 30, 0, tzinfo=utc),    # 01:30 EST, second pass
        dt.datetime(2024, 12, 31, 4, 59, 0, tzinfo=utc),   # still Dec 30 in Toronto
    ]
    expected = [
        ("2024-03-10 01:59:59 AM", "2024-03-10", "2024-03-10"),
        ("2024-03-10 03:00:00 AM", "2024-03-10", "2024-03-10"),
        ("2024-11-03 01:30:00 AM", "2024-11-03", "2024-11-03"),
        ("2024-11-03 01:30:00 AM", "2024-11-03", "2024-11-03"),
        ("2024-12-30 11:59:00 PM", "2024-12-30", "2024-12-31"),
    ]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            rows = df.select(
                local_time_text("ts", "America/Toronto"), local_date("ts", "America/Toronto").cast("string"),
                utc_date("ts").cast("string"),
            ).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        dates = [(r[1], r[2]) for r in rows]
        assert dates == [(e[1], e[2]) for e in expected]
        if zone == "UTC":
            assert [r[0] for r in rows] == [e[0] for e in expected]


def test_refresh_without_a_full_report_flags_every_request(spark):
    cols = ", ".join(f"{c} string" for c in ["feed"]) + ", " + ", ".join(
        f"{c} {t}" for c, t in [
            ("_batch", "bigint"), ("_index", "bigint"), ("_synced", "timestamp_ntz"), ("legal_first_name", "string"),
            ("approved", "boolean"), ("guid", "string"), ("date_updated", "string"), ("job_title", "string"),
            ("last_name", "string"), ("days_off", "double"), ("units", "string"), ("record_id", "string"),
            ("type", "string"), ("employee_notes", "string"), ("date_submitted", "string"),
            ("manager_notes", "string"), ("leave_start", "date"), ("leave_end", "date"),
        ]
    )
    stage = spark.createDataFrame([], cols)
    target = stage.drop("feed").withColumn("record_deleted", F.lit(None).cast("boolean"))
    target = target.unionByName(
        spark.createDataFrame([("k", "2024-03-01")], "record_id string, date_submitted string"), allowMissingColumns=True
    )
    flagged = time_off.refresh_time_off_table(target, stage).first()["record_deleted"]
    assert flagged is True


def test_merge_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    twice = spark.createDataFrame([("a", 2), ("a", 3)], "k string, v int")
    with pytest.raises(Exception, match="more than one source row"):
        merge_upsert(target, twice, "k").collect()
    nulls = spark.createDataFrame([(None, 2), (None, 3)], "k string, v int")
    assert merge_upsert(target, nulls, "k").count() == 3


def test_submit_dates_with_an_impossible_time_stop_the_job(spark):
    ok = spark.createDataFrame([("2024-02-01 23:59:59",), ("2024-02-01",), (None,)], "date_submitted string")
    assert [str(r[0]) for r in time_off.retype_submit_date(ok).collect()] == ["2024-02-01", "2024-02-01", "None"]
    # Deliberately corrupted for the test.
    with pytest.raises(Exception, match="not a date"):
        time_off.retype_submit_date(spark.createDataFrame([("2024-02-01 99:99:99",)], "date_submitted string")).collect()


def test_nested_contacts_list_every_work_location(spark, sf001):
    import json

    from tablesync.plans import contacts, profiles

    groups = read_table(spark, sf001, "group_log").withColumn("group_type_id", F.lit(profiles.WORK_LOCATION_TYPE))
    places = [(r["id"], r["title"]) for r in profiles.current_groups(groups).where("title IS NOT NULL").orderBy("id").limit(2).collect()]
    # Made-up team links: two work locations around a group that does not exist.
    teams = json.dumps([{"team": places[1][0], "title": "a"}, {"team": "none", "title": "b"}, {"team": places[0][0], "title": "c"}])
    people = read_table(spark, sf001, "profile_log").withColumn("team_positions", F.lit(teams))
    links = profiles.work_locations(profiles.live_profiles(people), groups)
    assert {tuple(r)[1:] for r in links.collect()} == {(0, *places[1], False), (2, *places[0], True)}
    found = contacts.nested_bodies(people, groups).collect()
    assert found
    for row in found:
        person = row["person"]
        assert [tuple(u) for u in person["userDefined"]] == [
            ("Work Location", places[1][1]), ("Work Location", places[0][1]), ("GUID", row["external_id"])]
        assert person["organizations"][0]["location"] == places[0][1]
        assert all((p["metadata"] is not None) == (p["type"] == "mobile") for p in person["phoneNumbers"])


def test_tied_positions_do_not_depend_on_row_order(spark):
    from tablesync.plans.devices import latest_positions

    # Made-up rows of one device that differ only where a tie is settled, in both orders.
    at, other = dt.datetime(2024, 5, 1, 10), dt.datetime(2024, 5, 1, 9)
    base = {"_batch": 3, "_index": 1, "_synced": at, "device": ("d",), "latitude": 1.0, "longitude": 2.0, "isDeviceCommunicating": True, "speed": 5.0, "dateTime": at}
    schema = "_batch bigint, _index bigint, _synced timestamp_ntz, device struct<id:string>, latitude double, longitude double, isDeviceCommunicating boolean, speed double, dateTime timestamp"
    lower = {"dateTime": other, "latitude": 0.5, "longitude": None, "isDeviceCommunicating": False, "speed": None}
    for name, value in lower.items():
        # What comes later in the order is greater in the losing row.
        later = {"latitude": 9.0, "longitude": 9.0, "speed": 9.0}
        after = list(lower)[list(lower).index(name) + 1 :]
        losing = base | {k: v for k, v in later.items() if k in after} | {name: value}
        for rows in ([base, losing], [losing, base]):
            found = latest_positions(spark.createDataFrame([tuple(r.values()) for r in rows], schema).coalesce(1)).collect()
            assert [tuple(r) for r in found] == [("d", 1.0, 2.0, True, 5.0)], name
