"""Properties over generated staging tables: idempotence and independence of how input is split."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablesync.operators import (
    latest_batch_per_feed,
    latest_per_key,
    mirror_actions,
    prune_old_batches_per_feed,
    reconcile_soft_deletes,
)
from tablesync.plans import time_off
from tests.oracle import normalise

FEEDS = ("rolling", "full")
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(FEEDS),
        st.one_of(st.none(), st.integers(1, 4)),
        st.integers(0, 5),
        st.sampled_from(["k1", "k2", "k3", None]),
        st.one_of(st.none(), st.sampled_from(["2023-12-01", "2024-02-01", "2024-01-01 09:00:00"])),
    ),
    max_size=12,
)
SCHEMA = "feed string, _batch long, _index long, record_id string, date_submitted string"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def collect(df):
    return normalise([tuple(r) for r in df.collect()])


@SETTINGS
@given(rows_strategy, st.integers(0, 12))
def test_latest_batch_view_is_independent_of_split(spark, rows, cut):
    """Folding the view over two arrivals equals computing it over everything."""
    whole = spark.createDataFrame(rows, SCHEMA)
    first = spark.createDataFrame(rows[:cut], SCHEMA)
    second = spark.createDataFrame(rows[cut:], SCHEMA)
    folded = latest_batch_per_feed(latest_batch_per_feed(first, FEEDS).unionByName(second), FEEDS)
    assert collect(folded) == collect(latest_batch_per_feed(whole, FEEDS))


@SETTINGS
@given(rows_strategy)
def test_pruning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = prune_old_batches_per_feed(df, FEEDS)
    assert collect(prune_old_batches_per_feed(once, FEEDS)) == collect(once)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 9), st.integers(0, 3)), max_size=12),
       st.integers(0, 12))
def test_latest_per_key_is_independent_of_split(spark, rows, cut):
    schema = "id string, _synced long, v long"
    # make rows sharing (id, _synced) identical, as the change log promises
    rows = list({(i, s): (i, s, v) for i, s, v in rows}.values())
    whole = spark.createDataFrame(rows, schema)
    first, second = spark.createDataFrame(rows[:cut], schema), spark.createDataFrame(rows[cut:], schema)
    folded = latest_per_key(latest_per_key(first, ["id"], ["_synced"]).unionByName(second), ["id"], ["_synced"])
    assert collect(folded) == collect(latest_per_key(whole, ["id"], ["_synced"]))


@SETTINGS
@given(st.lists(st.sampled_from(["d1", "d2", "d3", "d4"]), max_size=6), st.lists(st.sampled_from(["d1", "d2", "d5"]), max_size=6))
def test_applying_mirror_actions_leaves_nothing_to_do(spark, old, new):
    o = spark.createDataFrame([(x,) for x in old], "device_id string")
    n = spark.createDataFrame([(x,) for x in new], "device_id string")
    actions = {r[0]: r[1] for r in mirror_actions(o, n, "device_id").collect()}
    assert set(actions) == set(old) | set(new)
    again = {r[1] for r in mirror_actions(n, n, "device_id").collect()}
    assert again <= {"update"}


@SETTINGS
@given(rows_strategy)
def test_soft_delete_reconcile_is_idempotent(spark, rows):
    stage = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame(
        [(r[3], r[4], None) for r in rows], "record_id string, date_submitted string, record_deleted boolean"
    )
    keys = time_off.full_report_keys(stage)
    once = reconcile_soft_deletes(target, keys, "record_id", time_off.in_scope())
    twice = reconcile_soft_deletes(once, keys, "record_id", time_off.in_scope())
    assert collect(once) == collect(twice)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 2), st.one_of(st.none(), st.sampled_from("abcdefg")),
                          st.one_of(st.none(), st.sampled_from("abcdefgx"))), max_size=14))
def test_page_walk_matches_a_direct_walk_on_any_links(spark, links):
    from tablesync.operators import follow_chain

    # one row per (listing, token), as landed pages promise
    pages = list({(lst, tok): (lst, tok, nxt) for lst, tok, nxt in links}.values())
    expected = []
    for lst in sorted({p[0] for p in pages}):
        nxt_of = {tok: nxt for l2, tok, nxt in pages if l2 == lst}
        if None not in nxt_of:
            continue
        tok, seen, n = None, set(), 1
        while tok in nxt_of and tok not in seen:
            seen.add(tok)
            expected.append((lst, tok, n))
            n += 1
            tok = nxt_of[tok]
            if tok is None:
                break
    df = spark.createDataFrame(pages, "listing long, page_token string, nextPageToken string")
    got = [tuple(r) for r in follow_chain(df, ["listing"], "page_token", "nextPageToken").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
