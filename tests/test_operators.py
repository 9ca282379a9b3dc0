import datetime as dt
import hashlib
import json
import random

from pyspark.sql import functions as F

from storylens.operators import catalog as cat_ops
from storylens.operators import enrich as ops
from storylens.operators.merge import merge_rows, upsert_stats
from storylens.operators.ranking import top_n_per_group
from storylens.operators.sketches import suppress_small_groups
from storylens.operators.telemetry import redacted_export
from storylens.operators.merge import MERGED_COLUMNS
from storylens.plans import warehouse

EVENT_DDL = "timestamp timestamp, name string, user_id string, session_id string, label string"


def sessionize(spark, rows):
    ev = spark.createDataFrame(rows, EVENT_DDL)
    ev = ops.classify_labels(ev)
    ev = ops.add_local_time(ev)
    return ops.sequence_events(ev)


def test_one_session_sequence(spark):
    t0 = dt.datetime(2026, 2, 10, 9, 0, 0)
    rows = [
        (t0, "click_event", "u", "s", "15Read"),
        (t0 + dt.timedelta(seconds=12.5), "click_event", "u", "s", "15Like"),
        (t0 + dt.timedelta(seconds=12.9), "click_event", "u", "s", "16Read"),
        (t0 + dt.timedelta(seconds=432.9), "click_event", "u", "s", "close"),
        (t0 + dt.timedelta(seconds=492.9), "click_event", "u", "s", "17Read"),
    ]
    out = sessionize(spark, rows).orderBy("event_order").collect()
    assert [r.event_order for r in out] == [1, 2, 3, 4, 5]
    assert [r.ms_since_prev_event for r in out] == [None, 12500, 400, 420000, 60000]
    assert [r.time_since_prev_bucket for r in out] == ["First Event", "10-30s", "< 0.5s", "> 60s", "> 60s"]
    assert [r.read_duration_sec for r in out] == [12.5, None, 300.0, None, None]
    assert [r.read_next_action for r in out] == ["Like", None, "Other", None, "(session end)"]
    assert out[0].read_next_story_id == "15"
    assert out[1].prev_event == "click_event"


def test_sessions_split_at_local_midnight(spark):
    rows = [(dt.datetime(2026, 2, 25, 22, 59), "click_event", "u", "s", "1Read"),
            (dt.datetime(2026, 2, 25, 23, 1), "click_event", "u", "s", "1Read")]
    keys = {r.session_key for r in sessionize(spark, rows).collect()}
    assert keys == {"2026-02-25_u_s", "2026-02-26_u_s"}


def test_null_parts_of_session_key(spark):
    rows = [(None, "click_event", None, "s", "1Read")]
    r = sessionize(spark, rows).first()
    assert r.session_key == "__s" and r.session_date is None


ORG_DDL = ("gpn string, snapshot_year int, snapshot_month int, gcrs_division_desc string, "
           "gcrs_unit_desc string, gcrs_area_desc string, gcrs_sector_desc string, "
           "gcrs_segment_desc string, gcrs_function_desc string, ou_code string, "
           "work_location_country string, work_location_region string, job_title string, "
           "job_family string, management_level string, cost_center string")


def org_row(gpn, y, m, division=None, unit=None):
    return (gpn, y, m, division, unit) + (None,) * 11


def asof(spark, events, org_rows):
    ev = spark.createDataFrame(events, "timestamp timestamp, gpn string")
    org = spark.createDataFrame(org_rows, ORG_DDL)
    return ops.enrich_org_asof(ev, org)


def test_asof_fallback_to_next_snapshot(spark):
    org = [org_row("00000001", 2026, 2, "A", None), org_row("1", 2026, 4, "B", "U"),
           org_row("00000001", 2026, 4, "B", "U")]
    events = [(dt.datetime(2026, m, 15), "00000001") for m in (1, 2, 3, 4, 5)]
    got = {r.timestamp.month: (r.visitor_division, r.visitor_unit)
           for r in asof(spark, events, org).collect()}
    assert got == {1: ("A", None), 2: ("A", "U"), 3: ("A", "U"), 4: ("B", "U"), 5: ("B", "U")}


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    people = [f"{i:08d}" for i in range(12)]
    snaps = {}
    for p in people:
        for ym in rnd.sample([(2025, 11), (2025, 12), (2026, 1), (2026, 2), (2026, 3)], rnd.randint(0, 4)):
            snaps[(p, ym)] = (rnd.choice(["X", "Y", None]), rnd.choice(["u1", None]))
    org = [org_row(p, y, m, d, u) for (p, (y, m)), (d, u) in snaps.items()]
    events = [(dt.datetime(rnd.choice([2025, 2026]), rnd.randint(1, 12), 3), rnd.choice(people + [None]))
              for _ in range(300)]

    def brute(ts, gpn):
        if gpn is None:
            return (None, None)
        mine = sorted((ym, v) for (p, ym), v in snaps.items() if p == gpn)
        em = (ts.year, ts.month)
        base = [v for ym, v in mine if ym <= em]
        nxt = [v for ym, v in mine if ym > em]
        b = base[-1] if base else (None, None)
        n = nxt[0] if nxt else (None, None)
        return tuple(b[i] if b[i] is not None else n[i] for i in range(2))

    out = asof(spark, events, org).collect()
    assert len(out) == len(events)
    for r in out:
        assert (r.visitor_division, r.visitor_unit) == brute(r.timestamp, r.gpn)


MERGE_DDL = "source_file string, load_order int, timestamp string, user_id string, session_id string, name string, v string"


def test_merge_later_file_wins(spark):
    rows = [("old", 1, "t", "a", "s", "n", "old-a"), ("old", 1, "t", "b", "s", "n", "old-b"),
            ("old", 1, "t", None, "s", "n", "old-null"),
            ("new", 2, "t", "b", "s", "n", "new-b"), ("new", 2, "t", "c", "s", "n", "new-c1"),
            ("new", 2, "t", "c", "s", "n", "new-c2"), ("new", 2, "t", None, "s", "n", "new-null")]
    df = spark.createDataFrame(rows, MERGE_DDL)
    got = sorted(r.v for r in merge_rows(df).collect())
    assert got == ["new-b", "new-c1", "new-c2", "new-null", "old-a", "old-null"]


def test_upsert_stats_equals_sequential_merge(spark):
    rnd = random.Random(3)
    files = [(f"x_2026_01_{d:02d}.csv", dt.datetime(2026, 1, d)) for d in (5, 19, 12)]
    rows = []
    for name, _ in files:
        for _ in range(40):
            rows.append((name, f"2026-01-0{rnd.randint(1, 3)} 10:00:00", "click_event",
                         rnd.choice(["u1", "u2", None]), "s", "lbl"))
    ddl = "source_file string, timestamp_utc string, name string, user_Id string, session_Id string, CP_Link_label string"
    export_rows = spark.createDataFrame(rows, ddl)
    listing = spark.createDataFrame(
        [(n, "h", 1, m, 1) for n, m in files],
        "file_name string, file_hash string, size_bytes bigint, modified_at timestamp, row_count bigint")
    got = {r.file_name: (r.incoming, r.replaced, r.added) for r in upsert_stats(export_rows, listing).collect()}

    table = []
    want = {}
    for name, _ in sorted(files, key=lambda f: f[0]):
        incoming = [r for r in rows if r[0] == name]
        keys = {(r[1], r[3], r[4], r[2]) for r in incoming if None not in (r[1], r[3], r[4], r[2])}
        replaced = [r for r in table if (r[1], r[3], r[4], r[2]) in keys]
        table = [r for r in table if (r[1], r[3], r[4], r[2]) not in keys] + incoming
        want[name] = (len(incoming), len(replaced), len(incoming) - len(replaced))
    assert got == want


def test_redaction_flattens_and_scrubs(spark):
    # Made-up telemetry row for the test: the address and personnel number are invented.
    props = {"u": {"Email": "a@example.com", "GPN": "1", "d": "x"}, "e": {}, "top": "v",
             "s": json.dumps({"k": {"deep": {"x": 1}}})}
    envelope = {"CustomProps": json.dumps(props), "AppVersion": "1.2", "Email": "b@example.com"}
    raw = spark.createDataFrame(
        [(dt.datetime(2026, 4, 1), "click_event", "u", "s", "CH", json.dumps(envelope))],
        "timestamp timestamp, name string, user_Id string, session_Id string, "
        "client_CountryOrRegion string, customDimensions string")
    m = redacted_export(raw).first().props
    assert m["CP_u_GPN"] == hashlib.sha256(b"1").hexdigest()
    assert m["CP_u_d"] == "x" and m["CP_e"] == "{}" and m["CP_top"] == "v"
    assert m["CP_s_k_deep"] == '{"x":1}'
    assert m["AppVersion"] == "1.2"
    assert not any("example.com" in (v or "") for v in m.values())
    assert not any(k.lower().endswith("email") for k in m)


def test_suppression_keeps_groups_of_k(spark):
    df = spark.createDataFrame([("a", 4), ("b", 5)], "g string, est_users bigint")
    assert [r.g for r in suppress_small_groups(df).collect()] == ["b"]


LIST_DDL = ("ID string, Story string, Story_Title string, Status_Id string, TopicKeys string, "
            "Email string, Division string, Region string, Department string, JobTitle string, "
            "Created string, Modified string, list_date date")


def story(i, status="1", title="t", list_date=dt.date(2026, 1, 1), modified="2026-01-02T00:00:00Z"):
    return (i, "body", title, status, "a, b", None, None, None, None, None,
            "2026-01-01T00:00:00Z", modified, list_date)


def test_catalog_soft_deletes(spark):
    d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    rows = [story("1", list_date=d1), story("2", list_date=d1), story(" 3 ", list_date=d1),
            story("3", status="2", list_date=d2, modified="2026-01-20T00:00:00Z"),
            story("1", list_date=d3), story("1", status="0", list_date=d2)]
    sl = spark.createDataFrame(rows, LIST_DDL)
    titles = spark.createDataFrame([], "ID string, Title string")
    org = spark.createDataFrame([], ORG_DDL + ", e_mail_address string")
    cat = {r.story_id: r for r in cat_ops.refresh_catalog(sl, titles, org).collect()}
    # Story 2 vanished after the first export: deleted, dated by the next export.
    assert (cat["2"].status, cat["2"].approved, cat["2"].deleted_date) == ("deleted", False, d2)
    # Story 3 was deleted in the list, then vanished: its own date is kept.
    assert (cat["3"].status, cat["3"].deleted_date) == ("deleted", dt.date(2026, 1, 20))
    # Story 1 came back in the last export and is active again.
    assert (cat["1"].status, cat["1"].approved, cat["1"].deleted_date) == ("active", True, None)


def test_reconcile_deletions(spark):
    cat = spark.createDataFrame(
        [("a", "deleted", False, dt.date(2026, 2, 12), None), ("b", "active", True, None, None),
         ("c", "pending", False, None, None)],
        "story_id string, status string, approved boolean, deleted_date date, deleted_by string")
    for c in ("story_text", "story_title", "status_id", "keys", "story_key1", "story_key2", "story_key3",
              "author_email", "author_division", "author_region", "created", "modified", "author_country",
              "author_business_sector", "author_area", "author_unit"):
        cat = cat.withColumn(c, F.lit(None).cast("int" if c == "status_id" else
                                                 "date" if c in ("created", "modified") else "string"))
    ev = spark.createDataFrame(
        [(dt.datetime(2026, 2, 10, 9), "a", "Delete", "p2"), (dt.datetime(2026, 2, 10, 9), "a", "Delete", "p1"),
         (dt.datetime(2026, 2, 10, 8), "b", "Delete", "p1"), (dt.datetime(2026, 2, 11), "c", "Delete", None)],
        "timestamp timestamp, story_id string, action_type string, person_hash string")
    got = {r.story_id: r for r in cat_ops.reconcile_deletions(cat, ev).collect()}
    assert (got["a"].deleted_date, got["a"].deleted_by) == (dt.date(2026, 2, 10), "p1")
    assert (got["b"].status, got["b"].deleted_date) == ("active", None)
    assert (got["c"].status, got["c"].deleted_date, got["c"].deleted_by) == ("deleted", dt.date(2026, 2, 11), None)


def test_sliced_sequence_equals_one_window(spark):
    # One busy session (as a shared kiosk account produces) spread over several
    # minutes, with equal timestamps and events exactly on slice edges; slicing
    # it finely must give the same sequence as a single window over the session.
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 3, 3, 9, 0, 0)
    labels = ["15Read", "15Like", "16Read", "close", "Submit", None, "17Read"]
    rows = []
    for i in range(400):
        offset = rnd.choice([0, 60, 120, 59.999, rnd.uniform(0, 600)])
        rows.append((t0 + dt.timedelta(seconds=offset), "click_event", "kiosk", "s1",
                     rnd.choice(labels)))
    rows += [(t0 + dt.timedelta(seconds=5), "click_event", "u2", "s2", "18Read"),
             (None, "click_event", "kiosk", "s1", "15Read"),
             (None, "click_event", "kiosk", "s1", "19Read")]
    ev = spark.createDataFrame(rows, EVENT_DDL)
    ev = ops.add_local_time(ops.classify_labels(ev))
    cols = ["session_key", "event_order", "timestamp", "label", "prev_event",
            "ms_since_prev_event", "time_since_prev_bucket", "read_duration_sec",
            "read_next_action", "read_next_story_id"]

    def run(slice_sec):
        out = ops.sequence_events(ev, tie_break=("name",), slice_sec=slice_sec, large_session=0)
        return sorted(tuple(r) for r in out.select(*cols).collect())

    whole = run(2 * 86_400)
    assert run(60) == whole
    assert run(1) == whole
    orders = [r[1] for r in whole if r[0].endswith("kiosk_s1") and not r[0].startswith("_")]
    assert sorted(orders) == list(range(1, 401))


def test_only_large_sessions_are_summarised(spark):
    draw = random.Random(5)
    start = dt.datetime(2026, 3, 3, 9)
    rows = [(draw.choice([None, start + dt.timedelta(seconds=draw.randrange(400))]), "click_event", user, "s1",
             draw.choice(["15Read", "15Like", "16Read", None]))
            for user, size in (("kiosk", 200), ("u1", 30), ("u2", 1)) for _ in range(size)]
    ev = ops.add_local_time(ops.classify_labels(spark.createDataFrame(rows, EVENT_DDL)))
    columns = ["session_key", "event_order", "timestamp", "label", "prev_event", "ms_since_prev_event",
               "read_duration_sec", "read_next_action", "read_next_story_id"]

    def run(large_session):
        out = ops.sequence_events(ev, large_session=large_session)
        return sorted(map(repr, (tuple(row) for row in out.select(*columns).collect())))

    assert run(0) == run(50) == run(1000)
    marked = ops.mark_large_sessions(ev, 50).where("_large").select("user_id").distinct().collect()
    assert [row.user_id for row in marked] == ["kiosk"]


def test_rows_without_time_are_sliced_by_label(spark):
    draw = random.Random(9)
    labels = ["15Read", "15Like", "1", "é5Read", "", None, "16Read full story"]
    rows = [(None, "click_event", "kiosk", draw.choice(["s1", None]), draw.choice(labels)) for _ in range(300)]
    ev = ops.add_local_time(ops.classify_labels(spark.createDataFrame(rows, EVENT_DDL)))
    columns = ["session_key", "event_order", "label", "prev_event", "read_next_action", "read_next_story_id"]

    def run(slice_chars):
        out = ops.sequence_events(ev, tie_break=("session_id",), slice_chars=slice_chars, large_session=0)
        return sorted(map(repr, (tuple(row) for row in out.select(*columns).collect())))

    # No characters at all make one slice.
    assert run(0) == run(2) == run(12)


def test_top_n_per_group_equals_one_window(spark):
    # A hot group made mostly of identical copies, ties on the order column, NULL
    # order values, a NULL group key and groups smaller than n.
    rnd = random.Random(11)
    rows = [("hot", 5, "a")] * 300 + [("hot", 5, "b")] * 3
    rows += [("hot", rnd.choice([None, 1, 2, 3, 4, 5, 6]), rnd.choice(["a", "b", None]))
             for _ in range(500)]
    rows += [("small", 2, "x"), ("small", None, "y"), (None, 1, "z"), (None, 1, "z")]
    df = spark.createDataFrame(rows, "g string, v int, t string")
    order = [F.col("v").desc_nulls_last(), F.col("t").asc_nulls_first()]
    from pyspark.sql import Window

    for n in (1, 3, 7, 400):
        got = top_n_per_group(df, ["g"], order, n, buckets=4)
        plain = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        want = plain.filter(F.col("rn") <= n)
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_hashes_are_added_after_the_last_shuffle(spark):
    merged = spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == 'timestamp' else 'string'}" for c in MERGED_COLUMNS))
    org = spark.createDataFrame([], warehouse.OPTIONAL_INPUTS["org_snapshots"])
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    plan = warehouse.enrich_base(merged, org)._jdf.queryExecution().analyzed().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    above, below = plan.split("Join", 1)
    assert "sha2" in above and "sha2" not in below
