"""Change-feed merge, history and review, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from talentscope.operators import changes as CH
from talentscope.plans import queries as Q
from talentscope.streaming import jobs as J

from .compare import bag, diff

APPS = ("application_id bigint, emails string, job_title string, region string, locality string, "
        "summary string, years_experience int, salary bigint, loaded_at timestamp")
FEED = ("change_id bigint, application_id bigint, op string, changed_at timestamp, "
        "received_at timestamp, emails string, job_title string, region string, locality string, "
        "years_experience int, salary bigint, summary string")


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def apps(spark):
    # Applicants, addresses and changes below are made up for the test.
    return spark.createDataFrame([
        (1, "a@x.com", "Welder", "Wales", "Cardiff", "s1", 3, 30000, t(1)),
        (1, "a@x.com", "Welder", "Wales", "Cardiff", "s1", 3, 30000, t(1)),  # loaded twice
        (2, "b@x.com", "Fitter", "Scotland", "Ayr", "s2", 5, 40000, t(1)),
        (3, "c@x.com", "Driver", "Wales", "Bala", "s3", 7, 50000, t(1)),
        (4, None, None, None, None, None, None, None, t(2)),  # blank row
    ], APPS)


def feed(spark):
    rows = [
        # Application 1: a late-arriving earlier change must not overwrite a later one.
        (10, 1, "update", t(5), t(5), None, "Senior Welder", None, None, None, 31000, None),
        (11, 1, "UPDATE ", t(3), t(9), None, "Junior Welder", "North West", None, None, None, None),
        (11, 1, "UPDATE ", t(3), t(9), None, "Junior Welder", "North West", None, None, None, None),
        # Application 2: deleted, later update ignored.
        (20, 2, "update", t(2), t(2), "new@x.com", None, None, None, None, None, None),
        (21, 2, "delete", t(4), t(4), None, None, None, None, None, None, None),
        (22, 2, "update", t(6), t(6), None, "Ghost", None, None, None, None, None),
        # Application 3: two changes at the same instant, ordered by change id.
        (31, 3, "update", t(7), t(7), None, None, "A", None, None, None, None),
        (30, 3, "update", t(7), t(8), None, None, "B", None, None, None, None),
        # Not applicable.
        (40, 3, "insert", t(8), t(8), None, None, "Z", None, None, None, None),
        (41, 99, "update", t(8), t(8), None, None, "Z", None, None, None, None),
        (42, 3, None, t(8), t(8), None, None, None, None, None, None, None),
        (43, 3, "update", t(8), t(8), None, None, None, None, None, None, None),
    ]
    return spark.createDataFrame(rows, FEED)


def test_apply_changes(spark):
    cur = {r.application_id: r for r in CH.apply_changes(apps(spark), feed(spark)).collect()}
    assert sorted(cur) == [1, 3, 4]
    assert (cur[1].job_title, cur[1].region, cur[1].salary) == ("Senior Welder", "North West", 31000)
    assert cur[1].last_changed_at == t(5)
    # The empty update (43) is still an applied change: it moves last_changed_at.
    assert cur[3].region == "A" and cur[3].last_changed_at == t(8)
    assert cur[4].last_changed_at is None and cur[4].region is None


def test_invalid_changes(spark):
    got = {r.change_id: r.reasons for r in CH.invalid_changes(feed(spark), apps(spark)).collect()}
    assert got == {40: ["bad_op"], 41: ["unknown_application"], 42: ["bad_op"],
                   43: ["empty_update"]}


def test_history(spark):
    hist = CH.application_history(apps(spark), feed(spark)).orderBy("application_id", "version")
    h = [(r.application_id, r.version, r.valid_from, r.valid_to, r.is_deleted, r.job_title, r.region)
         for r in hist.collect()]
    assert h == [
        (1, 0, t(1), t(3), False, "Welder", "Wales"),
        (1, 1, t(3), t(5), False, "Junior Welder", "North West"),
        (1, 2, t(5), None, False, "Senior Welder", "North West"),
        (2, 0, t(1), t(2), False, "Fitter", "Scotland"),
        (2, 1, t(2), t(4), False, "Fitter", "Scotland"),
        (2, 2, t(4), None, True, "Fitter", "Scotland"),
        (3, 0, t(1), t(7), False, "Driver", "Wales"),
        (3, 1, t(7), t(7), False, "Driver", "B"),
        (3, 2, t(7), t(8), False, "Driver", "A"),
        (3, 3, t(8), None, False, "Driver", "A"),
        (4, 0, t(2), None, False, None, None),
    ]


def test_merge_states_is_order_free(spark):
    f = CH.valid_changes(feed(spark))
    whole = CH.change_state(f)
    early, late = f.where(F.col("received_at") < t(6)), f.where(F.col("received_at") >= t(6))
    merged = CH.merge_states(CH.change_state(late), CH.merge_states(CH.change_state(early),
                                                                    CH.change_state(early)))
    assert bag(merged.collect()) == bag(whole.select(*merged.columns).collect())


def split_by_arrival(df, folder, parts):
    """Write ``df`` as one Parquet file per arrival slice, in arrival order."""
    ordered = df.withColumn("__slice", F.ntile(parts).over(
        Window.orderBy("received_at", "change_id")))
    for i in range(1, parts + 1):
        (ordered.where(F.col("__slice") == i).drop("__slice").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{i:03d}")))
    return [os.path.join(folder, f"part{i:03d}") for i in range(1, parts + 1)]


def test_stream_apply_changes_restart_matches_batch(spark, small):
    base = Q.applications(spark, small)
    changes = Q.changes_feed(spark, small)
    expected = CH.apply_changes(base, changes).collect()
    work = tempfile.mkdtemp(prefix="stream-apply-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    slices = split_by_arrival(changes, os.path.join(work, "slices"), 6)
    schema = changes.schema

    def run_once():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
            os.path.join(landing, "*"))
        J.run_to_end(J.start_apply_changes(spark, base, stream, os.path.join(work, "out"),
                                           os.path.join(work, "ckpt")))

    # First three slices arrive, the job stops; the rest arrive and it restarts.
    for s in slices[:3]:
        os.symlink(s, os.path.join(landing, os.path.basename(s)))
    run_once()
    for s in slices[3:]:
        os.symlink(s, os.path.join(landing, os.path.basename(s)))
    run_once()
    run_once()  # a restart with nothing new changes nothing
    got = J.current_table(spark, os.path.join(work, "out")).collect()
    assert bag(got) == bag(expected), diff(got, expected)


def test_stream_queries_match_batch(spark, small):
    from talentscope.streaming import queries as S
    got = S.stream_region_counts(spark, small).collect()
    expected = Q.region_share(spark, small).select("region", "applications").collect()
    assert bag(got) == bag(expected)
    daily = S.stream_daily_changes(spark, small)
    valid = CH.valid_changes(Q.changes_feed(spark, small))
    exp = (valid.groupBy(J.utc_date("changed_at").alias("day"), F.col("op_norm").alias("op"))
           .count().collect())
    assert bag(daily.collect()) == bag(exp)
    cleaned = S.stream_clean_applications(spark, small)
    assert cleaned.count() == cleaned.select("application_id").distinct().count()
    batch = Q.clean_applications(spark, small).dropDuplicates(["application_id"])
    rest = [c for c in batch.columns if c != "matched_industry"]
    got, exp = cleaned.select(*rest).collect(), batch.select(*rest).collect()
    assert bag(got) == bag(exp), diff(got, exp)
    cats = (Q.categorize_industry(spark, small).dropDuplicates(["application_id"])
            .join(batch.select("application_id"), "application_id")
            .select("application_id", F.coalesce("category", F.lit("Unknown"))))
    got = cleaned.select("application_id", "matched_industry").collect()
    assert bag(got) == bag(cats.collect())


def test_history_is_the_same_for_any_block_size(spark, small):
    apps, changes = Q.applications(spark, small), Q.changes_feed(spark, small)
    whole = CH.application_history(apps, changes).collect()
    for size in (1, 7, 50):
        got = CH.application_history(apps, changes, block_size=size).collect()
        assert bag(got) == bag(whole), diff(got, whole)


def test_history_small_blocks_on_hand_built_feed(spark):
    one = CH.application_history(apps(spark), feed(spark)).collect()
    for size in (1, 2, 3):
        assert bag(CH.application_history(apps(spark), feed(spark), block_size=size).collect()) == bag(one)
