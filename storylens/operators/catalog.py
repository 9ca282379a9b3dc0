"""The story catalog: list exports, titles, author data, soft deletes and reconciliation.

Story lists are reference data (one row per story and export), far smaller than
the event fact; the one place events feed the catalog is the Delete-click
aggregate, which is reduced per story before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions.lookups import decode_lookup, key_list, key_part
from storylens.functions.timestamps import parse_export_timestamp

CATALOG_COLUMNS = (
    "story_id", "story_text", "story_title", "status_id", "status", "approved", "keys",
    "story_key1", "story_key2", "story_key3", "author_email", "author_division",
    "author_region", "created", "modified", "author_country", "author_business_sector",
    "author_area", "author_unit", "deleted_date", "deleted_by",
)


def decode_list_lookups(stories: DataFrame) -> DataFrame:
    """Adds ``keys``, ``author_division`` and ``author_region`` decoded to plain text."""
    return stories.withColumns({
        "keys": decode_lookup(F.col("TopicKeys")),
        "author_division": decode_lookup(F.col("Division")),
        "author_region": decode_lookup(F.col("Region")),
    })


def status_of(code) -> F.Column:
    expr = None
    for k, name in settings.STATUS_BY_CODE.items():
        expr = F.when(code == k, F.lit(name)) if expr is None else expr.when(code == k, F.lit(name))
    return expr.otherwise(F.lit("pending"))


def list_day(text: Column) -> Column:
    """Date of a story list's time text, ISO or day first with slashes; NULL for other shapes."""
    return F.when(~text.rlike(r"^\s*\d+\.\d+\."), F.to_date(parse_export_timestamp(text)))


def title_lookup(titles: DataFrame) -> DataFrame:
    """One title per trimmed id: the smallest non-NULL title."""
    return (
        titles.select(F.trim("ID").alias("story_id"), F.col("Title"))
        .filter(F.col("Title").isNotNull() & (F.col("story_id") != ""))
        .groupBy("story_id")
        .agg(F.min("Title").alias("lookup_title"))
    )


def author_lookup(org: DataFrame, fields=settings.AUTHOR_FIELDS) -> DataFrame:
    """Author attributes from the newest snapshot month, one row per trimmed lower-case email."""
    month = F.col("snapshot_year") * 100 + F.col("snapshot_month")
    latest = org.filter(month == org.agg(F.max(month)).scalar())
    email = F.lower(F.trim(F.col("e_mail_address")))
    return (
        latest.select(email.alias("_email"), *[F.col(s).alias(t) for s, t in fields])
        .filter(F.col("_email").isNotNull())
        .groupBy("_email")
        .agg(*[F.max(t).alias(t) for _, t in fields])
    )


def refresh_catalog(story_list: DataFrame, titles: DataFrame, org: DataFrame) -> DataFrame:
    """The catalog after applying every story-list export in ``list_date`` order.

    Each story keeps the values of the latest export listing it. A story absent
    from a later export becomes deleted and unapproved, dated by the first export
    missing it, unless it was already deleted (its date is kept); a story that
    returns takes its new row.
    """
    rows = decode_list_lookups(story_list).withColumn("story_id", F.trim("ID"))
    rows = rows.filter(F.col("story_id").isNotNull() & (F.col("story_id") != ""))
    exports = story_list.select("list_date").distinct()
    w_exports = Window.orderBy("list_date")
    export_seq = exports.withColumn("next_list_date", F.lead("list_date").over(w_exports))
    newest = exports.agg(F.max("list_date")).scalar()

    latest_row = Window.partitionBy("story_id").orderBy(
        F.col("list_date").desc(), F.col("ID").asc(), F.col("Story").asc()
    )
    latest = rows.withColumn("_rn", F.row_number().over(latest_row)).filter("_rn = 1")
    latest = latest.join(F.broadcast(export_seq), "list_date", "left").withColumn(
        "newest_list_date", newest)

    status_id = F.col("Status_Id").try_cast("int") if hasattr(F.Column, "try_cast") else F.expr("try_cast(Status_Id as int)")
    listed_status = status_of(status_id)
    created, modified = list_day(F.col("Created")), list_day(F.col("Modified"))
    vanished = F.col("list_date") < F.col("newest_list_date")
    listed_deleted_date = F.when(listed_status == "deleted", modified)
    status = F.when(vanished, F.lit("deleted")).otherwise(listed_status)
    deleted_date = (
        F.when(vanished & (listed_status != "deleted"), F.col("next_list_date"))
        .otherwise(listed_deleted_date)
    )
    base = latest.select(
        "story_id",
        F.col("Story").alias("story_text"),
        F.col("Story_Title").alias("listed_title"),
        status_id.alias("status_id"),
        status.alias("status"),
        (status == "active").alias("approved"),
        "keys",
        key_part(F.col("keys"), 1).alias("story_key1"),
        key_part(F.col("keys"), 2).alias("story_key2"),
        key_part(F.col("keys"), 3).alias("story_key3"),
        F.col("Email").alias("author_email"),
        "author_division",
        "author_region",
        created.alias("created"),
        modified.alias("modified"),
        deleted_date.alias("deleted_date"),
        F.lit(None).cast("string").alias("deleted_by"),
        F.lower(F.trim(F.col("Email"))).alias("_email"),
    )
    with_titles = base.join(title_lookup(titles), "story_id", "left").withColumn(
        "story_title", F.coalesce(F.col("listed_title"), F.col("lookup_title"))
    )
    with_authors = with_titles.join(author_lookup(org), "_email", "left")
    return with_authors.select(*CATALOG_COLUMNS)


def story_history(story_list: DataFrame) -> DataFrame:
    """Every state a story has had, with the list dates from and until which it held.

    A state is the story's status, keys and author division and region. A story that a later
    export lacks is deleted from then on and keeps its other values. If an export repeats a
    story, its row modified last counts.
    """
    state = ["status", "keys", "author_division", "author_region"]
    exports = story_list.select("list_date").distinct().withColumn("next_export", F.lead("list_date").over(Window.orderBy("list_date")))
    rows = decode_list_lookups(story_list).select(
        F.trim("ID").alias("story_id"), "list_date", status_of(F.col("Status_Id").try_cast("int")).alias("status"), *state[1:],
        list_day(F.col("Modified")).alias("modified"), parse_export_timestamp(F.col("Modified")).alias("modified_at"),
    ).where("story_id <> ''")
    listed = rows.groupBy("story_id", "list_date").agg(
        F.max(F.struct("modified", "modified_at", *state)).alias("row")
    ).select("story_id", "list_date", *(f"row.{name}" for name in state))
    over_time = Window.partitionBy("story_id").orderBy("list_date")
    # The first export that lacks a story starts its deleted state, if it is not the next one listing it.
    listed = listed.join(exports, "list_date").withColumn("next_listed", F.lead("list_date").over(over_time))
    missed = listed.where("next_export is not null and not next_export <=> next_listed").withColumns(
        {"list_date": F.col("next_export"), "status": F.lit("deleted")}
    )
    values = F.struct(*state)
    changed = listed.unionByName(missed).withColumn("before", F.lag(values).over(over_time)).where(~values.eqNullSafe(F.col("before")))
    valid_to = F.lead("list_date").over(over_time)
    return changed.select(
        "story_id", F.col("list_date").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"), *state
    )


def first_deletions(ev: DataFrame) -> DataFrame:
    """Per story, the UTC date of its earliest Delete click and who made it.

    The actor is the person of the earliest such click; ties go to the smallest
    person hash, NULL last.
    """
    deletes = ev.filter((F.col("action_type") == "Delete") & F.col("story_id").isNotNull())
    earliest = F.min_by(
        F.col("person_hash"),
        F.struct(F.col("timestamp").isNull(), F.col("timestamp"),
                 F.col("person_hash").isNull(), F.col("person_hash")),
    )
    return deletes.groupBy("story_id").agg(
        F.to_date(F.min("timestamp")).alias("first_delete"),
        earliest.alias("actor"),
    )


def reconcile_deletions(catalog: DataFrame, ev: DataFrame) -> DataFrame:
    """Dates deletions from Delete clicks and records who deleted.

    An unapproved story with Delete clicks becomes deleted, dated by its first
    Delete and attributed to its actor, unless it is already deleted with an
    earlier or equal date. Approved stories are never changed.
    """
    firsts = first_deletions(ev)
    joined = catalog.join(firsts, "story_id", "left")
    applies = (
        F.col("first_delete").isNotNull()
        & ~F.coalesce(F.col("approved"), F.lit(False))
        & (
            (F.col("status") != "deleted")
            | F.col("deleted_date").isNull()
            | (F.col("deleted_date") > F.col("first_delete"))
        )
    )
    return joined.withColumns({
        "status": F.when(applies, F.lit("deleted")).otherwise(F.col("status")),
        "deleted_date": F.when(applies, F.col("first_delete")).otherwise(F.col("deleted_date")),
        "deleted_by": F.when(applies, F.col("actor")).otherwise(F.col("deleted_by")),
    }).select(*CATALOG_COLUMNS)


def story_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (story, key) pairs of non-pending stories with the three split keys."""
    return (
        catalog.filter(F.col("status") != "pending")
        .select("story_id", F.explode(key_list(F.col("keys"))).alias("key"),
                "story_key1", "story_key2", "story_key3")
        .dropDuplicates(["story_id", "key"])
    )
