"""The shared fact tables every job reads, built once per input folder and session.

``Warehouse(spark, root)`` reads the input tables of one folder and derives, in
dependency order:

* ``merged``: the raw event table after merging overlapping export files;
* ``base``: merged events with identity, action, local time, session sequence
  and organisation columns, raw identifiers removed;
* ``catalog``: the story catalog after soft deletes and Delete-click reconciliation;
* ``enriched``: base events with story columns and the exclusion reason;
* ``published``: the reportable subset of ``enriched``.

Each derived table is written once as Parquet under the session's checkpoint
folder and read back, which cuts lineage (a lost executor recomputes from the
written files, not from the raw exports) and lets every report scan a
pruned, partitioned table instead of re-running the enrichment.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storylens import settings
from storylens.functions.identity import normalize_gpn
from storylens.operators import catalog as cat_ops
from storylens.operators import enrich as ops
from storylens.operators.merge import merge_export_files
from storylens.session import prepare_session, scratch_path

# Columns after the timestamp and label that make the session order total.
SEQUENCE_TIE_BREAK = (
    "source_file", "name", "client_CountryOrRegion", "user_id", "session_id", "CP_GPN",
    "CP_Email", "CP_Link_Type", "CP_PageURL", "CP_ContentType",
)

ENRICHED_COLUMNS = (
    "timestamp", "name", "client_CountryOrRegion", "user_id", "session_id", "label",
    "person_hash", "story_id", "action_type", "timestamp_cet", "session_date", "session_key",
    "event_hour", "event_weekday", "event_weekday_num", *settings.VISITOR_COLUMNS,
    "event_order", "prev_event", "ms_since_prev_event", "time_since_prev_bucket",
    "read_duration_sec", "read_next_action", "read_next_story_id", "story_title",
    "story_status", "story_deleted_date",
)

# Lookup tables a folder may lack; events then keep NULL titles or organisation columns.
OPTIONAL_INPUTS = {
    "story_titles": "ID string, Title string",
    "org_snapshots": "gpn string, snapshot_year int, snapshot_month int, e_mail_address string, "
    "gcrs_division_desc string, gcrs_unit_desc string, gcrs_area_desc string, gcrs_sector_desc string, "
    "gcrs_segment_desc string, gcrs_function_desc string, ou_code string, work_location_country string, "
    "work_location_region string, job_title string, job_family string, management_level string, "
    "cost_center string",
}

_LOCK = threading.RLock()
_CACHE: dict[tuple[str, str, int], "Warehouse"] = {}


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the folder, stored as ``<root>/<name>.parquet``.

    An absent lookup table (see ``OPTIONAL_INPUTS``) reads as an empty one.
    """
    try:
        return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    except AnalysisException as error:
        if name in OPTIONAL_INPUTS and error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], OPTIONAL_INPUTS[name])
        raise


def input_version(spark: SparkSession, root: str) -> int:
    """Changes whenever a file of the folder's tables is added, removed or rewritten."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hash(tuple(sorted(found)))


def materialize(spark: SparkSession, df: DataFrame, label: str,
                partition_by: str | None = None, out_root: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back.

    The table is ``<out_root>/<label>``, which must not exist yet, or a new path
    in the checkpoint folder.
    """
    path = os.path.join(out_root, label) if out_root else scratch_path(spark, label)
    if partition_by:
        # Without a shuffle on the partition column every task writes a file per
        # value it holds (tasks x dates files). Rebalancing hashes rows by the
        # column; adaptive execution then merges small partitions and splits a
        # heavy date, so files stay near the advisory size and no date sits in one task.
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    try:
        back = spark.read.parquet(path)
    except AnalysisException:
        # A partitioned write of no rows leaves no data files to read back.
        return spark.createDataFrame([], df.schema)
    return back.select(*df.columns)


def enrich_base(merged: DataFrame, org: DataFrame) -> DataFrame:
    """Identity, action, local time, session sequence and organisation columns.

    Hashes are long and do not compress, so they are added after the last shuffle.
    """
    ev = merged.withColumns({"label": F.col("CP_Link_label"), "gpn": normalize_gpn(F.col("CP_GPN"))})
    ev = ops.classify_labels(ev)
    ev = ops.add_local_time(ev)
    ev = ops.sequence_events(ev, tie_break=SEQUENCE_TIE_BREAK)
    ev = ops.enrich_org_asof(ev, org)
    return ops.drop_identifiers(ops.add_identity(ev))


class Warehouse:
    """Lazily built, materialised fact tables of one input folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare_session(spark)
        self.root = root
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The session's warehouse for the present content of ``root``, created on first use."""
        key = (spark.sparkContext.applicationId, root, input_version(spark, root))
        with _LOCK:
            wh = _CACHE.get(key)
            if wh is None:
                wh = cls(spark, root)
                _CACHE[key] = wh
        prepare_session(spark)
        return wh

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    def _once(self, name: str, build) -> DataFrame:
        with _LOCK:
            if name not in self._built:
                self._built[name] = build()
            return self._built[name]

    # Raw event table -----------------------------------------------------
    def merged(self) -> DataFrame:
        def build():
            df = merge_export_files(self.table("export_rows"), self.table("export_files"))
            return materialize(self.spark, df, "merged")
        return self._once("merged", build)

    # Enrichment without story columns ---------------------------------------
    def base(self) -> DataFrame:
        def build():
            ev = enrich_base(self.merged(), self.table("org_snapshots"))
            return materialize(self.spark, ev, "base")
        return self._once("base", build)

    # Story catalog ----------------------------------------------------------
    def refreshed_catalog(self) -> DataFrame:
        return cat_ops.refresh_catalog(
            self.table("story_list"), self.table("story_titles"), self.table("org_snapshots")
        )

    def catalog(self) -> DataFrame:
        def build():
            cat = cat_ops.reconcile_deletions(self.refreshed_catalog(), self.base())
            return materialize(self.spark, cat, "catalog")
        return self._once("catalog", build)

    # Enriched and published facts -------------------------------------------
    def enriched(self) -> DataFrame:
        def build():
            # Long and incompressible, and only pseudonymised extracts of the base events show it.
            ev = ops.attach_stories(self.base().drop("CP_Person_Hash"), self.catalog())
            ev = ops.tag_exclusions(ev)
            return materialize(self.spark, ev, "enriched", partition_by="session_date")
        return self._once("enriched", build)

    def published(self) -> DataFrame:
        return self.enriched().filter(F.col("exclusion_reason").isNull())


    # Unique-visitor sketch cells ---------------------------------------------
    def sketch_cells(self) -> DataFrame:
        from storylens.operators import sketches

        def build():
            rows = sketches.sketch_input(self.enriched(), self.catalog())
            return materialize(self.spark, sketches.build_sketch_cells(rows), "sketch-cells")
        return self._once("sketch_cells", build)

    def sketch_rows(self) -> DataFrame:
        """Enriched events that enter the sketches."""
        from storylens.operators import sketches
        return sketches.sketch_input(self.enriched(), self.catalog())
