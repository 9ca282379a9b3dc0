"""Continuous export of story clicks from raw telemetry.

Monitoring sends some events again, at times much later. Every micro-batch therefore
compares its rows with those already stored for the same event days, by a digest of the
whole telemetry row. No memory of past rows is kept in the stream, so events of any age are
told apart, at the cost of reading the digests of the days that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storylens.functions import props
from storylens.functions.identity import person_hash
from storylens.functions.labels import action_type_of, story_id_of
from storylens.session import prepare_session
from storylens.streaming.batches import batch_path, complete_batches, read_batches

CLICK_COLUMNS = (
    "timestamp", "name", "client_CountryOrRegion", "user_id", "session_id", "label", "person_hash", "story_id", "action_type",
)
_CLICKS = ", ".join(f"{name} {'timestamp' if name == 'timestamp' else 'string'}" for name in CLICK_COLUMNS)
_STORED = f"{_CLICKS}, row_key binary, day string"


def story_clicks(raw: DataFrame, site: str) -> DataFrame:
    """Classified clicks on pages of ``site``, with ``row_key``, a digest of the telemetry row.

    Personnel numbers are hashed, and no other property but the label is kept.
    """
    whole_row = F.to_json(F.struct(*(F.col(name).cast("string") for name in raw.columns)), {"ignoreNullFields": "false"})
    clicks = raw.where("name = 'click_event'").select(
        "*", F.unhex(F.sha2(whole_row, 256)).alias("row_key"), props.custom_props(F.col("customDimensions")).alias("_props")
    )
    label = props.member(F.col("_props"), "Link_label")
    return clicks.where(props.member(F.col("_props"), "PageURL").contains(site)).select(
        "timestamp", "name", "client_CountryOrRegion", F.col("user_Id").alias("user_id"), F.col("session_Id").alias("session_id"),
        label.alias("label"), person_hash(props.member(F.col("_props"), "GPN")).alias("person_hash"),
        story_id_of(label).alias("story_id"), action_type_of(label).alias("action_type"), "row_key",
    )


def append_clicks(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, site: str) -> None:
    """Add the clicks of a micro-batch that the store does not hold yet."""
    prepare_session(spark)
    clicks = story_clicks(batch, site).withColumn(
        "day", F.coalesce(F.to_date("timestamp").cast("string"), F.lit("none"))
    ).dropDuplicates(["row_key"])
    earlier = complete_batches(spark, store, "clicks", batch_id)
    if earlier:
        # The driver holds dates only, of which there are few; they limit the folders that are read.
        days = [row["day"] for row in clicks.select("day").distinct().collect()]
        known = read_batches(spark, store, earlier, "clicks", _STORED).where(F.col("day").isin(days)).select("row_key")
        clicks = clicks.join(known, "row_key", "left_anti")
    clicks.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(batch_path(store, batch_id, "clicks"))


def stream_clicks(spark: SparkSession, landing: str, schema: StructType, store: str, checkpoint: str, site: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the export over telemetry files in ``landing``; it processes all available files, then stops."""
    prepare_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing).writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: append_clicks(spark, df, batch_id, store, site))
        .trigger(availableNow=True)
        .start()
    )


def click_table(spark: SparkSession, store: str) -> DataFrame:
    """All clicks of the store."""
    return read_batches(spark, store, complete_batches(spark, store, "clicks"), "clicks", _STORED).select(*CLICK_COLUMNS)
