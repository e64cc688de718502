"""Producer streams: social posts and encyclopedia edits published as buzz events.

Each reads its feed as a stream, applies the same matching as the batch
producers and publishes matched events on the buzz topic, where the landing reads them.  The title
lookup (watchlist or catalog) is taken once when the stream starts.  Every
micro-batch is one publish named after its feed and batch id, and writes its
scanned and matched counts beside, so replays after a restart never repeat a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators import buzz
from marquee.sources import records as rec
from marquee.sources.schemas import STREAM_RECORDS
from marquee.streaming.landing import batch_folder
from marquee.streaming.transport import publish, read_topic, read_topic_batch


def _start(stream: DataFrame, each, checkpoint: str, drain: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(
        processingTime="10 seconds")
    query = writer.start()
    if drain:
        query.awaitTermination()
    return query


def _write_outputs(records: DataFrame, scanned: DataFrame, matched: int | None, feed: str,
                   out_dir: str, counts_dir: str, batch_id: int) -> None:
    publish(records, out_dir, rec.BUZZ_TOPIC, run=f"{feed}-{batch_id:09d}")
    (scanned.agg(F.count(F.lit(1)).alias("scanned"))
     .withColumn("matched", F.lit(matched).cast("bigint"))
     .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").parquet(batch_folder(counts_dir, batch_id)))


def social_buzz_stream(spark: SparkSession, topic_dir: str, stg_movies: DataFrame,
                       out_dir: str, counts_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, drain: bool = True,
                       kafka_servers: str | None = None) -> StreamingQuery:
    """Matches firehose posts to the watchlist and publishes matches as buzz records."""
    watchlist = buzz.title_watchlist(stg_movies).cache()
    stream = read_topic(spark, topic_dir, rec.SOCIAL_TOPIC, files_per_batch, kafka_servers)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            mentions = buzz.match_mentions(rec.social_posts(batch), watchlist).cache()
            out = buzz.buzz_records(mentions=mentions)
            _write_outputs(out, rec.post_messages(batch), mentions.count(), "social", out_dir,
                           counts_dir, batch_id)
            mentions.unpersist()
        finally:
            batch.unpersist()

    return _start(stream, each, checkpoint, drain)


def wiki_buzz_stream(spark: SparkSession, topic_dir: str, stg_movies: DataFrame,
                     out_dir: str, counts_dir: str, checkpoint: str,
                     files_per_batch: int | None = None, drain: bool = True,
                     kafka_servers: str | None = None) -> StreamingQuery:
    """Matches film page edits to catalog films and publishes them as buzz records."""
    catalog = buzz.catalog_titles(stg_movies).cache()
    stream = read_topic(spark, topic_dir, rec.WIKI_TOPIC, files_per_batch, kafka_servers)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            events = buzz.wiki_edit_events(batch, stg_movies, catalog=catalog).cache()
            out = buzz.buzz_records(wiki_events=events)
            _write_outputs(out, rec.wiki_changes(batch), events.count(), "wiki", out_dir,
                           counts_dir, batch_id)
            events.unpersist()
        finally:
            batch.unpersist()

    return _start(stream, each, checkpoint, drain)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """Keys and values published on a topic folder so far, as text."""
    records = read_topic_batch(spark, out_dir)
    if records is None:
        records = spark.createDataFrame([], STREAM_RECORDS)
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"))
