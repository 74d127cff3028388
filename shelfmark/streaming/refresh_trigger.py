"""Start the scheduled full refresh from file arrival.

The warehouse is refreshed whole, not incrementally: a refresh rebuilds
every table from the complete raw inputs.  This module only decides *when*
to run it.  A file stream watches the folder of one raw dump; each
micro-batch that brings new files runs ``refresh_warehouse`` over the whole
source folder.  The stream's checkpoint remembers which files were seen, so
a restarted trigger does not refresh twice for the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.plans.refresh import refresh_warehouse
from shelfmark.sources.raw import PUBLICATION_COLUMNS, _string_schema, table_path


def refresh_on_arrival(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint_location: str,
    watched_table: str = "conference_papers",
    available_now: bool = True,
) -> StreamingQuery:
    """Run the full refresh whenever new files land in ``watched_table``.

    ``available_now`` processes what is present and stops (for schedulers);
    otherwise the stream keeps watching.
    """
    venue = "booktitle" if watched_table == "conference_papers" else "journal"
    schema = _string_schema([c.format(venue=venue) for c in PUBLICATION_COLUMNS])
    arrivals = spark.readStream.schema(schema).parquet(table_path(source_dir, watched_table))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        refresh_warehouse(batch.sparkSession, source_dir, root)

    writer = arrivals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()
