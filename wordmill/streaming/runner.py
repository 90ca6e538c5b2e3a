"""Running streaming queries: per-query checkpoints, triggers and micro-batch fan-out.

Every query gets its own checkpoint folder, so a restarted query resumes where it stopped
and reads only new input. Sinks written from ``foreachBatch`` are idempotent (the keyed
store skips rows it already holds), so a micro-batch replayed after a failure changes no
result.
"""

from __future__ import annotations

from typing import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, name: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          output_mode: str = "update", processing_time: str | None = None) -> StreamingQuery:
    """Start a named query that hands each micro-batch to ``on_batch``.

    With ``processing_time`` the query fires on that interval until stopped; otherwise it
    processes what is available and stops (``availableNow``)."""
    writer = stream.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(on_batch)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run(stream: DataFrame, name: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "update", processing_time: str | None = None) -> None:
    """Run a query over the input available now and wait for it to finish."""
    query = start(stream, name, checkpoint, on_batch, output_mode, processing_time)
    try:
        if processing_time:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        if processing_time:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One micro-batch computed once and written to several sinks: the batch is persisted
    for the sinks and released afterwards, also when a sink fails."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return on_batch


def transformed(model: Transformer, sink: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Applies a model to each micro-batch before ``sink`` gets it, so that models of any size, which need joins, also serve streams."""
    return lambda batch, batch_id: sink(model.transform(batch), batch_id)


def batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """A sink that reads nothing: each micro-batch has a folder of its own, which a replay replaces."""
    return lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def show_batch(rows: int = 20, truncate: bool = True) -> Callable[[DataFrame, int], None]:
    """The console sink: print the first rows of each micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}")
        batch.show(rows, truncate=truncate)

    return sink


def run_complete_to_folder(aggregate: DataFrame, name: str, out_path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation in complete mode; each micro-batch writes the whole
    result as ``batch=<id>`` under ``out_path``. Returns the latest batch's result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    run(aggregate, name, checkpoint, write, output_mode="complete")
    snapshots = aggregate.sparkSession.read.parquet(out_path)
    last = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == last).drop("batch")
