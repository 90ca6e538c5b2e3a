"""Tool calls of conversations: linked with their results, ordered, checked and serialised."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.json_check import check_arguments
from wordmill.llm.tables import materialise

_KEPT = ["conv_id", "call_id", "depth", "turn", "name", "status", "copies"]


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("call_id", "name", "arguments", "result", "schema"))
        found = [check_arguments(*row) for row in zip(*columns, strict=True)]
        yield batch.select(_KEPT).append_column("errors", pa.array([e for _, e in found], pa.list_(pa.string()))).append_column(
            "record", pa.array([r for r, _ in found], pa.string()))


def call_depths(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth)``: how many calls must end before each one; null within a cycle.

    Every round doubles the distance to the known ancestor, so a chain of a million calls takes
    twenty rounds, and no conversation is gathered in one task.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("there"))
    state = (calls.select("conv_id", "call_id", "after").join(known, ["conv_id", "after"], "left")
             .select("conv_id", "call_id", F.when(F.col("there"), F.col("after")).alias("up"))
             .withColumn("depth", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long")))
    state, rounds = materialise(state, "call-depths"), 0
    limit = max(state.count(), 1).bit_length() + 1
    while rounds < limit and not state.where("up is not null").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = materialise(state.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-depths")
        rounds += 1
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _waits(asked: DataFrame) -> DataFrame:
    """``(conv_id, call_id, after)`` of numbered calls, both ids with their number.

    A call waits for the use of an id that is the latest at its turn, or for the first if all come later.
    """
    node = F.struct("call_id", "use").alias("node")
    uses = asked.select("conv_id", F.col("call_id").alias("id"), "turn", F.lit(True).alias("asked"), node)
    waiting = asked.where("after is not null").select("conv_id", F.col("after").alias("id"), "turn", F.lit(False).alias("asked"), node)
    until = Window.partitionBy("conv_id", "id").orderBy("turn", F.desc("asked")).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.when(F.col("id") == F.col("node.call_id"), F.col("node.use") - 1).otherwise(F.sum(F.col("asked").cast("long")).over(until))
    after = F.struct(F.col("id").alias("call_id"), F.greatest(latest, F.lit(1)).alias("use"))
    found = uses.unionByName(waiting).withColumn("after", after).where("not asked")
    free = asked.where("after is null").select("conv_id", node.alias("call_id"), F.lit(None).cast(found.schema["after"].dataType).alias("after"))
    return found.select("conv_id", F.col("node").alias("call_id"), "after").unionByName(free)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Join calls with their results and write each as one canonical JSON record.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``after`` (the call whose result it waits for, or
    null), ``name``, ``arguments`` (JSON). ``results``: ``conv_id``, ``turn``, ``call_id``, ``content``.
    ``schemas``: ``name`` and ``schema`` (JSON schema of the arguments). Returns ``conv_id``,
    ``call_id``, ``depth``, ``turn``, ``name``, ``status``, ``copies``, ``errors`` and ``record``, sorted by
    conversation and then topologically: by depth, turn and id.

    Every call has a row, and so has every result that no call took. ``status`` is ``linked``,
    ``unanswered`` (no result), ``cyclic`` (the call waits for itself), ``orphan`` (a result without a
    call), ``repeated`` (a further result for the same call) or ``unnamed`` (no conversation or call
    id, so that nothing can be linked). Where a conversation uses an id again, a result belongs to the latest
    use at its turn. Rows equal in all these columns are one row, counted in ``copies``. Of schemas that repeat a
    name the first in the alphabet counts. Null arguments are an empty object. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    said = calls.select(*key, "turn", "after", "name", "arguments", F.lit(True).alias("asked")).unionByName(
        results.select(*key, "turn", F.col("content").alias("result"), F.lit(False).alias("asked")), allowMissingColumns=True)
    rows = said.groupBy(*said.columns).agg(F.count("*").alias("copies"))
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    order = Window.partitionBy(*key).orderBy("turn", F.desc("asked"), "after", "name", "arguments", "result")
    use = F.sum(F.col("asked").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    events = materialise(rows.where(named).withColumn("use", use), "tool-events")

    asked = events.where("asked").drop("result")
    depths = call_depths(_waits(asked)).select("conv_id", "call_id.*", "depth")
    called = asked.join(depths, [*key, "use"])
    # A result before the first use of its id answers that use if nothing later does.
    nth = F.row_number().over(Window.partitionBy(*key, "use").orderBy("early", "turn", "result"))
    answers = (events.where("not asked").withColumn("early", F.col("use") == 0).withColumn("use", F.greatest("use", F.lit(1)))
               .withColumn("nth", nth).select(*key, "use", "turn", "result", "copies", "nth"))
    given = answers.where("nth = 1").select(*key, "use", F.col("turn").alias("answered"), "result", F.col("copies").alias("given"))
    status = (F.when(F.col("asked").isNull(), "orphan").when(F.col("depth").isNull(), "cyclic")
              .when(F.col("given").isNull(), "unanswered").otherwise("linked"))
    linked = called.join(given, [*key, "use"], "full").select(
        *key, "depth", F.when(F.col("asked"), F.col("turn")).otherwise(F.col("answered")).alias("turn"), "name", "arguments", "result",
        F.coalesce("copies", "given").alias("copies"), status.alias("status"))
    further = answers.where("nth > 1").drop("use", "nth").withColumn("status", F.lit("repeated"))
    unnamed = rows.where(~named).drop("asked", "after").withColumn("status", F.lit("unnamed"))
    whole = linked.unionByName(further, allowMissingColumns=True).unionByName(unnamed, allowMissingColumns=True)

    tools = schemas.groupBy("name").agg(F.min("schema").alias("schema"))
    checked = whole.join(tools, "name", "left").select(*_KEPT, "arguments", "result", "schema")
    kept = checked.select(*_KEPT).schema
    records = checked.mapInArrow(_records, kept.add("errors", T.ArrayType(T.StringType())).add("record", T.StringType()))
    return records.orderBy("conv_id", F.col("depth").asc_nulls_last(), "turn", "call_id")
