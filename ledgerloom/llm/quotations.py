"""Reconstruct conversations from messages that quote each other, using only DataFrame functions.

Each passage of a message is hashed at every quote level. A quoted passage is joined to the earliest
message in the thread that contains it as unquoted text, and the most directly quoted message
becomes the parent. Pointer jumping then finds the root and depth of every message.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import sanitize_text
from ledgerloom.llm.joins import checkpoint_and_broadcast_if_small
from ledgerloom.llm.quoted_text import (
    group_passages_by_level,
    extract_unquoted_text,
    split_lines,
    drop_attributions,
)
from ledgerloom.operators.balancing import salted_join
from ledgerloom.sources.scratch import checkpoint, checkpoint_with_metrics, stage

_MESSAGE_COLUMNS = ["thread_id", "message_id", "sent_at", "role", "text"]
_ID_BYTES = 16


def link_quotations(messages: DataFrame) -> DataFrame:
    """Convert flat threads to conversations: one row per message, quotes stripped from ``text``.

    The input has ``thread_id``, ``message_id``, ``sent_at`` (any sortable type), ``role`` and
    ``text``. Quotes are matched within a thread. The result adds:

    - ``parent_id``: the earlier message this one replies to, or null if it quotes none. The parent
      is chosen at the lowest quote level with a match, returned as ``quote_level``. Within that
      level, prefer a message quoted in full along with its own quote, then the one with the most
      quoted text, then the latest.
    - ``conversation_id`` and ``depth``: the id of the root message of the parent chain, and the
      distance to it.
    - ``turn``: the zero-based position in the conversation, ordered by depth, time and id. A reply
      always follows its parent.

    Text is never truncated. Null text is treated as empty, and quote-only messages are kept with
    empty text. Null thread ids form a separate thread, and null times and ids sort first.
    Identical rows are deduplicated, and empty input returns an empty result.
    """
    parsed = stage(_parse_messages(messages))
    parent_links = checkpoint(_find_parents(parsed))
    nodes = parsed.select("node", "stamp").join(
        _find_roots(parent_links), "node", "left"
    )
    nodes = nodes.withColumns(
        {"root": F.coalesce("root", "node"), "depth": F.zeroifnull("depth")}
    )
    turns = _assign_message_positions(nodes)
    return (
        parsed.join(turns, "node")
        .join(parent_links, "node", "left")
        .select(
            "thread_id",
            "conversation_id",
            "turn",
            "message_id",
            "parent_id",
            "depth",
            "quote_level",
            "role",
            "text",
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and add a ``node`` id, a ``stamp`` sort key and hashed passages."""
    node_id = F.unhex(
        F.md5(
            F.to_json(
                F.struct(*[F.col(name).cast("string") for name in _MESSAGE_COLUMNS])
            )
        )
    )
    return (
        messages.select(*_MESSAGE_COLUMNS[:-1], sanitize_text())
        .distinct()
        .withColumns({"node": node_id, "lines": split_lines(F.col("text"))})
        .withColumn("lines", drop_attributions(F.col("lines")))
        .withColumns(
            {
                "text": extract_unquoted_text(F.col("lines")),
                "layers": group_passages_by_level(F.col("lines")),
            }
        )
        .withColumn("stamp", F.struct("sent_at", "message_id", "node"))
        .withColumn("passages", _hash_passages(F.col("layers")))
        .drop("lines", "layers")
    )


def _hash_passages(level_groups: Column) -> Column:
    """Return ``level``, ``hash`` and ``length`` for each passage and for the ``whole`` message.

    A whole-message hash covers two adjacent quote levels, so messages with identical text, such as
    "Yes.", are distinguished by what they reply to.
    """

    def hash_passage(
        level: Column, content: Column, length: Column, is_whole: bool
    ) -> Column:
        content_hash = F.xxhash64("thread_id", F.lit(is_whole), content).alias("hash")
        ranking_fields = length.alias("length"), F.lit(is_whole).alias("whole")
        return F.struct(level.alias("level"), content_hash, *ranking_fields)

    def get_level_text(level: int) -> Column:
        matching_groups = F.filter(level_groups, lambda group: group["level"] == level)
        return F.array_join(F.flatten(matching_groups["passages"]), "")

    def hash_sentences(group: Column) -> Column:
        sentences = F.array_distinct(group["passages"])
        return F.transform(
            sentences, lambda s: hash_passage(group["level"], s, F.length(s), False)
        )

    message_hashes = [
        F.when(
            get_level_text(level) != "",
            hash_passage(
                F.lit(level),
                F.array(get_level_text(level), get_level_text(level + 1)),
                F.lit(0),
                True,
            ),
        )
        for level in (0, 1)
    ]
    return F.concat(
        F.flatten(F.transform(level_groups, hash_sentences)),
        F.array_compact(F.array(*message_hashes)),
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    thread_key = F.xxhash64("thread_id").alias("thread")
    passages = parsed.select(thread_key, "stamp", F.inline("passages"))
    originals = passages.filter("level = 0").groupBy("thread", "hash")
    originals = originals.agg(F.min("stamp").alias("original"))
    candidates = (
        salted_join(passages.filter("level > 0"), originals, ["thread", "hash"])
        .filter(F.col("original") < F.col("stamp"))
        .groupBy(F.col("stamp.node").alias("node"), "original", "level")
        .agg(F.bool_or("whole").alias("whole"), F.sum("length").alias("length"))
    )
    best = F.max(
        F.struct((-F.col("level")).alias("directness"), "whole", "length", "original")
    )
    return (
        candidates.groupBy("node")
        .agg(best.alias("best"))
        .select(
            "node",
            F.col("best.original.node").alias("parent"),
            F.col("best.original.message_id").alias("parent_id"),
            (-F.col("best.directness")).alias("quote_level"),
        )
    )


def _find_roots(links: DataFrame) -> DataFrame:
    """Find each reply's ``root`` and ``depth`` by pointer jumping, doubling the distance per pass.

    Parents precede replies, so there are no cycles. If a depth fails to double, its root is found.
    """
    resolved_dfs = []
    active = links.select(
        "node", F.col("parent").alias("root"), F.lit(1).alias("depth")
    )
    max_depth = 1
    while True:
        pointers = reduce(DataFrame.union, resolved_dfs, active).toDF(
            "root", "further", "steps"
        )
        updated = active.join(pointers, "root", "left").select(
            "node",
            F.coalesce("further", "root").alias("root"),
            (F.col("depth") + F.zeroifnull("steps")).cast("bigint").alias("depth"),
        )
        max_depth *= 2
        is_active = F.col("depth") == max_depth
        updated, metrics = checkpoint_with_metrics(
            updated, moving=F.count_if(is_active)
        )
        resolved_dfs.append(updated.filter(~is_active))
        active = updated.filter(is_active)
        if not metrics["moving"]:
            return reduce(DataFrame.union, resolved_dfs)


def _assign_message_positions(messages: DataFrame) -> DataFrame:
    """Assign turn numbers without requiring a whole conversation to fit in one task.

    After a range sort, each conversation occupies contiguous rows in consecutive partitions.
    """
    ordered = messages.sort("root", "depth", "stamp").withColumns(
        {"partition": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    )
    ordered = checkpoint(ordered)
    running_window = Window.partitionBy("root").orderBy("partition")
    root_message_id = F.max(F.when(F.col("depth") == 0, F.col("stamp.message_id")))
    offsets = (
        ordered.groupBy("root", "partition")
        .agg(
            F.max("row").alias("last"),
            F.count("*").alias("rows"),
            root_message_id.alias("opener"),
        )
        .select(
            "root",
            "partition",
            (F.sum("rows").over(running_window) - 1 - F.col("last")).alias("shift"),
            F.first("opener").over(running_window).alias("conversation_id"),
        )
    )
    turn = (F.col("row") + F.col("shift")).alias("turn")
    joined = ordered.join(
        checkpoint_and_broadcast_if_small(offsets, _ID_BYTES), ["root", "partition"]
    )
    return joined.select("node", "conversation_id", "depth", turn)
