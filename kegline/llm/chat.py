"""Chat transcripts from reply trees.

A tree of messages holds several conversations, one for each leaf. Self-joins
that double their reach with every step give each message's path to the root
and its score; the best leaf of each tree is chosen, and the same jumps, taken
back from the longest to the shortest, fetch the messages on its path. These
become one text in a template that marks turns, in which control strings inside
messages are escaped reversibly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kegline.llm.text import bound
from kegline.sources.lake import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escape_text(text: Column) -> Column:
    """No ``<|`` is left: one backslash more goes between the two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for plain, escaped in (("\\", "\\s"), ("\n", "\\n"), ("|", "\\p")):
        role = F.replace(role, F.lit(plain), F.lit(escaped))
    return role


def _unescape_role(role: Column) -> Column:
    for plain, escaped in (("\n", "\\n"), ("|", "\\p"), ("\\", "\\s")):
        role = F.replace(role, F.lit(escaped), F.lit(plain))
    return role


def linear_replies(turns: DataFrame) -> DataFrame:
    """Conversations stored turn by turn as reply trees without branches.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; each row answers the
    one before it. Rows without a turn come first, rows of one turn in order of
    role and text."""
    order = Window.partitionBy("conv_id").orderBy(*(F.col(c).asc_nulls_first() for c in ("turn", "role", "text")))
    place = F.row_number().over(order)
    return turns.select(
        "conv_id", place.alias("message_id"), F.when(place > 1, place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score")
    )


def best_paths(messages: DataFrame) -> DataFrame:
    """The messages (conv_id, root_id, depth, role, text) from root to leaf of each tree's best branch.

    The branch with the highest mean score wins, then the longest, then that of
    the greatest leaf id; a NULL score counts as 0. A message whose parent is
    missing is a root, so a conversation may have several trees. Messages that answer each other in a circle, and answers
    to them, belong to no branch, nor do rows without conv_id or message_id. Of rows
    that repeat a message_id one counts."""
    same = ["conv_id", "message_id"]
    messages = stored(messages.where("conv_id is not null and message_id is not null").dropDuplicates(same), "chat")
    there = messages.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("there"))
    jump = messages.select(*same, "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")).join(there, ["conv_id", "parent_id"], "left")
    jump = jump.select(*same, F.when(F.col("there"), F.col("parent_id")).alias("up"), "score", F.lit(1).cast("long").alias("depth"))
    jump = jump.withColumn("root_id", F.coalesce("up", "message_id"))  # as far up as the jumps have come
    rows, jumps = messages.count(), []
    while True:
        jump = stored(jump, "chat")
        jumps.append(jump)
        if 1 << len(jumps) > 2 * rows or jump.where("up is not null").isEmpty():
            break
        above = jump.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further"), F.col("root_id").alias("top"))
        jump = jump.join(above, ["conv_id", "up"], "left").select(
            *same, F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
            (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"), F.coalesce("top", "root_id").alias("root_id"),
        )
    answered = messages.select("conv_id", F.col("parent_id").alias("message_id")).where("message_id is not null")
    leaves = jumps[-1].where("up is null").join(answered, same, "left_anti")
    rank = F.struct((F.col("score") / F.col("depth")).alias("mean"), "depth", "message_id")
    path = leaves.groupBy("conv_id", "root_id").agg(F.max(rank).alias("best")).select("conv_id", "best.message_id")
    for jump in reversed(jumps[:-1]):
        further = path.join(jump.where("up is not null"), same).select("conv_id", F.col("up").alias("message_id"))
        path = stored(path.union(further), "chat")
    placed = path.join(jumps[-1].select(*same, "root_id", "depth"), same)
    return placed.join(messages.select(*same, "role", "text"), same).select("conv_id", "root_id", "depth", "role", "text")


def format_chats(path: DataFrame) -> DataFrame:
    """One text per tree of a conversation with the parts to learn.

    ``path`` is what ``best_paths`` returns; a NULL role or text counts as empty.
    Returns conv_id, root_id, formatted and loss_spans: start (from 1) and length, in
    characters, of each assistant's text within ``formatted``."""
    head = F.concat(F.lit(START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = path.select(
        "conv_id", "root_id", "depth", F.col("role").eqNullSafe("assistant").alias("learn"), head.alias("head"),
        escape_text(F.coalesce("text", F.lit(""))).alias("body"),
    )
    size = F.length("head") + F.length("body") + len(END)
    before = Window.partitionBy("conv_id", "root_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head") + 1)
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("text"), "learn", F.col("start").cast("int").alias("start"), F.length("body").alias("length"))
    chats = turns.groupBy("conv_id", "root_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select(
        "conv_id", "root_id", F.array_join(F.col("turns.text"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"], t["length"])).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted chat, as they were."""
    parts = F.split(formatted, r"<\|im_end\|>\n")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(
            _unescape_role(F.substr(role, F.lit(len(START) + 1))).alias("role"),
            unescape_text(F.substr(part, F.length(role) + 2)).alias("text"),
        )

    return bound(parts, lambda p: F.transform(F.slice(p, 1, F.size(p) - 1), turn))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text to learn, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape_text(F.substr(formatted, s["start"], s["length"]))), "")
