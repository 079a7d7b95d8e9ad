"""Chat formatting of reply trees.

Messages point to the message they answer.  Repeated self-joins of doubling
reach find how deep every message lies and what its branch scores; the best
branches of each tree are chosen, their root-to-leaf paths are listed by the
same jumps taken backwards, and each path is formatted as one conversation.
A branch of n messages takes log2(n) joins, and only ids travel through them.

Messages have ``tree_id``, ``node_id`` (unique in its tree), ``parent_id``,
``role``, ``text`` and ``score``.  A missing score counts 0, a missing role or
text is empty; messages without ``tree_id`` form one tree.  A message whose parent is missing or unknown starts a tree of
its own; messages in a circle of replies, or below one, belong to no path.

Template.  A turn is ``[INST]text[/INST]`` for a user, ``<s>text</s>`` for an
assistant and ``[ROLE]role[TEXT]text[/ROLE]`` for anybody else.  A control
string inside a text gets a backslash after its first character, and a
backslash is doubled, so no text can end a turn or start one, and the exact
text can be read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.storage import Workspace

_CONTROL = r"\[(?=/?(?:INST|ROLE)\]|TEXT\])|<(?=/?s>)"
_TURN = r"(?s)(\[INST\]|<s>|\[ROLE\])(.*?)(?:\[/INST\]|</s>|\[/ROLE\])"


def escape(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """The exact text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _segments(role: Column, text: Column) -> Column:
    """A turn as pieces of output; only an assistant's text is to be learnt."""
    def piece(value: Column, loss: bool) -> Column:
        return F.struct(value.alias("text"), F.lit(loss).alias("loss"))

    return (F.when(role == "user", F.array(piece(F.concat(F.lit("[INST]"), escape(text), F.lit("[/INST]")), False)))
            .when(role == "assistant", F.array(piece(F.lit("<s>"), False), piece(escape(text), True),
                                               piece(F.lit("</s>"), False)))
            .otherwise(F.array(piece(F.concat(F.lit("[ROLE]"), escape(role), F.lit("[TEXT]"), escape(text),
                                              F.lit("[/ROLE]")), False))))


def chosen_paths(messages: DataFrame, branches: int, work: Workspace) -> DataFrame:
    """The best ``branches`` root-to-leaf paths of each tree: ``tree_id``,
    ``leaf_id``, ``branch`` (1 is best), ``node_id`` and ``up`` (steps from the
    leaf).  A branch ranks by its total score, then by its smaller leaf."""
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)
                                                                         ).alias("score"))
    parents = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("known"))
    # up_id: the ancestor 2**level steps up, null beyond the root; total: scores from here up to below it
    levels, n_open = [work.save(nodes.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("known"), F.col("parent_id")).alias("up_id"), F.col("score").alias("total")),
        "jump-0")], None
    while True:
        rooted = reduce(DataFrame.union, [t.where(F.col("up_id").isNull()) for t in levels])
        below = levels[-1].where(F.col("up_id").isNotNull())
        left = below.count()
        if left == 0 or left == n_open:      # all at their root, or only circles are left
            break
        n_open = left
        above = rooted.union(below).select("tree_id", F.col("node_id").alias("up_id"), F.col("up_id").alias("next_id"),
                                           F.col("total").alias("more"))
        levels.append(work.save(below.join(above, ["tree_id", "up_id"]).select(
            "tree_id", "node_id", F.col("next_id").alias("up_id"), (F.col("total") + F.col("more")).alias("total")),
            f"jump-{len(levels)}"))
    answered = nodes.where(F.col("parent_id").isNotNull()).select("tree_id", F.col("parent_id").alias("node_id"))
    best_first = Window.partitionBy("tree_id").orderBy(F.desc("total"), "node_id")
    leaves = (rooted.join(answered.distinct(), ["tree_id", "node_id"], "left_anti")
              .withColumn("branch", F.row_number().over(best_first)).where(F.col("branch") <= branches))
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "branch", "node_id", F.lit(0).alias("up"))
    for k in range(len(levels) - 2, -1, -1):     # nobody chosen has an ancestor at the last level
        step = levels[k].where(F.col("up_id").isNotNull()).select("tree_id", "node_id", "up_id")
        higher = paths.join(step, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", "branch", F.col("up_id").alias("node_id"), (F.col("up") + 2 ** k).alias("up"))
        paths = work.save(paths.union(higher), f"paths-{k}")
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree_id``, ``branch``, ``leaf_id``,
    ``formatted`` and ``segments``, the same string in pieces, each flagged
    whether it bears loss."""
    work = Workspace(messages.sparkSession, "reply-trees")
    messages = messages.withColumn("tree_id", F.struct("tree_id"))      # joins match it also when the id is missing
    paths = chosen_paths(messages, branches, work)
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = messages.select("tree_id", "node_id", _segments(role, text).alias("turn"))
    joined = paths.join(turns, ["tree_id", "node_id"]).groupBy("tree_id", "branch", "leaf_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: t["turn"]))
    return joined.select("tree_id.tree_id", "branch", "leaf_id", F.array_join(F.transform(segments, lambda s: s["text"]), ""
                                                                      ).alias("formatted"), segments.alias("segments"))


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation: array of (``role``, ``text``)."""
    def turn(found: Column) -> Column:
        body = F.regexp_replace(found, r"(?s)^(?:\[INST\]|<s>|\[ROLE\])|(?:\[/INST\]|</s>|\[/ROLE\])$", "")
        other = found.startswith("[ROLE]")
        role = F.when(other, unescape(F.substring_index(body, "[TEXT]", 1))).when(
            found.startswith("[INST]"), F.lit("user")).otherwise(F.lit("assistant"))
        text = F.when(other, F.regexp_replace(body, r"(?s)^.*?\[TEXT\]", "")).otherwise(body)
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def threads(conversations: DataFrame) -> DataFrame:
    """Messages of a table of turns (``conv_id``, ``turn``, ``role``, ``text``):
    every turn answers the one before it.  Rows that share a turn follow each
    other by role and text; rows without a turn come first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node_id"))
    return numbered.select(F.col("conv_id").alias("tree_id"), "node_id",
                           F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"), "role", "text",
                           F.lit(0.0).alias("score"))


def conversation_digest(conversations: DataFrame) -> DataFrame:
    """Format every conversation, store the result and describe what was read
    back: turns, text under loss and length."""
    out = Workspace(conversations.sparkSession, "formatted-chats").save(format_reply_trees(threads(conversations)), "chats")
    turns = read_turns(F.col("formatted"))
    learnt = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return out.select(F.col("tree_id").alias("conv_id"), turns.alias("turns"), learnt.alias("learnt"), "formatted").select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
