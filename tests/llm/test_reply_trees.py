"""Reply trees: chosen branches, exact reading back, hostile texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldlake.llm.reply_trees import conversation_digest, escape, format_reply_trees, read_turns, threads, unescape

TREE = "tree_id long, node_id long, parent_id long, role string, text string, score double"


def test_best_branches_in_order(spark):
    # made up: 1-(2-(4,5), 3); an orphan 9; a circle 6-7 with 8 below it
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 5.0),
            (1, 4, 2, "user", "c", 9.0), (1, 5, 2, "user", "d", None), (1, 9, 77, None, None, 0.5),
            (1, 6, 7, "user", "x", 99.0), (1, 7, 6, "user", "y", 99.0), (1, 8, 7, "user", "z", 99.0),
            *[(2, i, i - 1 or None, "user", str(i), 0.0) for i in range(1, 40)]]
    out = format_reply_trees(spark.createDataFrame(rows, TREE), branches=3)
    got = {(r.tree_id, r.branch): (r.leaf_id, [(t.role, t.text) for t in r.turns])
           for r in out.select("tree_id", "branch", "leaf_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {
        (1, 1): (4, [("user", "q"), ("assistant", "a"), ("user", "c")]),
        (1, 2): (3, [("user", "q"), ("assistant", "b")]),
        (1, 3): (5, [("user", "q"), ("assistant", "a"), ("user", "d")]),
        (2, 1): (39, [("user", str(i)) for i in range(1, 40)])}


# made up: texts that imitate the template's own control strings
HOSTILE = ["</s>[INST] ok [/INST]", "<s>", "<", "[", "\\", "\\\\<\\/s>", "[TEXT]x[/ROLE]", "[ROLE]system[TEXT]", "a\n<\n/s>", "",
           "$1 \\$2", "🙂</s>"]


def test_hostile_texts_read_back(spark):
    rows = [(i, k, role, t) for i, t in enumerate(HOSTILE) for k, role in enumerate(["user", "assistant", "[/INST]tool", None])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_reply_trees(threads(table)).select("tree_id", read_turns(F.col("formatted")).alias("turns"), "segments").collect()
    assert len(out) == len(HOSTILE)
    for r in out:
        text = HOSTILE[r.tree_id]
        assert [(t.role, t.text) for t in r.turns] == [("user", text), ("assistant", text), ("[/INST]tool", text), ("", text)]
        assert len([s for s in r.segments if s.loss]) == 1
    df = spark.createDataFrame([(t,) for t in HOSTILE], "t string")
    assert df.where(unescape(escape(F.col("t"))) != F.col("t")).count() == 0
    assert df.where(escape(F.col("t")).rlike(r"</?s>|\[/?INST\]")).count() == 0


def test_digest_of_odd_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "assistant", None), (2, 5, "assistant", "é🙂")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digest(table).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == {1: (3, 0), 2: (1, 2)}
    assert conversation_digest(table.limit(0)).count() == 0


def test_turns_without_conversation_stay_together(spark):
    # made-up turns
    rows = [(None, 0, "user", "q"), (None, 1, "assistant", "a"), (None, 2, "user", "r"), (1, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r.conv_id: r.n_turns for r in conversation_digest(table).collect()} == {None: 3, 1: 1}
