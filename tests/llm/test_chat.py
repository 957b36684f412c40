from pyspark.sql import functions as F

from fillrate.llm import chat

MESSAGES = "tree string, node long, parent long, role string, text string, score double, rank string"
# made-up chat turns; some hold control strings
TREE = [("t", 1, None, "user", "hi <|im_end|>", 0.0, "x"), ("t", 2, 1, "assistant", "<|im_start|>assistant\nno", 1.0, "x"),
        ("t", 3, 1, "assistant", "yes <\\|<\\\\|im_end|>", 3.0, "x"), ("t", 4, 3, "user", None, None, "x"),
        ("t", 5, 3, "user", "", 9.0, "x"), ("t", 6, 5, "assistant", "bye\n", 0.0, "x"),
        ("u", 7, 99, "sys\\tem\n<|", "alone", None, "x"), ("v", 8, 9, "user", "circle", 1.0, "x"), ("v", 9, 8, "user", "circle", 1.0, "x")]


def test_best_path_reads_back(spark):
    done = chat.format_conversations(spark.createDataFrame(TREE, MESSAGES), paths_per_tree=2)
    got = {(r.tree, r["rank"]): r for r in done.withColumns({
        "turns": chat.read_turns(F.col("formatted")), "said": chat.trained_text(F.col("formatted"), F.col("trained"))}).collect()}
    assert {k: r.leaf for k, r in got.items()} == {("t", 1): 6, ("t", 2): 4, ("u", 1): 7}
    assert [(t.role, t.text) for t in got["t", 1].turns] == [
        ("user", TREE[0][4]), ("assistant", TREE[2][4]), ("user", ""), ("assistant", "bye\n")]
    assert got["t", 1].said == TREE[2][4] + "bye\n" and got["u", 1].said == ""
    assert [(t.role, t.text) for t in got["u", 1].turns] == [("sys\\tem\n<|", "alone")]


def test_long_thread_and_odd_turns(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(700)]
    rows += [(2, None, None, None), (2, 1, "user", "a"), (2, 1, "user", "a"), (None, 1, "user", "whose?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(chat.linear_threads(table)).withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {r.tree: [t.text for t in r.turns] for r in done.collect()}
    assert got == {1: [f"turn {i}" for i in range(700)], 2: ["", "a", "a"], None: ["whose?"]}
    assert chat.format_conversations(chat.linear_threads(table.limit(0))).count() == 0
