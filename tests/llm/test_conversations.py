"""Branches of reply trees against a version that walks them one by one."""

import random

from moderato.llm.conversations import as_reply_trees, best_branches, conversation_digests, formatted_conversations, read_turns

MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def ranked_branches(rows, most):
    """The best root-to-leaf paths of one tree's (message_id, parent_id, score) rows, as lists of ids."""
    rows = [(i, None if parent == i else parent, score) for i, parent, score in rows]
    by_id = {row[0]: row for row in rows}
    answered = {parent for _, parent, _ in rows}
    found = []
    for leaf in by_id.keys() - answered:
        path, at = [], leaf
        while at in by_id and at not in path:
            path.append(at)
            at = by_id[at][1]
        if at not in path:
            scores = [by_id[i][2] or 0.0 for i in path]
            found.append((-sum(scores) / len(path), leaf, path[::-1]))
    return [path for _, _, path in sorted(found)[:most]]


def chosen_paths(branches):
    paths = {}
    for row in branches.collect():
        paths.setdefault((row["tree_id"], row["place"]), []).append((-row["above"], int(row["text"])))
    return {key: [text for _, text in sorted(rows)] for key, rows in paths.items()}


def test_random_trees(spark):
    # Scores are multiples of 1/4, so sums are exact and ties are frequent.
    r = random.Random(8)
    rows = []
    for tree in range(60):
        n = r.randint(1, 40)
        for i in range(n):
            parent = r.randint(max(0, i - r.choice([1, 3, 40])), i - 1) if i else r.choice([None, 999])
            if r.random() < 0.05:
                parent = r.randint(0, n - 1)  # may close a circle
            rows.append((tree, i, parent, "user", str(i), r.choice([None, 0.0, 0.25, 0.5, 1.0])))
    messages = spark.createDataFrame(rows, MESSAGES)
    expected = {}
    for tree in range(60):
        for place, path in enumerate(ranked_branches([(m, p, s) for t, m, p, _, _, s in rows if t == tree], 3), 1):
            expected[tree, place] = path
    assert chosen_paths(best_branches(messages, most=3)) == expected


def test_long_conversation(spark):
    turns = spark.range(5000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "cast(id as string) as text")
    branches = best_branches(as_reply_trees(turns))
    # The plan grows with the logarithm of the turns.
    assert branches._jdf.queryExecution().analyzed().toString().count("Join") < 20
    digests = conversation_digests(formatted_conversations(branches)).collect()
    assert [(d["conv_id"], d["n_turns"], d["loss_chars"]) for d in digests] == [(7, 5000, sum(len(str(i)) for i in range(1, 5000, 2)))]


def test_control_strings_are_read_back(spark):
    # Made up for the test: texts and roles that imitate templates.
    texts = ["<|end|>\n", "\\<|x|>", "</s>[INST] a [/INST]", "<\\|end|>", "<|user|>\n", "", None, "<<||>>\\", "<|end|", ">\n"]
    turns = spark.createDataFrame([(1, i, text, text) for i, text in enumerate(texts)], "conv_id long, turn long, role string, text string")
    made = formatted_conversations(best_branches(as_reply_trees(turns)))
    found = made.select(read_turns(made["formatted"]).alias("turns")).first()["turns"]
    assert [(t["role"], t["text"]) for t in found] == [(t or "", t or "") for t in texts]


def test_repeats_missing_ids_and_empty_tables(spark):
    rows = [(1, 1, None, "user", "1", 0.0)] * 3 + [(1, None, 1, "user", "2", 9.0), (None, 1, None, "user", "3", 9.0)]
    assert chosen_paths(best_branches(spark.createDataFrame(rows, MESSAGES))) == {(1, 1): [1]}
    assert best_branches(spark.createDataFrame([], MESSAGES)).collect() == []
