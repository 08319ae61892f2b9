"""Training conversations from trees of replies.

Every message may have several replies, so a tree holds as many conversations as
it has messages without a reply. Self-joins link each message to the ones 1, 2, 4
and so on above it; with these, a branch of any length is scored and written out in
a few joins. The best branches of a tree are formatted, one conversation each.

In a formatted conversation every turn has its role in front and an end mark
behind. Control strings inside texts get a backslash that reading back removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moderato.llm.storage import stored

TURN_END = "<|end|>\n"
#: Control strings of common templates: <|, |>, <s>, </s>, [INST] and [/INST].
_REST = r"\\*(\||>|/?s>|/?INST\])"
_OPENED, _ESCAPED = rf"([<\[|])(?={_REST})", rf"([<\[|])\\(?={_REST})"
#: Turns of these roles are what a model learns to write.
LEARNED_ROLES = ("assistant",)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _OPENED, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1")


def as_reply_trees(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees in which every turn replies to the one before.

    Takes conv_id, turn, role and text. Equal turns are put in order by role, then
    text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).select(
        "tree_id",
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def _jumps(messages: DataFrame) -> list[DataFrame]:
    """For each k the messages that have another 2^k above them: tree_id, message_id,
    above, and the scores of the messages from there down to it, its own excluded."""
    scored = messages.select("tree_id", F.col("message_id").alias("above"), F.coalesce("score", F.lit(0.0)).cast("double").alias("gain"))
    parents = messages.select("tree_id", "message_id", F.col("parent_id").alias("above"))
    largest = messages.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    levels, level = [], stored(parents.join(scored, ["tree_id", "above"]), "replies_1")
    # Only messages on a circle of replies have as many above them as their tree has messages.
    while 2 ** len(levels) <= largest and not level.isEmpty():
        levels.append(level)
        upper = level.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("top"), F.col("gain").alias("more"))
        joined = level.join(upper, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("top").alias("above"), (F.col("gain") + F.col("more")).alias("gain")
        )
        level = stored(joined, f"replies_{2 ** len(levels)}")
    return levels


def best_branches(messages: DataFrame, most: int = 1) -> DataFrame:
    """The ``most`` highest branches of each tree by their average score.

    Takes tree_id, message_id, parent_id, role, text and score. Returns tree_id,
    leaf_id, place (1 for the best), above (how many messages up from the leaf),
    role and text. Ties go to the smaller leaf_id. A null score counts as 0. A
    message whose parent is null, missing or itself starts a branch; messages on or
    below a longer circle of replies have no start and are left out, and so are rows without
    tree_id or message_id. Of rows that repeat a message the smallest counts.
    """
    columns = ["parent_id", "role", "text", "score"]
    known = messages.dropna(subset=["tree_id", "message_id"]).groupBy("tree_id", "message_id")
    messages = stored(known.agg(F.min(F.struct(*columns)).alias("m")).select("tree_id", "message_id", "m.*"), "messages")
    messages = messages.withColumn("parent_id", F.nullif("parent_id", "message_id"))
    levels = _jumps(messages)
    answered = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    leaves = messages.join(answered, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), F.col("message_id").alias("top"), F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("n")
    )
    for k in reversed(range(len(levels))):
        jump = levels[k].select("tree_id", F.col("message_id").alias("top"), "above", "gain")
        leaves = leaves.join(jump, ["tree_id", "top"], "left").select(
            "tree_id",
            "leaf_id",
            F.coalesce("above", "top").alias("top"),
            (F.col("total") + F.coalesce("gain", F.lit(0.0))).alias("total"),
            (F.col("n") + F.when(F.col("above").isNotNull(), 2**k).otherwise(0)).alias("n"),
        )
    if levels:
        leaves = leaves.join(levels[0].select("tree_id", F.col("message_id").alias("top")), ["tree_id", "top"], "left_anti")
    place = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("n")), "leaf_id"))
    chosen = leaves.withColumn("place", place).filter(F.col("place") <= most)
    path = stored(chosen.select("tree_id", "leaf_id", "place", F.col("leaf_id").alias("message_id"), F.lit(0).alias("above")), "branches")
    for k in reversed(range(len(levels))):
        # Each message met so far brings along the one 2^k above it. Reading ``path`` once keeps the plan short.
        jump = levels[k].select("tree_id", "message_id", F.col("above").alias("next"))
        here = F.struct("message_id", "above")
        higher = F.struct(F.col("next").alias("message_id"), (F.col("above") + 2**k).alias("above"))
        met = F.when(F.col("next").isNull(), F.array(here)).otherwise(F.array(here, higher))
        path = path.join(jump, ["tree_id", "message_id"], "left").select("tree_id", "leaf_id", "place", F.inline(met))
    return path.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]).drop("message_id")


def formatted_conversations(branches: DataFrame, learned: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One row per branch: tree_id, leaf_id, place, formatted and segments.

    ``segments`` are the pieces that make up ``formatted``, each with whether it is
    under the loss mask: the texts of the ``learned`` roles, and nothing else. Null
    roles and texts are empty.
    """
    turn = F.struct((-F.col("above")).alias("order"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def pieces(t: Column) -> Column:
        def piece(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        head = F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n"))
        return F.array(piece(head, F.lit(False)), piece(escaped(t["text"]), t["role"].isin(*learned)), piece(F.lit(TURN_END), F.lit(False)))

    turns = branches.groupBy("tree_id", "leaf_id", "place").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    made = turns.select("tree_id", "leaf_id", "place", F.flatten(F.transform("turns", pieces)).alias("segments"))
    return made.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    whole = F.split(formatted, r"<\|end\|>\n")
    return F.transform(
        F.slice(whole, 1, F.size(whole) - 1),
        lambda t: F.struct(
            unescaped(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>\n", 1)).alias("role"),
            unescaped(F.regexp_replace(t, r"(?s)^<\|.*?\|>\n", "")).alias("text"),
        ),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns and the text under the loss mask."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    )
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
