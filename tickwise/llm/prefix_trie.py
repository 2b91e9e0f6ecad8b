"""The prefix trie of a table of conversations, built by halving depths.

Conversations that begin with the same turns share the nodes of those turns.
All turn sequences are cut at half depth, and each distinct prefix that
reaches the cut is named after its smallest conversation.  What lies above the
cuts (one upper trie) and below them (a forest under each name) is then cut
the same way, all parts at once, so a trie of depth ``d`` takes ``log2(d)``
rounds instead of ``d``.  At the end the totals of every branch are grafted
onto the nodes above it.

Texts never travel: a turn is a digest of its role and text and a word count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.arrow_text import prepare

WORD = r"[^\x20\x09-\x0D]+"
ID_RANGE = 10_000        # ids of one range are joined first when the members of a node are listed


def turn_sequences(turns: DataFrame, members: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """``conv`` and its ``turns`` in order, each as a ``mark`` of its content and its number of ``words``.

    A null role or text counts as empty; a null turn number comes first, and
    turns with equal numbers are ordered by their marks.  Rows without a
    conversation id belong to no conversation.  ``members`` names
    conversations that may have no turns.
    """
    who, said = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    mark = F.substring(F.sha2(F.concat(F.length(who).cast("string"), F.lit(":"), who, said), 256), 1, 32)
    turn = F.struct(F.col(order).alias("at"), mark.alias("mark"), F.regexp_count(said, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col(key).alias("conv"), turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col(key).alias("conv")), allowMissingColumns=True)
    found = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["mark"].alias("mark"), t["words"].alias("words")))
    return rows.where("conv is not null").groupBy("conv").agg(found.alias("turns"))


def name_prefixes(sequences: DataFrame) -> DataFrame:
    """``conv``, ``depth``, ``name`` and ``words``: for every conversation and each of its depths, the node there.

    A node's name is the smallest conversation that shares its prefix;
    ``words`` counts those of its last turn.
    """
    sequences = sequences.checkpoint()
    least, deepest = sequences.agg(F.min("conv"), F.max(F.size("turns"))).head()
    root = F.lit(least).cast(sequences.schema["conv"].dataType)
    parts = sequences.select("conv", F.lit(0).alias("depth"), root.alias("name"), F.lit(0).cast("long").alias("words"), "turns")
    half = 1 << (deepest.bit_length() - 1) if deepest else 0
    while half:
        reaches = F.size("turns") >= half
        prefix = F.sha2(F.array_join(F.slice("turns", 1, half)["mark"], ""), 256)
        whole = parts.where(reaches).withColumn("prefix", prefix)
        # The join key differs from the grouping columns, so both sides are dealt anew
        # and a prefix that many conversations share can be split.
        key = F.concat_ws(" ", "depth", "name", "prefix").alias("key")
        names = whole.groupBy("depth", "name", "prefix").agg(F.min("conv").alias("cut")).select(key, "cut")
        upper = F.struct("depth", "name", "words", F.slice("turns", 1, half - 1).alias("turns"))
        lower = F.struct((F.col("depth") + half).alias("depth"), F.col("cut").alias("name"), F.element_at("turns", half)["words"].alias("words"),
                         F.slice("turns", F.lit(half + 1), F.size("turns")).alias("turns"))
        cut = whole.select("*", key).join(names, "key").select("conv", F.inline(F.array(upper, lower))).checkpoint()
        parts = parts.where(~reaches).unionByName(cut)
        half //= 2
    return parts.drop("turns")


def build_trie(turns: DataFrame, members: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
               role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which every conversation ends.

    See ``turn_sequences`` for how rows are read.  A node is known by its
    smallest conversation (``conv_id``) and its ``depth``; the root has depth 0.
    ``n_convs`` conversations begin with it and ``n_children`` nodes follow it.
    Over the node and all below it, ``n_leaves`` counts those without children
    and ``saved_tokens`` the words that need no second reading when shared
    prefixes are read once.  Ends are rows ``(member, conv_id, depth)``.  Without
    conversations there are no nodes.
    """
    prepare(turns.sparkSession)
    along = Window.partitionBy("conv").orderBy("depth")
    paths = (name_prefixes(turn_sequences(turns, members, key, order, role, text))
             .withColumns({"parent": F.lag("name").over(along), "last": F.lead("name").over(along).isNull()}).checkpoint())

    nodes = (paths.groupBy("name", "depth")
             .agg(F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), F.max(F.when(F.expr("conv = name"), F.col("parent"))).alias("parent"))
             .withColumnRenamed("name", "conv"))
    children = (nodes.where("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = nodes.join(children, ["conv", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))

    # The nodes that a conversation gives its name to form one branch, from some depth down to its end.
    below = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumns({
        "leaves": F.sum((F.col("n_children") == 0).cast("long")).over(below),
        "saved": F.sum((F.col("n_convs") - 1) * F.col("words")).over(below),
        "top": F.lag("depth").over(Window.partitionBy("conv").orderBy("depth")).isNull()}).checkpoint()
    branches = nodes.where("top").select("conv", F.col("depth").alias("at"), "leaves", "saved")
    grafted = (paths.select("conv", "depth", "name").join(branches, "conv").where("depth < at")
               .groupBy(F.col("name").alias("conv"), "depth").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
    nodes = nodes.join(grafted, ["conv", "depth"], "left").select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))
    ends = paths.where("last").select(F.col("conv").alias("member"), F.col("name").alias("conv_id"), F.col("depth").cast("long").alias("depth"))
    return nodes, ends


def listed_members(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and ``members``: the integer ids that end at a node, ascending, joined by commas.

    Ids are joined range by range before the ranges of a node meet, so a node
    at which very many conversations end sends few rows.
    """
    ranges = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))
    joined = F.sort_array(F.collect_list(F.struct("range", "ids")))["ids"]
    return ranges.groupBy("conv_id", "depth").agg(F.array_join(joined, ",").alias("members"))
