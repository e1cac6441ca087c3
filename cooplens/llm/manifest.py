"""A Merkle manifest of a dataset, and proofs for every document.

Each document is a leaf: the digest of its fields.  Every eight leaves of a
group (such as a language) in the order of their ids are hashed into a node,
every eight nodes into another, up to the group's own root; the groups' roots
are joined in the same way into the root of the dataset.  A document's proof
holds the digests beside its own on each level, so a received copy can be
checked against the root alone.

Proofs are built by pointer jumping.  At first a node knows its siblings and
points to its parent.  In every pass it joins the node it points to, appends
that node's siblings to its own and points where that one does.  So distances
double, and after a few passes all nodes point to the root.  Leaves of one run
share their way up, so the run makes it for them, and the leaves are told
apart at the end, where nothing is shuffled any more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.llm.frames import saved, sized
from cooplens.operators.relational import sequential_ids

#: Nodes that are hashed together.
RUN = 8
#: Most nodes that a pass sends to every executor; each carries a part of a proof.
MAX_BROADCAST_NODES = 8192
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the groups' roots; the groups' own trees have positive numbers.
TOP = 0


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; NULL is ``-``."""
    texts = [v.cast("string") for v in values]
    shown = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*shown), 256)


def _siblings(digests: Column, place: Column) -> Column:
    """What stands left and right of a place in its run."""
    return F.struct(F.array_join(F.slice(digests, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(digests, place + 2, F.lit(RUN)), "").alias("right"))


def _climb(nodes: DataFrame, level: int) -> tuple[DataFrame, list[DataFrame], int]:
    """Hash the nodes of every tree into parents until each tree has one node.

    ``nodes`` has ``key``, ``tree``, ``place``, ``size`` (nodes of the tree on this
    level) and ``digest``.  Returns the last nodes, a table per level with the
    ``key``, parent (``up``) and siblings (``path``) of the others, and the next level.
    """
    tops, links = [nodes.where("size = 1")], []
    nodes = nodes.where("size > 1")
    while not nodes.isEmpty():
        level += 1
        runs = saved(nodes.groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("run"))
                     .agg(F.sort_array(F.collect_list(F.struct("place", "key", "digest"))).alias("children"))
                     .withColumn("up", F.struct(F.lit(level).alias("level"), "tree", "run")))
        steps = F.transform("children", lambda c, i: F.struct(
            c.key.alias("key"), c.digest.alias("digest"), F.array(_siblings(F.col("children.digest"), i)).alias("path")))
        links.append(runs.select("up", F.explode(steps).alias("s")).select("s.*", "up"))
        nodes = runs.select(F.col("up").alias("key"), "tree", F.col("run").alias("place"),
                            F.ceil(F.col("size") / RUN).alias("size"), _digest(F.col("children.digest")).alias("digest"))
        tops.append(nodes.where("size = 1"))
        nodes = nodes.where("size > 1")
    return saved(reduce(DataFrame.unionByName, tops)), links, level


def _paths(nodes: DataFrame) -> DataFrame:
    """``key``, ``path`` to the root and ``subroot`` of every node, by pointer jumping."""
    distance = 1
    while not nodes.where("up IS NOT NULL").isEmpty():
        # Whoever is pointed to is at least as many levels up as the pointers reach.
        ahead = saved(nodes.where(F.col("key.level") > distance).select(
            F.col("key").alias("there"), F.col("up").alias("next"), F.col("path").alias("rest"),
            F.col("subroot").alias("above")))
        nodes = saved(nodes.join(sized(ahead, MAX_BROADCAST_NODES), F.col("up") == F.col("there"), "left").select(
            "key", F.col("next").alias("up"),
            F.when(F.col("there").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path"),
            F.coalesce("subroot", "above").alias("subroot")))
        distance *= 2
    return nodes


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, received: Mapping[str, str] | None = None,
             id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``proof_sha256``, ``folded_root``
    and ``verified`` of every row.

    ``fields`` are what a leaf covers.  ``received`` names, for fields that arrived
    in a copy, the columns that hold what arrived.  The copy's leaf is folded with
    the siblings of the original to ``folded_root``, and the row is ``verified`` if
    that is the ``root``.  ``proof`` lists what stands left and right of the document's
    branch on each level, from the leaves up.

    - Groups are in the order of their names, NULL first.  Rows of a group are in
      the order of their ids, NULL first, then of their digests.
    - NULL and empty values have different digests.  Repeated rows are leaves of their own.
    - A group of one row has that leaf as its root, and so has a dataset.
    - Other columns are ignored.  An empty table gives an empty result.
    """
    copied = received or {}
    leaves = saved(docs.select(
        docs[id_col].alias("doc_id"), docs[group_col].alias("group"),
        leaf_digest([docs[f] for f in fields]).alias("leaf"),
        leaf_digest([docs[copied.get(f, f)] for f in fields]).alias("given")))
    numbered = sequential_ids(leaves, ["group", "doc_id", "leaf", "given"], "number")
    # A group's tree has the number of its first leaf, so trees are in the groups' order.
    trees = saved(numbered.groupBy(F.col("group").alias("of")).agg(
        F.min("number").alias("tree"), F.count(F.lit(1)).alias("size")))
    place = (F.col("number") - F.col("tree")).alias("place")
    placed = numbered.join(sized(trees), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", "size", place, "doc_id", "leaf", "given")
    runs = saved(placed.groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("run"))
                 .agg(F.sort_array(F.collect_list(F.struct("place", "doc_id", "leaf", "given"))).alias("leaves"))
                 .withColumn("key", F.struct(F.lit(1).alias("level"), "tree", "run")))
    alone = F.col("size") == 1
    nodes = runs.select("key", "tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"),
                        F.when(alone, F.col("leaves")[0].leaf).otherwise(_digest(F.col("leaves.leaf"))).alias("digest"))
    subroots, links, level = _climb(nodes, 1)
    ordered = sequential_ids(subroots.select("key", "tree", "digest"), ["tree"], "number")
    tops, top_links, _ = _climb(ordered.select(
        "key", F.lit(TOP).cast("long").alias("tree"), (F.col("number") - 1).alias("place"),
        F.lit(subroots.count()).alias("size"), "digest"), level)
    top = tops.first()
    root = F.lit(top["digest"] if top else None).cast("string")

    marked = lambda link, is_subroot: link.select("key", "up", "path", (
        F.col("digest") if is_subroot else F.lit(None).cast("string")).alias("subroot"))
    steps = [marked(link, False) for link in links] + [marked(link, i == 0) for i, link in enumerate(top_links)]
    last = tops.select("key", F.lit(None).cast("struct<level:int,tree:bigint,run:bigint>").alias("up"),
                       F.array().cast("array<struct<left:string,right:string>>").alias("path"),
                       # With a single group, its root is that of the dataset.
                       (F.lit(None).cast("string") if top_links else F.col("digest")).alias("subroot"))
    paths = _paths(saved(reduce(DataFrame.unionByName, steps, last))).where("key.level = 1")

    own = F.transform("leaves", lambda leaf, i: F.struct(
        leaf.doc_id.alias("doc_id"), leaf.leaf.alias("leaf"), leaf.given.alias("given"),
        F.when(alone, F.array()).otherwise(F.array(_siblings(F.col("leaves.leaf"), i))).alias("first")))
    proven = (runs.join(paths.withColumnRenamed("key", "at"), F.col("key") == F.col("at"))
              .select("path", "subroot", F.explode(own).alias("d"))
              .select("d.doc_id", "d.leaf", "d.given", "subroot", root.alias("root"),
                      F.concat("d.first", "path").alias("proof")))
    folded = F.aggregate("proof", F.col("given"), lambda below, step: F.sha2(
        F.concat(step.left, below, step.right), 256))
    beside = _digest(F.transform("proof", lambda step: F.concat(step.left, step.right)))
    return (proven.withColumns({"proof_sha256": beside, "folded_root": folded})
            .select("doc_id", "leaf", "subroot", "root", "proof", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
