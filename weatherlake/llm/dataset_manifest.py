"""A tree of hashes over a dataset, by which one row can be checked without reading the others.

Rows are hashed to leaves.  The leaves of each group (a source, say) stand in
key order; every run of three neighbours is hashed to a parent until one node
is left, and the groups' last nodes form a tree of their own up to the root.

A node is kept on the row of its first leaf, so at every level siblings lie a
fixed number of rows apart: ``lag`` and ``lead`` fetch them, masked by the
node's place in its run.  Windows cover blocks of ``BLOCK`` leaves, which whole
subtrees fill exactly, so a group of any size spreads over many tasks.  The
tops of the blocks are the leaves of the next pass, and a few passes suffice
for any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherlake.llm.storage import stored
from weatherlake.operators.numbering import number_rows
from weatherlake.sources.tables import read_table

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS

PATH = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to when hashed with the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def path_digest(path: Column) -> Column:
    """Hash of all siblings on a path, from the leaf's to the root's."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda s: F.concat(s["before"], s["after"]))), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``node``) with ``block``, ``path`` in the block and, on its first row, the ``top``."""
    block = Window.partitionBy("tree", "block")
    ordered = block.orderBy("place")
    rows = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).withColumn("_size", F.count(F.lit(1)).over(block))
    rows = rows.withColumn("top", F.col("node"))
    for level in range(LEVELS):
        step = FANOUT ** level
        node, slot = F.col("top"), F.floor(F.col("place") / step) % FANOUT
        before = [F.when(slot >= n, F.lag(node, n * step).over(ordered)) for n in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot < FANOUT - n, F.lead(node, n * step).over(ordered)) for n in range(1, FANOUT)]
        # The only node of a tree has no parent.
        grows = (F.col("block") > 0) | (F.col("_size") > step)
        siblings = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        rows = rows.withColumn(f"_{level}", F.when(grows & (F.col("place") % step == 0), siblings))
        parent = F.when(F.col(f"_{level}").isNull(), node).otherwise(F.sha2(F.concat(node, F.col(f"_{level}.after")), 256))
        rows = rows.withColumn("top", F.when(F.col("place") % (FANOUT * step) == 0, parent))
    # A row's ancestors are kept on rows before it, the nearest of each level being its own.
    own = [F.last(f"_{level}", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) for level in range(LEVELS)]
    rows = rows.withColumn("path", F.array_compact(F.array(*own)))
    return rows.drop("_size", *[f"_{level}" for level in range(LEVELS)])


def _passes(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of those, and so on to one node a tree."""
    passes = [leaves]
    while True:
        tops = _climb(passes[-1]).filter(F.col("top").isNotNull()).select("tree", F.col("block").alias("place"), F.col("top").alias("node"))
        passes.append(stored(tops, "manifest-nodes"))
        if passes[-1].filter("place > 0").isEmpty():
            return passes


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first pass' rows with their whole ``path``; ``above`` has what follows each tree's last node."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(passes[:-1]):
        rest = above.select("tree", F.col("place").alias("block"), F.col("path").alias("_rest"), *carried)
        above = _climb(nodes).join(rest, ["tree", "block"]).withColumn("path", F.concat("path", "_rest")).drop("_rest", "block", "top")
    return above


def manifest(rows: DataFrame, key: str, group: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (their group's last node), ``root`` and ``path``, the siblings from leaf to root.

    ``leaf`` names the column of row hashes.  Groups are ordered by their
    UTF-8 bytes, the group of rows without one first; rows by ``key``, those
    without one first and those with equal keys by their hash.  An empty table
    gives an empty result.  Columns of ``rows`` with the names of new ones give
    way to them.
    """
    columns = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    # A text that is never null and keeps the groups' order.
    tree = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows = rows.select(tree.alias("tree"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"))
    placed = number_rows(rows, [F.col(f"row.{key}").asc_nulls_first(), F.col("node")], ["tree"], "place")
    leaves = stored(placed.withColumn("place", F.col("place") - 1), "manifest-leaves")
    passes = _passes(leaves)
    trees = number_rows(passes[-1].select(F.col("tree").alias("member"), "node"), [F.col("member")], name="place")
    trees = stored(trees.withColumns({"place": F.col("place") - 1, "tree": F.lit("")}), "manifest-groups")
    upper = _passes(trees)
    end = upper[-1].select("tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    groups = stored(_descend(upper, end).select(F.col("member").alias("tree"), F.col("node").alias("subroot"), "root", "path"), "manifest-roots")
    return _descend(passes, groups).select(*[f"row.{c}" for c in columns], "subroot", "root", "path")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes and inclusion proofs of all documents, tried on copies of which about half lost their line breaks.

    ``folded_root`` is what the copy's leaf leads to with the original
    siblings; ``verified`` is false where that isn't the root, so exactly where
    a line break was lost.
    """
    docs = read_table(spark, folder, "documents")
    text = F.col("text")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, copy = row_digest(*fields, text), row_digest(*fields, altered)
    hashed = docs.select("doc_id", "source", leaf.alias("leaf"), copy.alias("copy"))
    return manifest(hashed, "doc_id", "source").select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("copy"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
