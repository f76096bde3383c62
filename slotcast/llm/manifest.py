"""A Merkle manifest: one digest for a dataset, and for every row a proof that it belongs to it.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of eight, those hashes again in
runs of eight, and so on up to the group's root; the group roots, in order, lead to the dataset's root in
the same way. Any changed, missing or added row changes the root.

A leaf's rank in base 8 is its way up the tree. Leaves come together in blocks of bounded size, and the
rank's digits are grouped away one after another: each grouping nests the nodes of one run in their parent.
A nested block thus holds all that its proofs need, and exploding it again hands every leaf the hashes
beside its way. Blocks are the leaves of the layer above, so no task holds more than one block of a tree;
what lies above a block is joined to it as one row.

Missing values count as `-`. Rows without a group form one of their own, ahead of the others. Rows with
equal keys are ordered by their digest, and repeated rows are leaves of their own. A single leaf is its
group's root. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import StepTables, store_table
from slotcast.operators.ordering import with_global_position
from slotcast.session import scratch_dir, table_path

#: Digits of the rank that are grouped away within one block; a block has up to 8 ** DIGITS nodes.
DIGITS = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(values: list[Column]) -> Column:
    """SHA-256 over all values, each with its length in bytes, so that no two rows read the same."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def nest(nodes: DataFrame) -> DataFrame:
    """Nests nodes (tree, rank, height, node) into blocks: tree, height, block, node with hash and run.

    `height` is how many levels the tree has above these nodes. Once it is used up, a node is handed on as it is.
    """
    digits = [f"digit{level}" for level in range(DIGITS)]
    nested = nodes.select("tree", "height", "node", F.shiftright("rank", 3 * DIGITS).alias("block"),
                          *[F.shiftright("rank", 3 * level).bitwiseAND(F.lit(7)).alias(digit) for level, digit in enumerate(digits)])
    # All groupings below keep tree and block, so this is the only shuffle.
    nested = nested.repartition("tree", "block")
    for level, digit in enumerate(digits):
        keys = ["tree", "height", "block", *digits[level + 1:]]
        runs = nested.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(digit, "node"))).alias("run"))
        runs = runs.withColumn("run", F.transform("run", lambda entry: entry["node"]))
        parent = F.when(F.col("height") > level, F.sha2(joined(F.col("run.hash")), 256)).otherwise(F.col("run")[0]["hash"])
        nested = runs.select(*keys, F.struct(parent.alias("hash"), "run").alias("node"))
    return nested


def unnest(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of the blocks with its way to the root.

    `above` has the way of each block (tree, block, path) and further columns, which are handed on. A path
    has, for each level from the lowest up, the hashes before and after the node's own.
    """
    kept = ["tree", "height", *[c for c in above.columns if c not in ("tree", "block", "path")]]
    rows = blocks.join(above, ["tree", "block"])
    for level in reversed(range(DIGITS)):
        rows = rows.select(*kept, "path", F.col("node.run.hash").alias("run"), F.posexplode("node.run").alias("place", "node"))
        beside = F.struct(joined(F.slice("run", F.lit(1), F.col("place"))).alias("before"),
                          joined(F.slice("run", F.col("place") + 2, F.lit(8))).alias("after"))
        path = F.when(F.col("height") > level, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
        rows = rows.select(*kept, path.alias("path"), "node")
    return rows.drop("height")


def climb(nodes: DataFrame, tables: StepTables, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes of several trees with their paths, one layer of blocks at a time.

    `finish` gets the trees' roots (tree, hash) and returns what lies above them: tree, path and further columns.
    """
    blocks = tables.store(nest(nodes))
    if blocks.filter(F.col("height") > DIGITS).isEmpty():
        above = finish(blocks.select("tree", F.col("node.hash").alias("hash"))).withColumn("block", F.lit(0).cast("long"))
    else:
        roots = blocks.select("tree", F.greatest(F.col("height") - DIGITS, F.lit(0)).alias("height"), F.col("block").alias("rank"),
                              F.struct("node.hash", "block").alias("node"))
        above = climb(roots, tables, finish).withColumn("block", F.col("node.block")).drop("node")
    return unnest(blocks, tables.store(above))


def _height(leaves: str) -> Column:
    """How often runs of eight are hashed until one node is left: the octal digits of the last rank."""
    return F.when(F.col(leaves) <= 1, 0).otherwise(F.length(F.conv((F.col(leaves) - 1).cast("string"), 10, 8)))


def prove(leaves: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """All rows with subroot, root and path, where `leaf` names the column with a row's digest.

    Groups are ordered by name and leaves by `key`.
    """
    spark, columns = leaves.sparkSession, leaves.columns
    with StepTables(spark, "manifest-steps") as tables:
        # A missing group sorts first, and gets a name that joins can match.
        tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("")).alias("tree")
        stored = tables.store(leaves.select(tree, F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")))
        placed = tables.store(with_global_position(stored, [F.col("tree"), F.col("row")[key], F.col("row")[leaf]], "at"))
        trees = tables.store(placed.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("leaves")))
        nodes = placed.join(trees, "tree").select("tree", (F.col("at") - F.col("first")).alias("rank"), _height("leaves").alias("height"),
                                                  F.struct(F.col("row")[leaf].alias("hash"), "row").alias("node"))

        def dataset_root(roots: DataFrame) -> DataFrame:
            no_path = F.array().cast("array<struct<before: string, after: string>>")
            ranked = tables.store(with_global_position(roots, [F.col("tree")], "rank"))
            top = ranked.select(F.lit("").alias("tree"), "rank", F.lit(ranked.count()).alias("n"), F.struct("hash", "tree").alias("node"))
            top = top.select("tree", "rank", _height("n").alias("height"), "node")
            found = climb(top, tables, lambda root: root.select("tree", F.col("hash").alias("root"), no_path.alias("path")))
            return found.select("node.tree", F.col("node.hash").alias("subroot"), "root", "path")

        proofs = climb(nodes, tables, dataset_root)
        return store_table(proofs.select("node.row.*", "subroot", "root", "path"), scratch_dir(spark, "manifest"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda own, beside: F.sha2(F.concat(beside["before"], own, beside["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all hashes of a path."""
    return F.sha2(joined(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"]))), 256)


def check_copy(original: DataFrame, changed: dict[str, Column], fields: tuple[str, ...] = FIELDS, group: str = "lang",
               key: str = "doc_id") -> DataFrame:
    """Proves every row of `original` and checks a copy of it, in which the columns of `changed` have other values.

    verified tells whether the copy's row still leads to the root of the original.
    """
    column = lambda name: F.col(f"`{name}`")
    leaves = original.select(column(key), column(group), digest([column(f) for f in fields]).alias("leaf"),
                             digest([changed.get(f, column(f)) for f in fields]).alias("copied_leaf"))
    proofs = prove(leaves, group, key, "leaf")
    return (proofs.withColumn("folded_root", fold(F.col("copied_leaf"), F.col("path")))
                  .select(key, "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified")))


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proves all documents against a copy in which a third of the texts lost their capitals."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hit = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return check_copy(docs, {"text": F.when(hit, lower).otherwise(F.col("text"))})
