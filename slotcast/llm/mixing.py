"""Mixing a corpus to target weights along a tree of domain, language and source.

The token budget goes down the tree. At every node it is split among the children by weight; a child
that can't use its part, even with all its texts repeated max_epochs times, leaves the rest to its
siblings. Only what a whole branch can't use returns to the level above.

Each leaf then takes its documents in epochs: whole passes first, then the beginning of one more pass
in a seeded random order, up to the budget. That beginning is found from token sums over slices of the
order, so a leaf is never sorted in one task.

Missing labels count as the label "unknown"; labels without a weight get DEFAULT_WEIGHT. A null text
has one token. Rows with the same identifier are taken one by one. An empty table gives an empty result.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm.tables import store_table
from slotcast.llm.tokens import token_count
from slotcast.session import cut_lineage, scratch_dir, table_path

SLICES = 4096
MAX_EPOCHS = 4
DEFAULT_WEIGHT = 0.05
UNKNOWN = "unknown"
LEVELS = ("domain", "language", "source")
#: Sources are dealt to these domains in turn by their number.
DOMAINS = ("web", "books", "news", "forums")
#: Weights of labels among their siblings, for each level. Sources of a language weigh the same.
WEIGHTS = {
    "domain": {"web": 0.4, "books": 0.3, "news": 0.2, "forums": 0.1},
    "language": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "source": {},
}


@dataclass
class Node:
    """A branch of the tree: its weight among its siblings and the tokens below it."""
    weight: float = 1.0
    tokens: int = 0
    children: dict[str, Node] = field(default_factory=dict)


def share_out(budget: float, room: list[float], weights: list[float]) -> list[float]:
    """Splits the budget by weight; what exceeds one's room goes to the others, again by weight."""
    given, open_ones = [0.0] * len(room), set(range(len(room)))
    while open_ones and budget > 1e-9:
        total = sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if budget * weights[k] >= total * (room[k] - given[k])}
        if not full:
            for k in open_ones:
                given[k] += budget * weights[k] / total
            break
        for k in full:
            budget -= room[k] - given[k]
            given[k] = room[k]
        open_ones -= full
    return given


def leaf_budgets(leaves: list[tuple[tuple[str, ...], int]], weights: dict[str, dict[str, float]], levels: tuple[str, ...],
                 total: float, max_epochs: int) -> dict[tuple[str, ...], float]:
    """The token budget of each leaf, given the leaves' labels and tokens."""
    root = Node()
    for labels, tokens in leaves:
        node = root
        node.tokens += tokens
        for level, label in zip(levels, labels):
            weight = weights.get(level, {}).get(label, DEFAULT_WEIGHT)
            node = node.children.setdefault(label, Node(weight))
            node.tokens += tokens
    budgets: dict[tuple[str, ...], float] = {}

    def hand_down(node: Node, labels: tuple[str, ...], budget: float) -> None:
        if not node.children:
            budgets[labels] = budget
            return
        below = sorted(node.children.items())
        parts = share_out(budget, [c.tokens * max_epochs for _, c in below], [c.weight for _, c in below])
        for (label, child), part in zip(below, parts):
            hand_down(child, (*labels, label), part)

    hand_down(root, (), min(total, root.tokens * max_epochs))
    return budgets


def text_tokens(text: Column) -> Column:
    """An estimate that needs no tokenizer: one token for every four bytes, and the end token."""
    return F.floor(F.coalesce(F.octet_length(text.cast("string")), F.lit(0)) / 4) + 1


def mix(docs: DataFrame, labels: dict[str, Column], weights: dict[str, dict[str, float]] = WEIGHTS, id_column: str = "doc_id",
        text: str = "text", tokens: Column | None = None, total_tokens: int | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 1) -> DataFrame:
    """The chosen rows as struct `row`, once for each epoch that takes them, with labels, tokens and epoch.

    `labels` gives a column for each level of the tree, from the top. `tokens` counts a row's tokens; without it
    they are estimated from the text's bytes. Without total_tokens the budget is as many tokens as the table has. The table of leaves (labels, not documents) is handled by the
    Spark driver.
    """
    levels = tuple(labels)
    marked = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        (text_tokens(F.col(f"`{text}`")) if tokens is None else tokens).alias("tokens"),
        *[F.coalesce(column.cast("string"), F.lit(UNKNOWN)).alias(level) for level, column in labels.items()])
    if tokens is not None:
        # Counting takes time, and the counts are needed several times.
        marked = store_table(marked, scratch_dir(docs.sparkSession, "mixing"))
    sums = marked.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).collect()
    leaves = [(tuple(r[level] for level in levels), r["tokens"]) for r in sums]
    total = total_tokens if total_tokens is not None else sum(tokens for _, tokens in leaves)
    budgets = leaf_budgets(leaves, weights, levels, total, max_epochs)
    plan = [(*leaf, int(budgets[leaf] // tokens), int(budgets[leaf] % tokens)) for leaf, tokens in leaves]
    spark = docs.sparkSession
    plan = spark.createDataFrame(plan, ", ".join(f"{level} string" for level in levels) + ", passes int, rest long")
    # Rows of one leaf are told apart by their content, so that copies of an identifier are dealt alike in every run.
    order = F.xxhash64(F.lit(seed), "passes", F.col("row")[id_column], "tokens")
    dealt = marked.join(F.broadcast(plan), [*levels]).withColumn("order", order).withColumn(
        "slice", F.pmod(F.shiftright("order", 40), F.lit(SLICES)))
    by_slice = cut_lineage(dealt.groupBy(*levels, "slice", "rest").agg(F.sum("tokens").alias("held")))
    before = F.sum("held").over(Window.partitionBy(*levels).orderBy("slice")) - F.col("held")
    last = by_slice.withColumn("before", before).filter("before <= rest AND before + held > rest")
    last = last.select(*levels, F.col("slice").alias("last_slice"), "before")
    # At most one slice for each leaf is cut through; only its rows are put in order.
    dealt = dealt.join(F.broadcast(last), [*levels], "left")
    cut = dealt.filter("slice = last_slice").withColumn("so_far", F.col("before") + F.sum("tokens").over(
        Window.partitionBy(*levels, "slice").orderBy("order", F.col("row")[id_column]).rowsBetween(Window.unboundedPreceding, 0)))
    whole = dealt.filter("last_slice IS NULL OR slice <> last_slice").withColumn(
        "so_far", F.when(F.col("slice") < F.coalesce("last_slice", F.lit(SLICES)), 0).otherwise(F.lit(None)).cast("long"))
    copies = F.col("passes") + F.coalesce((F.col("so_far") <= F.col("rest")).cast("int"), F.lit(0))
    chosen = whole.unionByName(cut).withColumn("copies", copies).filter("copies > 0")
    return chosen.select("row", *levels, "tokens", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))


def document_labels() -> dict[str, Column]:
    """Domain, language and source of a table of documents."""
    number = F.regexp_extract("source", r"([0-9]{1,9})$", 1).try_cast("int")
    domain = F.array(*map(F.lit, DOMAINS))[F.pmod(F.coalesce(number, F.lit(0)), F.lit(len(DOMAINS)))]
    return {"domain": domain, "language": F.col("lang"), "source": F.col("source")}


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Chooses documents by the target weights: doc_id, labels, tokens and the epoch that takes it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    docs = docs.select("doc_id", "lang", "source", token_count(F.col("text"), os.environ["TOKENIZER_DIR"]).alias("n_tokens"))
    return mix(docs, document_labels(), tokens=F.col("n_tokens")).select(F.col("row.doc_id"), *LEVELS, "tokens", "epoch")
