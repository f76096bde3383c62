"""Quality rules: clean a text line by line, then judge what is left.

Line rules come first. A line goes if much of it is symbols, if it shouts, if it reads like a menu
entry (few words and no closing mark), or if it is a stock phrase of web pages. A document is
rejected when the lines that stay hold too small a part of its words. Before that, base rules
reject texts that are very short or mostly repetition.

Everything is Spark SQL functions over one row at a time; nothing is shuffled. Null texts count as
having no word and are rejected. Repeated rows are judged once each, other columns are ignored
unless kept by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import table_path

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_PERCENT = 50
MENU_WORDS = 4
STOCK_LINE_CHARS = 300
RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_share", "kept")
STOCK_PHRASES = (
    r"(?i)cookies?\b.*\b(accept|policy|use)|all rights reserved|privacy policy|terms of (use|service)|"
    r"enable javascript|subscribe (now|to)|sign (in|up)\b|log ?in to|click here|read more|share (this|on)|"
    r"^\s*(copyright|©)|licensed under|released under")


def words(text: Column) -> Column:
    """Array of the runs between ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeated_words(word_array: str, runs: str, size: int = 3) -> Column:
    """How many words lie in a run of `size` words that occurs more than once.

    `runs` names an array column with one hash for each run. Runs are sorted with their places, so
    equal ones become neighbours; then each repeated place adds the words that the one before it
    doesn't cover.
    """
    return F.expr(f"""
        CASE WHEN size({runs}) = size(array_distinct({runs})) THEN 0L
        ELSE aggregate(
            array_sort(flatten(transform(
                array(sort_array(transform({runs}, (h, i) -> struct(h, i)))),
                s -> transform(filter(s, (x, k) -> (k > 0 AND s[k - 1].h = x.h) OR (k < size(s) - 1 AND s[k + 1].h = x.h)),
                               x -> x.i)))),
            struct(0L AS total, -{size} AS last),
            (a, i) -> struct(a.total + least({size}, i - a.last) AS total, i AS last),
            a -> a.total) END""")


def line_stays(line: Column) -> Column:
    """Whether a line passes the symbol, shouting, menu and stock phrase rules."""
    chars = F.length(line)
    symbols = F.regexp_count(line, F.lit(SYMBOLS))
    return ~((symbols * 20 > chars)
             | (F.regexp_count(line, F.lit("!!")) * 40 > chars)
             | ((F.upper(line) == line) & (F.lower(line) != line) & (chars > 20))
             | ((chars < 80) & ~line.rlike(r"[.!?:;…\"')\]]\s*$") & (F.size(F.split(F.trim(line), " +")) <= MENU_WORDS))
             | ((chars < STOCK_LINE_CHARS) & line.rlike(STOCK_PHRASES)))


def judge(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns with the base figures, the clean text's share of characters, and the verdict.

    A kept column that has the name of a result gives way to it.
    """
    keep = [name for name in keep if name not in RESULTS]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    lines = F.filter(F.split("_text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], whole.alias("_text"))
    rows = rows.withColumn("_words", words(F.col("_text"))).withColumn("_lines", lines)
    rows = rows.withColumn("_runs", F.expr(
        "CASE WHEN size(_words) < 3 THEN array() ELSE transform(sequence(0, size(_words) - 3), "
        "i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"))
    rows = rows.select(
        *keep, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("_words", "_runs").alias("n_repeat_words"),
        F.aggregate("_lines", F.lit(0), lambda a, x: a + F.length(x)).alias("_all"),
        F.aggregate(F.filter("_lines", line_stays), F.lit(0), lambda a, x: a + F.length(x)).alias("_clean"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    share = F.coalesce(F.try_divide("_clean", "_all"), F.lit(0.0))
    return (rows.withColumn("base_failed", failed).withColumn("clean_share", share)
                .withColumn("kept", ~F.col("base_failed") & (F.col("clean_share") * 100 >= MIN_KEPT_PERCENT))
                .drop("_all", "_clean"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every document by the base and line rules."""
    return judge(spark.read.parquet(table_path(folder, "documents")), ["doc_id"])
