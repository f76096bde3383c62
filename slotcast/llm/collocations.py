"""Phrases whose words belong together, mined with stripes: one counter of next words for each prefix.

A stripe belongs to a prefix and counts the words that follow it. Tasks count the stripes of their own
texts, and equal prefixes are then added up word by word. The merged stripes hold all that scoring
needs: an entry is the count of the prefix with one more word, the entries of the empty prefix are the
words and their total, and the largest entry around a phrase tells whether a longer phrase covers it.

Prefixes grow by a word in every pass over the texts. A phrase can only be frequent if its parts are, so a
pass counts only what starts and ends with phrases that the pass before found frequent. Those are marked
in a bitmap of fixed size. The larger the corpus, the more marks are set by chance; they cost time, but
change no count.

The stripes of common prefixes are dealt over several tasks by their next words, so no common word gathers
in one place. Within a task, occurrences are put together by 64-bit hashes: among a million phrases two
are mistaken for each other once in thirty million times. From there on the words themselves decide.

Null texts are empty, a null language counts as `und`. Repeated rows count each time. Other columns are
ignored, and an empty table or one without frequent phrases gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm.tables import StepTables, store_table
from slotcast.llm.textarrays import TextSlice, mix, span_hashes, text_slices
from slotcast.session import scratch_dir, table_path

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
COVERED_PERCENT = 100
UNKNOWN = "und"
MARKS = 1 << 26
#: Parts of a common prefix's stripe; the empty prefix has the whole vocabulary in its own.
COMMON_PARTS, EMPTY_PARTS = 64, 4096
#: A prefix is common if it begins at one of so many words. So there are never more common prefixes than this.
COMMON_SHARE = 10_000
HELD_ENTRIES = 400_000
COLUMNS = ["lang", "prefix", "part", "next", "n", "key", "stripe"]

_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[9] = 32
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(10, 14)]] = True
_BETWEEN_WORDS = _PIECE_ENDS.copy()
_BETWEEN_WORDS[[9, 32]] = True


def cut_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """data[start:end] of every span as a string column."""
    offsets = np.append(0, np.cumsum(ends - starts))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[places]))


class Words:
    """The words of some texts: lower-cased bytes with one blank between words, spans, hashes and pieces."""

    def __init__(self, texts: TextSlice, languages: np.ndarray):
        inside = np.zeros(len(texts.data) + 2, bool)
        inside[1:-1] = ~_BETWEEN_WORDS[texts.data]
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        joined = texts.offsets[1:-1]
        joined = joined[inside[joined] & inside[joined + 1]]
        begins[joined] = stops[joined] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        # Each word keeps one byte after it. Where a text ends in a word, the next text's word follows at once,
        # but no phrase goes across.
        keep = inside[1:-1].copy()
        keep[ends[ends < len(keep)]] = True
        place = np.append(0, np.cumsum(keep))
        self.data = _NORMAL[texts.data[keep]]
        self.starts, self.ends = place[starts], place[ends]
        text = np.searchsorted(texts.offsets, starts, "right") - 1
        self.piece = text + np.append(0, np.cumsum(_PIECE_ENDS[texts.data]))[starts]
        self.row = texts.first + text
        self.language = languages[self.row]
        self.hashes = span_hashes(self.data, self.starts, self.ends)

    def phrases(self, size: int) -> np.ndarray:
        """A hash for the phrase of `size` words that begins at each word; the last ones are left out."""
        n = max(0, len(self.hashes) - size + 1)
        found = self.language[:n].astype(np.uint64)
        for k in range(size):
            found = mix(found + self.hashes[k:k + n])
        return found


def _languages(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The column without nulls, and a hash for each row."""
    column = column.cast(pa.string()).fill_null(UNKNOWN)
    coded = column.dictionary_encode()
    names = np.array([hash_name(name) for name in coded.dictionary.to_pylist()], np.uint64)
    return column, names[np.asarray(coded.indices)] if len(names) else np.zeros(0, np.uint64)


def hash_name(name: str) -> int:
    data = np.frombuffer(name.encode(), np.uint8)
    return int(span_hashes(data, np.zeros(1, np.int64), np.array([len(data)]))[0])


@dataclass(frozen=True)
class Known:
    """What a pass knows of the phrases it extends: a bitmap of the frequent ones and the hashes of the common ones."""
    marks: np.ndarray
    common: np.ndarray

    def frequent(self, phrases: np.ndarray) -> np.ndarray:
        place = phrases % np.uint64(64 * len(self.marks))
        return (self.marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def know_phrases(phrases: DataFrame, size: int, words: int) -> Known:
    """Reads phrases (lang, phrase, a) of `size` words from a corpus of so many words."""
    def hashes(batches):
        for batch in batches:
            _, languages = _languages(batch.column(0))
            found = [Words(piece, languages).phrases(size)[::size] for piece in text_slices(batch.column(1))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), batch.column(2)], names=["key", "a"])

    found = phrases.select("lang", "phrase", "a").mapInArrow(hashes, "key long, a long")
    # The lowest bits of the hash are the place in a bitmap whose size is a power of two.
    place = F.col("key").bitwiseAND(F.lit(MARKS - 1))
    marked = (found.groupBy(F.shiftright(place, 6).alias("word"))
                   .agg(F.bit_or(F.expr(f"shiftleft(1L, int(key & {min(MARKS, 64) - 1}))")).alias("marks")).toArrow())
    marks = np.zeros(max(1, MARKS // 64), np.uint64)
    marks[np.asarray(marked["word"])] = np.asarray(marked["marks"]).view(np.uint64)
    common = np.asarray(found.filter(F.col("a") * COMMON_SHARE >= words).toArrow()["key"]).view(np.uint64)
    return Known(marks, np.sort(common))


def _entries(words: Words, names: pa.Array, size: int, known: Known | None) -> pa.Table:
    """Counted stripe entries of prefixes with `size` words; for the empty prefix also the number of words, as the empty word."""
    n = max(0, len(words.hashes) - size)
    first = np.arange(n)
    if size and n:
        prefixes = words.phrases(size)
        frequent = known.frequent(prefixes)
        first = np.flatnonzero(frequent[:-1] & frequent[1:] & (words.piece[:n] == words.piece[size:]))
    keys, place, counts = np.unique(words.phrases(size + 1)[first], return_index=True, return_counts=True)
    first = first[place]
    last = first + size
    if size and n:
        stripes = prefixes[first]
        parts = np.where(np.isin(stripes, known.common), COMMON_PARTS, 1)
        prefix = cut_strings(words.data, words.starts[first], words.ends[last - 1])
    else:
        stripes, parts, prefix = words.language[first], EMPTY_PARTS, pa.array([""] * len(first), pa.large_string())
    part = (words.hashes[last] % np.asarray(parts).astype(np.uint64)).astype(np.int32)
    table = pa.table([names.take(pa.array(words.row[first])), prefix, pa.array(part), cut_strings(words.data, words.starts[last], words.ends[last]),
                      pa.array(counts), pa.array(keys), pa.array(mix(stripes + part.astype(np.uint64)))], COLUMNS)
    if size:
        return table
    languages, place, counts = np.unique(words.language, return_index=True, return_counts=True)
    none = pa.array([""] * len(place), pa.large_string())
    return pa.concat_tables([table, pa.table(
        [names.take(pa.array(words.row[place])), none, pa.array(np.zeros(len(place), np.int32)), none, pa.array(counts),
         pa.array(languages), pa.array(mix(languages))], COLUMNS)])


def _added_up(table: pa.Table) -> pa.Table:
    _, place, back = np.unique(np.asarray(table["key"]), return_index=True, return_inverse=True)
    counts = np.bincount(back, np.asarray(table["n"]), len(place)).astype(np.int64)
    return table.take(pa.array(place)).set_column(COLUMNS.index("n"), "n", pa.array(counts))


def _as_stripes(table: pa.Table) -> pa.RecordBatch:
    """One row for each prefix and part, with its next words as `word` or `word,count`; no word holds a blank or comma."""
    stripes = np.asarray(table["stripe"])
    order = np.argsort(stripes, kind="stable")
    firsts = np.flatnonzero(np.diff(stripes[order], prepend=~stripes[order[:1]]))
    rows, heads = table.take(pa.array(order)), table.take(pa.array(order[firsts])).combine_chunks()
    words, counts = rows["next"].combine_chunks(), rows["n"].combine_chunks()
    entries = pc.if_else(
        pc.greater(counts, 1), pc.binary_join_element_wise(words, counts.cast(pa.large_string()), pa.scalar(",", pa.large_string())), words)
    ends = pa.array(np.append(firsts, len(order)))
    stripe = pc.binary_join(pa.LargeListArray.from_arrays(ends, entries), pa.scalar(" ", pa.large_string()))
    return pa.RecordBatch.from_arrays([heads["lang"].combine_chunks().cast(pa.string()), heads["prefix"].combine_chunks().cast(pa.string()),
                                       heads["part"].combine_chunks(), stripe.cast(pa.string())], names=["lang", "prefix", "part", "stripe"])


def count_stripes(texts: DataFrame, size: int, min_count: int, known: Known | None) -> DataFrame:
    """Frequent entries of the stripes with prefixes of `size` words: lang, prefix, next, a."""
    held_entries = HELD_ENTRIES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            names, languages = _languages(batch.column(0))
            for piece in text_slices(batch.column(1)):
                held.append(_entries(Words(piece, languages), names, size, known))
                if sum(map(len, held)) > held_entries:
                    held = [_added_up(pa.concat_tables(held))]
                    if len(held[0]) > held_entries // 2:
                        yield _as_stripes(held.pop())
        if held:
            yield _as_stripes(_added_up(pa.concat_tables(held)))

    stripes = texts.mapInArrow(count, "lang string, prefix string, part int, stripe string")
    # Adding up needs no second shuffle, since equal prefixes and parts are in one place by then.
    entries = stripes.repartition("lang", "prefix", "part").select("lang", "prefix", "part", F.explode(F.split("stripe", " ")).alias("entry"))
    count_of = F.when(F.instr("entry", ",") == 0, 1).otherwise(F.substring_index("entry", ",", -1).cast("long"))
    return (entries.select("lang", "prefix", "part", F.substring_index("entry", ",", 1).alias("next"), count_of.alias("n"))
                   .groupBy("lang", "prefix", "part", "next").agg(F.sum("n").alias("a")).filter(F.col("a") >= min_count).drop("part"))


def frequent_phrases(docs: DataFrame, tables: StepTables, lang: str, text: str, max_words: int, min_count: int) -> DataFrame:
    """Phrases of up to max_words words with their count: lang, words, prefix, phrase, a.

    The empty phrase has the number of all words of its language.
    """
    texts = docs.select(F.col(f"`{lang}`").cast("string").alias("lang"), F.col(f"`{text}`").cast("string").alias("text"))
    found = known = None
    total = 0
    for size in range(max_words):
        new = count_stripes(texts, size, min_count, known).select(
            "lang", F.when(F.col("next") == "", 0).otherwise(size + 1).alias("words"), "prefix",
            F.concat_ws(" ", F.expr("nullif(prefix, '')"), "next").alias("phrase"), "a")
        new = tables.store(new)
        found = new if found is None else found.union(new)
        if size + 1 < max_words:
            longest = new.filter(F.col("words") == size + 1)
            if longest.isEmpty():
                break
            total = total or new.filter("words = 0").agg(F.sum("a")).first()[0]
            known = know_phrases(longest, size + 1, total)
    return found


def _weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase's lowest-scoring cut: lang, phrase, a, l, r, n, score."""
    counts = phrases.select("lang", "phrase", "a")
    parts = lambda first, last: F.array_join(F.slice("all", first, last), " ")
    cuts = (phrases.filter("words > 1").withColumn("all", F.split("phrase", " "))
                   .select("lang", "phrase", "a", "words", "all", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
                   .select("lang", "phrase", "a", "k", parts(F.lit(1), F.col("k")).alias("first"),
                           parts(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest")))
    # One language may have most phrases, so they look up its total in several parts.
    total = phrases.filter("words = 0").select("lang", F.col("a").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(COMMON_PARTS - 1))).alias("part"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
                  .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
                  .withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(COMMON_PARTS)).cast("int")).join(total, ["lang", "part"])
                  # Decimals of up to 38 digits hold these products exactly.
                  .withColumn("score", F.expr("(CAST(1000 AS DECIMAL(4)) * (CAST(a AS DECIMAL(16)) * CAST(n AS DECIMAL(16))))"
                                              " div (CAST(l AS DECIMAL(18)) * CAST(r AS DECIMAL(18)))")))
    return (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
                  .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _longest_around(phrases: DataFrame) -> DataFrame:
    """For each phrase the largest count of a phrase with one more word before or after it: lang, phrase, around."""
    longer = phrases.filter("words > 2")
    without_last = longer.select("lang", F.col("prefix").alias("phrase"), "a")
    without_first = longer.select("lang", F.expr("substring(phrase, instr(phrase, ' ') + 1)").alias("phrase"), "a")
    return without_last.union(without_first).groupBy("lang", "phrase").agg(F.max("a").alias("around"))


def mine(docs: DataFrame, lang: str = "lang", text: str = "text", max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
         top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    a is the phrase's count, l and r are those of the two parts of its weakest cut, n the number of words;
    the score is 1000 a n / (l r), rounded down. A phrase goes if a longer one with at least
    covered_percent of its count holds it.
    """
    spark = docs.sparkSession
    with StepTables(spark, "phrase-steps") as tables:
        phrases = frequent_phrases(docs, tables, lang, text, max_words, min_count)
        kept = _weakest_cuts(phrases).join(_longest_around(phrases), ["lang", "phrase"], "left").filter(
            F.coalesce(100 * F.col("around") < covered_percent * F.col("a"), F.lit(True)))
        best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = kept.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
        return store_table(ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"),
                           scratch_dir(spark, "phrases"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return mine(spark.read.parquet(table_path(folder, "documents")))
