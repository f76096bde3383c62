"""Each text operator on small made-up rows, with nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slotcast.llm import exact, html, language, language_model, mixing, packing, quality, rules, urls
from slotcast.llm.textarrays import map_texts
from tests.conftest import scale_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{k}" for k in range(400))
# Made-up texts: copies, near copies, odd white space, a null, an empty text and a text without letters.
TEXTS = [LONG, LONG.replace("word7 ", "other "), LONG.replace(" ", "\n", 3), "Ab cd\tef", "ab CD  ef", None, "", " \n", "123 !?",
         "x", "É ß 日本 \x1c end", "a b c a b c a b c\na b c a b c a b c", LONG + " " + LONG]
SCHEMA = "doc_id long, text string, id string, row int, node int, block int, label string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "i", 1, 2, None, None) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, size):
    words = WORD.findall(lower(text))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_exact_copies_and_shared_digests(docs):
    same = {}
    for k, text in enumerate(TEXTS):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(k)
    want = {k: ks[0] for ks in same.values() for k in ks}
    for digest in (exact.sha256, lambda t: F.substring(exact.sha256(t), 1, 0)):
        got = exact.find_copies(docs, digest=digest).collect()
        assert {r["id"]: r["keep_id"] for r in got} == want
        assert all(r["group_size"] == len(same[key]) + (3 in same[key]) for r in got for key in same if r["id"] in same[key])
        if digest is exact.sha256:
            texts = {k: key for key, ks in same.items() for k in ks}
            assert all(bytes(r["digest"]) == hashlib.sha256(texts[r["id"]].encode()).digest() for r in got)
        assert sum(r["kept"] for r in got) == len(same)
    kept = exact.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(ks[0] for ks in same.values())


def test_packing_gives_every_token_once(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for k, text in enumerate(TEXTS)}
    once = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(once, folder, with_ids=True).toPandas()
    found = {k: np.concatenate([np.frombuffer(x, "<u4") for x in p.sort_values("start")["ids"]]).tolist()
             for k, p in pieces.groupby("doc_id")}
    assert found == ids
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == (window["length"].cumsum() - window["length"]).tolist()
        assert window["length"].sum() == window["window_tokens"].iloc[0] <= 2048


def test_packing_holds_little_of_long_documents():
    packer = packing.Packer(0)
    for k in range(60):
        packer.add(k, np.arange(200_005, dtype=np.uint32))
        packer.rows.clear()
    assert sum(rest[3][1].nbytes for rest in packer.rests) < 60 * 2048 * 4


def test_packing_keeps_added_tokens(spark):
    # Made-up texts that hold the vocabulary's end-of-text mark.
    texts = ["end <|endoftext|> next", "a  <|endoftext|>  b<|endoftext|><|endoftext|>\n", "x\u00a0<|endoftext|> it's", "<|endoftext"]
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = {k: tokenizer.encode(text, add_special_tokens=False).ids + [1] for k, text in enumerate(texts)}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(rows, folder, with_ids=True).toPandas()
    assert {k: np.concatenate([np.frombuffer(x, "<u4") for x in p.sort_values("start")["ids"]]).tolist()
            for k, p in pieces.groupby("doc_id")} == want


def test_model_scores_follow_the_counts(docs):
    held = F.col("doc_id") % 5 == 1
    got = language_model.score(docs.dropDuplicates(["doc_id"]), held).collect()
    words = {k: WORD.findall(lower(text)) + [None] for k, text in enumerate(TEXTS)}
    counts = Counter(w for k, ws in words.items() if k % 5 != 1 for w in ws)
    total = sum(counts.values())
    for r in got:
        own = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0


def test_model_scores_do_not_depend_on_blocks(spark, monkeypatch):
    # Made-up texts; those of the second half repeat themselves far more than those of the first.
    texts = [" ".join(f"w{k * j % 23}" for j in range(30)) if k < 40 else "to be or not to be " * 5 for k in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = []
    for size in (2048, 1):
        monkeypatch.setattr(language_model, "BLOCK_DOCS", size)
        scores = {r["doc_id"]: r["score"] for r in language_model.score(docs, F.col("doc_id") % 5 == 1).collect()}
        found.append([scores[k] for k in range(len(texts))])
    assert np.allclose(*found, rtol=1e-9)


def test_rules_count_like_plain_python(docs):
    for r in rules.judge(docs, ["doc_id"]).collect():
        text = TEXTS[r["doc_id"]] or ""
        words = WORD.findall(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_main_text_of_odd_pages(spark):
    # Made-up pages: unclosed tags, references, a cut-off end, comments by readers.
    pages = {
        "<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One <b>two</b>\n three.<p>Four five six.</article><footer>End of page</footer>":
            "A & B\n\nOne two three.\n\nFour five six.",
        "<body><p>Some plain words here.</p><script>var a='</p>';</script><div class='comments'><p>Nice words, thanks a lot.</p></div":
            "Some plain words here.",
        "": "", "<p": "", None: ""}
    rows = spark.createDataFrame([(page, want) for page, want in pages.items()], "html string, text string")
    got = html.extract(rows.withColumnRenamed("text", "want"), ["want"]).collect()
    assert [r["text"] for r in got] == [r["want"] for r in got]
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_main_text_after_hidden_elements():
    # Made-up pages: icons and buttons before the text, some of them never closed.
    text = "<article><p>The old harbour town woke slowly today.</p></article>"
    hidden = ["<svg class='icon'/>", "<svg><path d='M0 0'/><title>Menu</title></svg>", "<button class='nav menu'>", "<button>Open the menu now</button>",
              "<object><p>Please get a newer player</p></object>", "<noscript>", "<select><option>One<option>Two</select>"]
    for before in hidden:
        for after in ("", "<footer><svg><g></g></svg><button>Up</button></footer>"):
            found = html.main_text(f"<body><div>{before}</div>{text}{after}", html.learn_weights())
            assert found == "The old harbour town woke slowly today.", before
            found = html.main_text(f"<body>{before}{text}{after}", html.learn_weights())
            assert found.endswith("The old harbour town woke slowly today."), before
    inside = "<article><p>The old harbour <button>Copy this</button> town woke slowly today.</p></article>"
    assert "Copy" not in html.main_text(inside, html.learn_weights())


def test_url_rules_and_classifier(spark):
    cases = {  # made-up addresses
        "http://WWW.Example.com/en/1?x": ("example.com/en/", "www.example.com", "allow"), "https://a.net/fr/": ("net/fr/", "a.net", "block"),
        "https://a.example.com/en/2#t": ("example.com/en/", "a.example.com", "block"), "https://b.com": (None, "b.com", "allow"),
        "https://online-casino.example.org/en/5": (None, "online-casino.example.org", "block"), "no address": (None, "", "allow"),
        "https://museum.example.org/en/5": (None, "museum.example.org", "allow"), None: (None, "", "allow")}
    cases["http://WWW.Example.com/en/1?x"] = ("www.example.com/en/", "www.example.com", "allow")
    # Any observed query stays in the session, which then can't be sent to tasks.
    spark.range(3).observe(Observation(), F.count("*").alias("n")).collect()
    model = urls.train(urls.labelled_urls(spark))
    got = urls.judge(spark.createDataFrame([(u,) for u in cases], "url string"), model, ["url"]).collect()
    assert {r["url"]: (r["rule"], r["host"], r["verdict"]) for r in got} == cases


def test_urls_of_unseen_sites(spark, monkeypatch):
    model = urls.train(urls.labelled_urls(spark))
    # Made-up sites: known words next to words that the classifier has not seen.
    monkeypatch.setattr(urls, "NEUTRAL", ("bridge-", "-palace", "royal", "-direct", "-planet", "grand-", "-review", "la-", "-network"))
    blocked = urls.judge(urls.labelled_urls(spark), model, ["label"]).groupBy("label").agg(
        F.avg((F.col("unwanted") >= urls.BLOCK_FROM).cast("int")).alias("share")).collect()
    shares = {r["label"]: r["share"] for r in blocked}
    assert shares[0.0] < 0.01 and shares[1.0] > 0.5


def test_shares_go_to_siblings_first():
    leaves = [(("a", "x"), 10), (("a", "y"), 1000), (("b", "x"), 1000)]
    budgets = mixing.leaf_budgets(leaves, {"top": {"a": 0.5, "b": 0.5}, "leaf": {"x": 0.5, "y": 0.5}}, ("top", "leaf"), 400, 2)
    assert budgets == {("a", "x"): 20, ("a", "y"): 180, ("b", "x"): 200}


def test_mix_keeps_within_budgets(docs):
    chosen = mixing.mix(docs, {"source": F.col("label")}, total_tokens=2500).toPandas()
    tokens = docs.select(F.sum(mixing.text_tokens(F.col("text")))).first()[0]
    assert 2500 - max(len(t or "") for t in TEXTS) / 4 - 1 <= chosen["tokens"].sum() <= 2500
    assert chosen["epoch"].max() <= 2500 // tokens


def test_held_out_accuracy(spark):
    folder = scale_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.run_language_id(spark, folder).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("want"))
    judged = quality.run_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    assert judged.select(F.avg((F.col("want") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(docs):
    model = language.LanguageModel(["en"], np.zeros((1, language.BINS + 1), np.float32), np.zeros(1))
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, model, ["doc_id"]).collect()}
    assert {k for k, name in found.items() if name == language.UNKNOWN} == {5, 6, 7, 8}


def test_queries_on_empty_tables(spark, tmp_path):
    folder = scale_dir("sf0.001")
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for run in (language.run_language_id, quality.run_quality, html.run_main_text, urls.run_url_filter, exact.run_exact_dedup):
        assert run(spark, str(tmp_path)).count() == 0
    # Documents without any label have a defined result too.
    spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string")).write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert {r["lang_pred"] for r in language.run_language_id(spark, str(tmp_path)).select("lang_pred").distinct().collect()} == {"und"}
    assert {(r["score"], r["predicted"]) for r in quality.run_quality(spark, str(tmp_path)).select("score", "predicted").distinct().collect()} == {(0.5, 0)}


def test_results_replace_kept_columns_of_their_names(docs):
    clashing = docs.withColumn("n_chars", F.lit("x")).withColumn("kept", F.lit("x")).withColumn("lang_pred", F.lit(1))
    assert clashing.count() == html.extract(clashing, ["doc_id", "n_chars", "text"], html="text").filter("n_chars >= 0").count()
    assert rules.judge(clashing, ["doc_id", "kept"]).select("kept").distinct().count() <= 2
    model = language.LanguageModel(["en"], np.zeros((1, language.BINS + 1), np.float32), np.zeros(1))
    assert language.predict(clashing, model, ["doc_id", "lang_pred"]).columns == ["doc_id", "lang_pred", "score"]


@pytest.mark.parametrize("page, want", [  # made-up pages that aren't among the labelled ones
    ("<body><div class='story'><h1>Bridge opens</h1><div>The bridge opened on Monday.</div><div>Crowds came early.</div></div><footer>Imprint</footer></body>",
     "Bridge opens|The bridge opened on Monday.|Crowds came early."),
    ("<article><h1>Packing list</h1><ul><li>Socks</li><li><a href='/m'>A map</a></li></ul><p>That is all you need.</p></article>",
     "Packing list|Socks|A map|That is all you need."),
    ("<article><h1>The mill</h1><p>It runs again.</p><p><a href='/x'>Read the report of the miller</a></p></article>", "The mill|It runs again.|Read the report of the miller"),
    ("<body><div class='modal popup'><p>We use cookies on this site.</p></div><main><h1>Owls</h1><p>Owls hunt at night.</p>"
     "<div class='recommended'><p>Ten facts about bats.</p></div><p>They hear well.</p></main></body>", "Owls|Owls hunt at night.|They hear well."),
    ("<body><table class='layout'><tr><td class='nav'><a href='/'>Index</a></td><td><h2>Tides</h2><p>The moon pulls the sea.</p><p>Twice a day it rises.</p></td></tr></table></body>",
     "Tides|The moon pulls the sea.|Twice a day it rises."),
    ("<body><div role='navigation'><a href='/'>Home</a></div><div role='main'><h1>Clay</h1><h2>Digging</h2><p>Dig after rain.</p><figure><figcaption>A clay pit</figcaption></figure>"
     "<h2>Firing</h2><p>Heat it slowly.</p></div><div role='contentinfo' class='footer'>Imprint and contact</div></body>",
     "Clay|Digging|Dig after rain.|A clay pit|Firing|Heat it slowly."),
    ("<body><section class='content'><p>Long ago there was a king.</p><p>He had <a href='/d'>three daughters</a>.</p></section><section class='comments'><p>I know this tale.</p></section>"
     "<div class='cookie'><p>Cookies help us.</p></div></body>", "Long ago there was a king.|He had three daughters."),
])
def test_main_text_in_other_layouts(page, want):
    assert html.main_text(page, html.learn_weights()).replace("\n\n", "|") == want


def test_quality_filter_keeps_rows_whole(spark):
    good = "The old harbour town woke slowly, and people walked to the market. " * 12
    rows = [(i, good + str(i), i) for i in range(20)] + [(i, "## $$ %% || <> 77 " * 20 + str(i), i) for i in range(20, 40)]
    docs = spark.createDataFrame(rows + [(40, None, 40), (41, "", None)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(40)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect() if r["doc_id"] < 40} == set(rows[:20])


def test_blocks_of_texts_are_packed_whole_and_small(spark):
    texts = [None, "", *(f"the same few words again and again {k}" for k in range(500))]
    blocks = spark.createDataFrame([(k // 300, k, k % 5 == 1, text) for k, text in enumerate(texts)],
                                   "block long, id long, held_out boolean, text string").coalesce(1)
    pieces = language_model.packed(blocks).toArrow()
    rows = language_model._unpacked(pieces).sort_by("id").to_pydict()
    assert rows["text"] == texts and rows["block"] == [k // 300 for k in range(len(texts))]
    assert pieces.nbytes < sum(len(text or "") for text in texts) / 2


def test_texts_are_worked_on_in_small_slices(spark):
    rows = spark.range(0, 200, 1, 1).select("id", F.repeat(F.lit("word "), 2000).alias("text"))
    found = map_texts(rows, "text", ["id"], lambda piece: [np.full(len(piece), len(piece.data))], "slice_bytes long")
    n, most = found.agg(F.count("*"), F.max("slice_bytes")).first()
    assert n == 200 and most <= 1 << 18
