"""URL filter: a short list of host and path rules, then logistic regression on character n-grams.

A rule fits its host and all subdomains when the URL's path starts with the rule's path; of several
fitting rules the longest decides. Every other URL gets the verdict of a classifier over hashed
character n-grams of host and path, trained on a small table of labelled URLs.

A null URL, or one without `://`, has an empty host and path; it fits no rule and the classifier
judges the empty text, which is allowed. Other columns are ignored unless kept by name.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import scratch_dir, table_path

ALLOW, BLOCK = "allow", "block"
#: (host, path, verdict)
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
#: Words in the names of sites that a text corpus does without.
UNWANTED = (
    "adult", "adserver", "ads", "advert", "babes", "bets", "betting", "bingo", "blackjack", "botnet", "camgirls", "casino", "cialis", "clickbait",
    "counterfeit", "crack", "dating", "doorway", "erotic", "escort", "fetish", "fakes", "gambling", "hentai", "hookup", "jackpot", "keygen",
    "linkfarm", "loans", "lottery", "malware", "meds", "nude", "payday", "phishing", "pills", "poker", "popups", "porn", "replica", "ringtones",
    "roulette", "scam", "sex", "slots", "spam", "spyware", "strip", "tracker", "tracking", "trojan", "viagra", "warez", "webcam", "xxx")
#: Words in the names of ordinary sites, in several languages.
ORDINARY = (
    "academy", "actualite", "amigos", "archive", "arte", "astronomy", "auto", "bakery", "bank", "bauer", "berlin", "bibliothek", "bicycle",
    "biblioteca", "bois", "books", "bridge", "brother", "bureau", "cafe", "camino", "ciencia", "cinema", "city", "cocina", "college", "concert",
    "cooking", "cuisine", "culture", "deporte", "design", "doctors", "ecole", "education", "energie", "engineering", "ensemble", "erde", "escuela",
    "family", "fenster", "ferme", "filmothek", "fleur", "forum", "freiheit", "garden", "garten", "gazette", "geschichte", "gesundheit", "gobierno",
    "handwerk", "harbour", "health", "histoire", "historia", "hospital", "hotel", "housing", "jardin", "journal", "jugend", "kirche", "kitchen",
    "kultur", "laboratorio", "language", "law", "library", "lumiere", "maison", "market", "mathematics", "medicina", "montagne", "mountain", "museum",
    "music", "nachrichten", "nature", "news", "northern", "noticias", "orchestra", "other", "parents", "peinture", "philosophie", "photography",
    "physics", "pintura", "poetry", "politik", "press", "radio", "reading", "recipes", "region", "reisen", "research", "restaurant", "revista", "river",
    "sante", "school", "schule", "science", "software", "sport", "stadt", "station", "students", "table", "technik", "theatre", "theology", "things",
    "thought", "tierra", "trains", "travel", "union", "universidad", "university", "verein", "viaje", "village", "ville", "vino", "wasser", "weather",
    "wetter", "whisper", "wiki", "winter", "wissen", "wonder", "writers", "zeitung")
#: Words that go with names of both kinds, before or after them, so that they say nothing about a site.
NEUTRAL = ("", "best-", "-world", "free-", "-online", "my", "-club", "cheap-", "-shop", "the-", "-win", "top", "-farm", "-24", "new-", "-x", "-hub", "super")
BEGINNINGS = ("", "www.", "m.", "blog.", "shop.", "news.")
ENDINGS = (".example.com/en/12", ".example.org/de/7.html", ".example.net/fr/381/", ".example.org/es/45",
           ".example.com/news/2020/", ".example.net/")
BINS = 1 << 18
#: Sites are blocked when the classifier is this sure.
BLOCK_FROM = 0.5
SIZES = (3, 4, 5)


def host_of(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?` or `#`, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part after the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest fitting rule as a struct of its text and verdict, or null. Meant for a short list."""
    chosen = F.lit(None)
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def character_runs(host: Column, path: Column) -> Column:
    """All runs of 3 to 5 characters of host and path; digits count as one and the same."""
    text = F.concat(F.lit("."), F.regexp_replace(F.concat(host, path), r"[0-9]+", "0"))
    runs = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1))),
                        lambda i, size=size: F.substring(text, i, F.lit(size))) for size in SIZES]
    return F.concat(*runs)


def _features(urls: DataFrame) -> DataFrame:
    tf = HashingTF(numFeatures=BINS, binary=True, inputCol="_runs", outputCol="_features")
    return tf.transform(urls.withColumn("_runs", character_runs(F.col("host"), F.col("path"))))


def labelled_urls(spark: SparkSession, unwanted: tuple[str, ...] = UNWANTED, ordinary: tuple[str, ...] = ORDINARY) -> DataFrame:
    """The labelled table: word, url and label, 1 for unwanted; a few addresses for each word."""
    def words(names: tuple[str, ...], label: float) -> DataFrame:
        return spark.range(1).select(F.posexplode(F.array(*map(F.lit, names))).alias("n", "word"), F.lit(label).alias("label"))

    pick = lambda values, at: F.element_at(F.array(*map(F.lit, values)), (at % len(values) + 1).cast("int"))
    sites = words(unwanted, 1.0).union(words(ordinary, 0.0)).select("*", F.posexplode(F.array(*map(F.lit, NEUTRAL))).alias("k", "other"))
    name = F.when(F.col("other").startswith("-"), F.concat("word", "other")).otherwise(F.concat("other", "word"))
    url = F.concat(F.lit("https://"), pick(BEGINNINGS, F.col("k")), name, pick(ENDINGS, F.col("k") + F.col("n")))
    return sites.select("word", url.alias("url"), "label")


def train(labelled: DataFrame, regularisation: float = 0.002) -> LogisticRegressionModel:
    """Fits the classifier on a table of url and label."""
    parts = labelled.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    model = LogisticRegression(featuresCol="_features", labelCol="label", regParam=regularisation, maxIter=60).fit(
        _features(parts).select("label", "_features").coalesce(1))
    # A fitted model carries its training summary, and with it the session, which can't be sent to tasks. A loaded one doesn't.
    folder = scratch_dir(labelled.sparkSession, "url-model")
    model.save(folder)
    return LogisticRegressionModel.load(folder)


def judge(urls: DataFrame, model: LogisticRegressionModel, keep: list[str], url: str = "url") -> DataFrame:
    """The kept columns with host, path, rule, verdict and the classifier's probability of an unwanted site."""
    address = F.col(f"`{url}`").cast("string")
    parts = urls.select(*[F.col(f"`{c}`") for c in keep], host_of(address).alias("host"), path_of(address).alias("path"))
    model = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_chance").setFeaturesCol("_features")
    scored = model.transform(_features(parts)).withColumn("unwanted", vector_to_array("_chance")[1])
    scored = scored.withColumn("_rule", fitting_rule(F.col("host"), F.col("path")))
    own = F.when((F.col("host") != "") & (F.col("unwanted") >= BLOCK_FROM), BLOCK).otherwise(ALLOW)
    return scored.select(*keep, "host", "path", F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", own).alias("verdict"), "unwanted")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judges the URL of every page."""
    return judge(spark.read.parquet(table_path(folder, "pages")), train(labelled_urls(spark)), ["page_id"])
