"""Judging pages by their address: rules first, then a classifier on character n-grams.

A rule names a host and the start of a path and holds for the host's subdomains too; the longest rule
that fits decides. Other addresses go to a logistic regression on hashed character n-grams of host and
path, trained on the small labelled table that ``labelled_urls`` makes. Everything runs as built-in column functions and
Spark's own feature transformers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources import ParquetTables

# (host, path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Words of addresses to keep and to block. Pairs of words make up the hosts of the labelled table.
WANTED_WORDS = """
action another apple archive art baker beach bird blog book bread brother budget cable carpenter castle chess city clinic coast college concert
cooking country cycling daily dentist doctor earth edition education engine english farmer father ferry film fiction flower forest forum garden
gathering gesture glass guide harbour health herald history home hospital house image interest island kitchen language leather lecture letter
library lighthouse maps market mother mountain museum music nation nature network news north northern notes ocean opera orchestra other outdoor
painting paper park physics poetry politics question radio railway reader recipe report river road roses school science season shore singing
southern sport spring stable star station stone story student summer table teacher tennis the theatre thermal thesis thing thinking thread time
tools town tradition train translation travel tree university valley village violin voter water weather whether wiki winter with wood worth writer
""".split()
BLOCKED_WORDS = """
adult x xxx tube sexy cams porn free casino win jackpot slots poker bets betting odds free bets cheap pills buy viagra pharmacy pills spam farm
link farm seo backlinks ads track ad banner popup ads payday loans fast cash replica watches warez crack keygen serial miracle diet free spins
casino bonus adult video cheap viagra spam links track clicks free money
""".split()
# How a table entry is written from two words. Both classes use all of them, so only the words differ.
ADDRESS_FORMS = ("www.{0}-{1}.com/en/12", "{0}-{1}.net/de/340.html", "blog.{0}{1}.org/{0}", "{1}.{0}.com/fr/9/", "m.{0}-{1}.org/es/77", "{0}{1}.net/{1}/5")

# Each word is paired with those this many places on.
PAIR_STEPS = {0.0: (1, 5), 1.0: (1, 11)}

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16
BLOCK_FROM = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From after the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits as ``struct(rule, verdict)``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _with_grams(df: DataFrame) -> DataFrame:
    """Adds ``features``: hashed character n-grams of ``host`` and ``path``. The host's ends are marked, and
    numbers count as one digit."""
    address = F.concat(F.lit("^"), F.col("host"), F.lit("$"), F.regexp_replace("path", "[0-9]+", "0"))
    grams = F.concat(*(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length("address") - (size - 1), F.lit(1))), lambda i, n=size: F.substring(F.col("address"), i, F.lit(n)))
        for size in GRAM_SIZES
    ))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(df.withColumn("address", address).withColumn("grams", grams)).drop("address", "grams")


def labelled_urls(wanted: list[str] = WANTED_WORDS, blocked: list[str] = BLOCKED_WORDS) -> list[tuple[str, str, float]]:
    """``(host, path, label)`` of made-up addresses; label 1 is to block."""
    rows = []
    for label, words in ((0.0, wanted), (1.0, blocked)):
        pairs = [(w, words[(i + step) % len(words)]) for i, w in enumerate(words) for step in PAIR_STEPS[label]]
        for first, second in pairs:
            for form in ADDRESS_FORMS:
                host, _, path = form.format(first, second).partition("/")
                rows.append((host, f"/{path}", label))
    return rows


def train_classifier(spark: SparkSession, rows: list[tuple[str, str, float]] | None = None) -> LogisticRegressionModel:
    """A model whose class 1 is an address to block, from all ``rows`` (about 2,500 by default)."""
    table = spark.createDataFrame(rows or labelled_urls(), "host string, path string, label double")
    return LogisticRegression(regParam=0.003, maxIter=40).fit(_with_grams(table).coalesce(1))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, model: LogisticRegressionModel | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, block_probability)`` for every row of ``pages``.

    ``rule`` is null where the classifier decided. A url that is null or has no ``://`` has an empty host
    and path, which no rule fits and the classifier judges like any other. Repeated rows are judged
    alike; other columns are ignored.
    """
    model = model or train_classifier(pages.sparkSession)
    url = F.col("url").cast("string")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(_with_grams(parts)).withColumn("block_probability", vector_to_array("probability")[1])
    found = scored.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("block_probability") >= BLOCK_FROM, "block").otherwise("allow")
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "block_probability")


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_urls(ParquetTables(spark, tables_dir)("pages"))
