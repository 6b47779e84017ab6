"""Language identification that fuses the text with what is declared around it.

For every language the evidence adds up as logarithms of probabilities:

* the text: how often the language's function words and accented letters occur;
* the language declared in the markup, which is mostly but not always right;
* the last label of the address, where it is a country's;
* the host's prior, smoothed towards that of its parent domain and that towards all hosts.

The priors come from one grouped aggregation over the other evidence. Text is read twice and never
shuffled; only the counts per host are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.llm import textbytes
from rowsmith.llm.url_filter import host_of
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.session import new_work_dir, ship_library
from rowsmith.sources import ParquetTables

# The most common function words of each language, most common first.
FUNCTION_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach bei um am sind noch wie einem über",
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which one you were all her she there would their we",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya entre cuando todo esta ser son",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son aux ou mais comme cette être ses leur elle nous vous",
    "it": "di e il la che in un a per è una del si non con sono le della i da al dei come lo più ma gli alla delle nel ha anche o se su questo era ci",
    "nl": "de van het een en in is dat op te zijn met voor niet aan er om ook als dan maar bij nog uit wordt door naar over heeft hij werd worden deze hun zich",
    "pt": "de a o que e do da em um para é com não uma os no se na por mais as dos como mas foi ao ele das tem à seu sua ou ser quando muito há nos já",
}
# Letters outside a-z that set each language apart.
LETTERS = {"de": "äöüßÄÖÜ", "en": "", "es": "ñáéíóúü¿¡Ñ", "fr": "éèêëàâçîïôûùœÉÈÊÀÇ", "it": "àèéìòùÈ", "nl": "ëïé", "pt": "ãõáâàçéêíóôúÃÕ"}
# Country labels at the end of an address and the language most pages under them use.
SUFFIXES = {
    "de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "es": "es", "mx": "es", "ar": "es",
    "cl": "es", "co": "es", "pe": "es", "fr": "fr", "it": "it", "nl": "nl", "pt": "pt", "br": "pt",
}
LANGUAGES = tuple(sorted(FUNCTION_WORDS))

# Share of running text made up of listed function words, and of listed words in a foreign text.
WORD_MASS, FOREIGN_WORD_MASS = 0.35, 0.02
LETTER_RATE, FOREIGN_LETTER_RATE = 0.03, 0.0005
# Words follow each other with a context, so a text counts as this many independent words at most.
EFFECTIVE_WORDS = 60.0
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.7
# Documents that a parent's prior weighs as much as.
PRIOR_STRENGTH = 10.0
MIN_PROBABILITY = 0.5
# A text of at least MIN_WORDS words is in no listed language if fewer than this share are known.
MIN_WORDS, MIN_SHARE_OF_KNOWN = 20, 0.01

_NOT_LETTERS = np.ones(256, bool)
_NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _word_model() -> tuple[np.ndarray, np.ndarray]:
    """Sorted word hashes and, per word and language, its log probability above a foreign text's."""
    listed = sorted({w for ws in FUNCTION_WORDS.values() for w in ws.split()})
    data = np.frombuffer(" ".join(listed).encode(), np.uint8)
    starts, ends, _ = textbytes.words(data, np.array([0, len(data)]))
    hashes = textbytes.substring_hashes(textbytes.prefix_sums(data), starts, ends)
    gain = np.zeros((len(listed), len(LANGUAGES)))
    for j, language in enumerate(LANGUAGES):
        ranked = FUNCTION_WORDS[language].split()
        usual = {w: WORD_MASS / (i + 2) / np.log(len(ranked) + 1) for i, w in enumerate(ranked)}
        gain[:, j] = [np.log(usual.get(w, 0.0) + FOREIGN_WORD_MASS / len(listed)) for w in listed]
    gain -= gain.min(axis=1, keepdims=True)
    order = np.argsort(hashes)
    return hashes[order], gain[order]


def _letter_model() -> tuple[np.ndarray, np.ndarray]:
    """For each two-byte UTF-8 letter, as a 16-bit number, its log gain per language."""
    listed = sorted({c for cs in LETTERS.values() for c in cs if len(c.encode()) == 2})
    codes = np.array([int.from_bytes(c.encode(), "big") for c in listed])
    gain = np.array([[np.log((LETTER_RATE if c in LETTERS[x] else FOREIGN_LETTER_RATE) / FOREIGN_LETTER_RATE) for x in LANGUAGES] for c in listed])
    return codes, gain


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_evidence(texts: pa.Array) -> pa.Array:
    """Log likelihood of each text under each language, up to a constant per text; empty for a text
    without words or with too few known ones for its length."""
    word_hashes, word_gain = _word_model()
    letters, letter_gain = _letter_model()
    rows: list[list[float]] = []
    for _, data, at in textbytes.blocks(texts):
        n = len(at) - 1
        data = textbytes.LOWER[data]
        starts, ends, owner = textbytes.words(data, at, _NOT_LETTERS)
        hashes = textbytes.substring_hashes(textbytes.prefix_sums(data), starts, ends)
        place = np.minimum(np.searchsorted(word_hashes, hashes), len(word_hashes) - 1)
        hit = word_hashes[place] == hashes
        total = np.bincount(owner, minlength=n)
        counts = np.bincount(owner[hit] * len(word_hashes) + place[hit], minlength=n * len(word_hashes)).reshape(n, -1)
        pairs = data[:-1].astype(np.int64) * 256 + data[1:]
        spots = np.flatnonzero(data[:-1] >= 0xC3)
        which = np.minimum(np.searchsorted(letters, pairs[spots]), len(letters) - 1)
        found = letters[which] == pairs[spots]
        text = np.searchsorted(at, spots[found], "right") - 1
        accents = np.bincount(text * len(letters) + which[found], minlength=n * len(letters)).reshape(n, -1)
        scale = np.minimum(1.0, EFFECTIVE_WORDS / np.maximum(total, 1))[:, None]
        evidence = (counts @ word_gain + 0.2 * accents @ letter_gain) * scale
        known = counts.sum(axis=1) + accents.sum(axis=1) > np.where(total < MIN_WORDS, -1, MIN_SHARE_OF_KNOWN * total)
        known &= total > 0
        rows += [e if k else [] for e, k in zip(evidence.tolist(), known.tolist(), strict=True)]
    return pa.array(rows, pa.list_(pa.float64()))


def _per_language(probability) -> Column:
    return F.array(*(F.log(probability(language)) for language in LANGUAGES))


def declared_evidence(declared: Column) -> Column:
    """Log probability of the declared tag, such as ``de`` or ``de-AT``, given each language."""
    tag = F.lower(F.substring_index(F.trim(declared), "-", 1))
    wrong = (1 - DECLARED_RIGHT) / (len(LANGUAGES) - 1)
    known = tag.isin(*LANGUAGES)
    return _per_language(lambda x: F.when(known, F.when(tag == x, DECLARED_RIGHT).otherwise(wrong)).otherwise(1.0))


def suffix_evidence(host: Column) -> Column:
    """Log probability of the host's last label given each language; neutral for other labels."""
    label = F.lower(F.substring_index(host, ".", -1))
    wrong = (1 - SUFFIX_RIGHT) / (len(LANGUAGES) - 1)
    spoken = F.coalesce(*(F.when(label.isin(*[s for s, x in SUFFIXES.items() if x == y]), F.lit(y)) for y in LANGUAGES))
    return _per_language(lambda x: F.when(spoken == x, SUFFIX_RIGHT).when(spoken.isNotNull(), wrong).otherwise(1.0))


def parent_domain(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def _plus(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _softmax(evidence: Column) -> Column:
    """Probabilities from log evidence."""
    raised = F.transform(F.array(evidence), lambda e: F.transform(e, lambda x: F.exp(x - F.array_max(e))))[0]
    return F.transform(F.array(raised), lambda r: F.transform(r, lambda x: x / F.aggregate(r, F.lit(0.0), lambda a, b: a + b)))[0]


def host_priors(judged: DataFrame) -> DataFrame:
    """``(host, prior)``: log prior of each language for each host, from the ``probability`` arrays
    of its documents."""
    sums = [F.sum(F.col("probability")[i]).alias(f"n{i}") for i in range(len(LANGUAGES))]
    path = new_work_dir(judged.sparkSession, "language-hosts")
    judged.groupBy("host").agg(*sums).write.parquet(path)
    hosts = judged.sparkSession.read.parquet(path).withColumn("parent", parent_domain(F.col("host")))

    def total(prefix: str) -> Column:
        return sum((F.col(f"{prefix}{i}") for i in range(len(LANGUAGES))), F.lit(0.0))

    everywhere = hosts.agg(*(F.sum(f"n{i}").alias(f"g{i}") for i in range(len(LANGUAGES)))).first()
    n_all = sum(x or 0.0 for x in everywhere)
    overall = [((x or 0.0) + 1.0) / (n_all + len(LANGUAGES)) for x in everywhere]
    parents = hosts.groupBy(F.col("parent").alias("above")).agg(*(F.sum(f"n{i}").alias(f"p{i}") for i in range(len(LANGUAGES))))
    prior = F.array(*(
        F.log((F.col(f"n{i}") + PRIOR_STRENGTH * (F.col(f"p{i}") + PRIOR_STRENGTH * overall[i]) / (total("p") + PRIOR_STRENGTH)) / (total("n") + PRIOR_STRENGTH))
        for i in range(len(LANGUAGES))
    ))
    return hosts.join(parents, F.col("parent").eqNullSafe(F.col("above"))).select("host", prior.alias("prior"))


def identify_language(docs: DataFrame, text: str = "text", declared: str | None = None, host: str | None = None) -> DataFrame:
    """``docs`` with ``language`` (null if none is likely enough) and ``language_probability``.

    ``declared`` and ``host`` name the columns with the declared language and the host; either may be
    missing. A null or empty text, and a longer one with hardly any known word, gets no language,
    whatever is declared around it; a short one without known words goes by what is declared. A null host shares its prior with all null hosts. Each row is
    judged by itself, so repeated rows agree. The input may not have columns of the two new names.
    """
    ship_library(docs.sparkSession)
    columns = docs.columns
    row = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"),
        F.col(f"`{text}`").cast("string").alias("text"),
        (F.col(f"`{declared}`") if declared else F.lit(None)).cast("string").alias("declared"),
        (F.col(f"`{host}`") if host else F.lit(None)).cast("string").alias("host"),
    )

    def with_evidence(df: DataFrame) -> DataFrame:
        around = _plus(declared_evidence(F.col("declared")), suffix_evidence(F.col("host")))
        return df.withColumn("of_text", text_evidence(F.col("text"))).withColumn("evidence", F.when(F.size("of_text") > 0, _plus(F.col("of_text"), around)))

    judged = with_evidence(row.select("text", "declared", "host")).select("host", _softmax(F.col("evidence")).alias("probability"))
    priors = broadcast_if_small(host_priors(judged).withColumnRenamed("host", "prior_host"))
    fused = with_evidence(row).join(priors, F.col("host").eqNullSafe(F.col("prior_host"))).withColumn("fused", _softmax(_plus(F.col("evidence"), F.col("prior"))))
    best = F.array_max("fused")
    language = F.element_at(F.array(*map(F.lit, LANGUAGES)), F.array_position("fused", best).cast("int"))
    return fused.select("row.*", F.when(best >= MIN_PROBABILITY, language).alias("language"), best.alias("language_probability"))


def _tags(html: Column) -> Column:
    """A page cut before each ``<``: every piece but the first starts with the inside of a tag."""
    return F.split(html, "<", -1)


def visible_text(html: Column) -> Column:
    """The text of a page without tags, comments, styles, scripts and character references; linear in its length.

    What a script holds after a ``<`` of its own stays. Null gives null.
    """
    def text(piece: Column, i: Column) -> Column:
        hidden = F.lower(F.substring(piece, 1, 6)).rlike("^(script|style|!--)")
        return F.when(i == 0, piece).when(hidden, "").otherwise(F.regexp_replace(piece, "^[^>]*>", ""))

    return F.regexp_replace(F.array_join(F.transform(_tags(html), text), " "), "&#?[A-Za-z0-9]{1,32};", " ")


def markup_language(html: Column) -> Column:
    """What the first ``html`` tag declares as the page's language, or null."""
    roots = F.filter(_tags(html), lambda piece: F.lower(F.substring(piece, 1, 4)) == "html")
    return F.nullif(F.regexp_extract(F.try_element_at(roots, F.lit(1)), r"""(?i)^html\s[^>]*?\blang\s*=\s*["']?([a-z]+(?:-[a-z0-9]+)?)""", 1), F.lit(""))


def identify_everywhere(documents: DataFrame, pages: DataFrame) -> DataFrame:
    """``(doc_id, page_id, language, language_probability)``: one row for each document and each page.

    Pages declare a language in their markup and have a host in their address; its last label and the other pages of
    the host and its domain count too. For documents, ``lang`` is the declared language and ``source`` stands for the host.
    """
    texts = documents.select("doc_id", F.lit(None).cast("long").alias("page_id"), F.col("text").cast("string"), F.col("lang").alias("declared"), F.col("source").alias("host"))
    host = F.nullif(F.regexp_replace(host_of(F.col("url")), ":[0-9]*$", ""), F.lit(""))
    read = pages.select(F.lit(None).cast("long").alias("doc_id"), "page_id", visible_text(F.col("html")).alias("text"), markup_language(F.col("html")).alias("declared"), host.alias("host"))
    judged = identify_language(texts.unionByName(read), declared="declared", host="host")
    return judged.select("doc_id", "page_id", "language", "language_probability")


def run_identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and every page."""
    t = ParquetTables(spark, tables_dir)
    return identify_everywhere(t("documents"), t("pages"))
