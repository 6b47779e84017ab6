"""Quality rules by distribution: a document is kept if its characters and words are spread like prose.

Each document gives two histograms, one of character classes and one of common words by rank group.
They are compared with a reference for each language by Jensen-Shannon distance, and the closest
language counts. Short documents have noisy histograms: below a minimum length they are not judged by
them, and above it the limit is wider the fewer words there are.

All of it is built-in column functions on the document's own row. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sources import ParquetTables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Words from which the two histograms are judged.
MIN_CLASS_WORDS, MIN_COMMON_WORDS = 50, 100
MAX_CLASS_DISTANCE = 0.15
MAX_WORD_DISTANCE = 0.29
# Added to either limit, divided by the square root of the number of words.
SHORT_ALLOWANCE = 0.5

SPACE = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = "0123456789"

# Usual shares of white space, capitals, digits, symbols and all other characters in prose.
CHARACTER_SHARES = {"de": [0.145, 0.055, 0.005, 0.0005, 0.7945], "en": [0.17, 0.025, 0.005, 0.0005, 0.7995], "es": [0.165, 0.025, 0.005, 0.0005, 0.8045], "fr": [0.165, 0.025, 0.005, 0.0005, 0.8045]}
# Each language's common words in three groups, the most common first.
COMMON_WORDS = {
    "de": ["der die und in", "den von zu das mit sich des auf", "für ist im dem nicht ein eine als auch es an er hat dass sie nach bei um am sind"],
    "en": ["the of and to", "in a is that for it as was", "with be by on not he his but at are this have from or had an they which you were"],
    "es": ["de la que el", "en y a los se del las un", "por con no una su para es al lo como más o pero sus le ha me si sin"],
    "fr": ["de la le et", "les des en un du une que est", "pour qui dans a par plus pas au sur ne se ce il sont être avec aux ou mais"],
}
# Usual shares of the three groups and of all other words.
WORD_SHARES = [0.15, 0.12, 0.12, 0.61]


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE_CLASS), "")


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Windows are sorted as hashes whose low bits hold the window's place, so equal ones are neighbours
    and a text of n words takes n log n steps.
    """

    def counted(w: Column, mask: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")))

        # In ascending order, equal windows lie between the hash with all low bits clear and all set.
        before, after = (lambda x: x.bitwiseAND(F.bitwise_not(mask))), (lambda x: x.bitwiseOR(mask))
        twice = _let(F.sort_array(windows), lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1) >= before(x), F.lit(False)) | F.coalesce(F.get(s, k + 1) <= after(x), F.lit(False))))
        found = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))
        steps = _let(found, lambda p: F.transform(p, lambda x, k: F.coalesce(F.least(x - F.get(p, k - 1), F.lit(3).cast("long")), F.lit(3).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def low_bits(w: Column) -> Column:
        return F.pow(F.lit(2.0), F.length(F.bin(F.size(w).cast("long")))).cast("long") - 1

    return _let(words, lambda w: F.when(F.size(w) >= 4, _let(low_bits(w), lambda mask: counted(w, mask))).otherwise(F.lit(0).cast("long")))


def divergence(observed: list[Column], reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of shares."""
    total = F.lit(0.0)
    for p, q in zip(observed, reference, strict=True):
        middle = (p + q) / 2
        total += F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0) + F.lit(q) * F.log2(F.lit(q) / middle)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts, the two distances and ``kept``.

    A null text is empty. A document fails the base rules with fewer than MIN_WORDS words or with more
    than MAX_REPEAT_PERCENT of them in repeated windows; the others are kept if both histograms are near
    those of a language. Each row is judged by itself, so repeated rows agree. The input may not have
    columns of the new names.
    """
    content = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    words = words_of(content)
    every = sorted({x for groups in COMMON_WORDS.values() for g in groups for w in g.split() for x in (w, w.capitalize())})
    taken = {c.lower() for c in docs.columns}
    found, spaces, shares_seen, groups_seen = (next(n for n in (f"{name}{'_' * k}" for k in range(len(taken) + 1)) if n not in taken) for name in ("found", "spaces", "shares", "groups"))
    # One step per column that several later ones use.
    measured = docs.withColumn(found, _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_words(w).alias("n_repeat_words"),
        F.transform(F.filter(w, lambda x: x.isin(every)), F.lower).alias("common"),
    ))).withColumn(spaces, count_of(content, SPACE)).withColumn("n_symbols", count_of(content, SYMBOLS).cast("long"))
    measured = measured.withColumn("n_words", F.col(f"{found}.n_words")).withColumn("word_chars", (F.length(content) - F.col(spaces)).cast("long"))
    measured = measured.withColumn("n_dup_lines", duplicate_lines(content).cast("long")).withColumn("n_repeat_words", F.col(f"{found}.n_repeat_words"))
    length = F.greatest(F.length(content), F.lit(1))
    capitals, digits = count_of(content, CAPITALS), count_of(content, DIGITS)
    shares = [x / length for x in (F.col(spaces), capitals, digits, F.col("n_symbols"))]
    measured = measured.withColumn(shares_seen, F.array(*shares))
    seen = [F.col(shares_seen)[i] for i in range(4)]
    seen.append(F.greatest(1 - sum(seen[1:], seen[0]), F.lit(0.0)))
    class_distance = F.least(*(divergence(seen, reference) for reference in CHARACTER_SHARES.values()))

    def share_of(group: str) -> Column:
        return F.size(F.filter(f"{found}.common", lambda x: x.isin(group.split()))) / F.greatest("n_words", F.lit(1))

    grouped = [[share_of(group) for group in groups] for groups in COMMON_WORDS.values()]
    measured = measured.withColumn(groups_seen, F.array(*(F.array(*g) for g in grouped)))
    word_distance = F.least(*(
        divergence([*(F.col(groups_seen)[i][j] for j in range(3)), F.greatest(1 - F.col(groups_seen)[i][0] - F.col(groups_seen)[i][1] - F.col(groups_seen)[i][2], F.lit(0.0))], WORD_SHARES)
        for i in range(len(COMMON_WORDS))
    ))
    measured = measured.withColumn("class_distance", class_distance).withColumn("word_distance", word_distance)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    allowance = SHORT_ALLOWANCE / F.sqrt(F.greatest("n_words", F.lit(1)))
    like_prose = ((F.col("n_words") < MIN_CLASS_WORDS) | (F.col("class_distance") <= MAX_CLASS_DISTANCE + allowance)) & (
        (F.col("n_words") < MIN_COMMON_WORDS) | (F.col("word_distance") <= MAX_WORD_DISTANCE + allowance))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & like_prose).drop(found, spaces, shares_seen, groups_seen)


def run_judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document, with its counts and distances."""
    judged = judge_quality(ParquetTables(spark, tables_dir)("documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")
