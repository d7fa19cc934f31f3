"""Quality rules: a table of thresholds on what a text is made of, checked in one projection.

Each rule bounds one count, or one count as a share of another. :func:`judged` turns the
table into column expressions over the text alone, so a corpus is judged in a single
scan without a shuffle. Shares are compared as whole numbers and never rounded.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # a power of two

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "not", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "und", "von", "zu",
    "dans", "des", "du", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "un", "une",
    "con", "de", "del", "el", "en", "las", "los", "no", "para", "por", "se", "una", "y",
)


class Rule(NamedTuple):
    """Bounds on ``part``, or with ``whole`` on how many ``part`` there are per 100 ``whole``; None is no bound."""

    name: str
    part: str
    whole: str | None
    least: int | None
    most: int | None


BASE_RULES = (
    Rule("too short", "n_words", None, 20, None),
    Rule("repeats itself", "n_repeat_words", "n_words", None, 30),
)
RULES = (
    Rule("short or long words", "word_chars", "n_words", 200, 1500),
    Rule("symbols", "n_symbols", "n_words", None, 10),
    Rule("shouting", "n_exclamations", "n_words", None, 50),
    Rule("no running text", "n_stop_words", "n_words", 2, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 60),
    Rule("lists", "n_bullet_lines", "n_lines", None, 90),
    Rule("cut-off lines", "n_ellipsis_lines", "n_lines", None, 30),
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of eight found twice or more; windows are compared by 64-bit hash."""
    def covered(at):
        """Words under the windows that start at the ascending places ``at``."""
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(at, start, lambda s, i: F.struct(
            (s["n"] + WINDOW - F.greatest(s["end"] - i, F.lit(0))).alias("n"), (i + WINDOW).alias("end")), lambda s: s["n"])

    def twice(windows):
        """The same for all windows whose hash another one shares; sorting puts these side by side."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows):
            def like(x, j):
                return F.coalesce(F.get(rows, j)["h"] == x["h"], F.lit(False))
            return F.filter(rows, lambda x, j: like(x, j - 1) | like(x, j + 1))

        return covered(F.sort_array(F.transform(_let(placed, repeated), lambda x: x["i"])))

    def joined(hashes, width):
        """Hashes of twice ``width`` words from the hashes of ``width``; the last ones reach beyond the text."""
        if width == WINDOW:
            return F.slice(hashes, 1, F.size(hashes) - WINDOW + 1)
        after = F.slice(hashes, width + 1, F.size(hashes))
        return _let(F.zip_with(hashes, after, lambda a, b: F.xxhash64(a, b)), lambda h: joined(h, 2 * width))

    found = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(joined(h, 1), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), twice(w)).otherwise(0)))
    return F.when(F.size(words) > WINDOW, found).otherwise(0)


def measures(text: Column) -> Column:
    """What a text is made of, as a struct of counts; null counts as empty.

    Words are runs of characters other than white space, lines are split at line
    feeds, and only lines with a word count.
    """
    text = F.coalesce(text, F.lit(""))

    def without(characters):
        return F.char_length(text) - F.char_length(F.translate(text, characters, ""))

    def counts(words, lines):
        return {
            "n_words": F.size(words),
            "word_chars": F.char_length(text) - without(SPACES),
            "n_symbols": without(SYMBOLS),
            "n_exclamations": without("!"),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda x: F.ltrim(x).rlike("^[-*•‣◦]"))),
            "n_ellipsis_lines": F.size(F.filter(lines, lambda x: F.rtrim(x).rlike(r"(\.\.\.|…)$"))),
            "n_repeat_words": _repeat_words(words),
        }

    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " ", -1), "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.char_length(F.translate(x, SPACES, "")) > 0)
    return _let(F.struct(words.alias("words"), lines.alias("lines")), lambda t: F.struct(
        *[c.cast("long").alias(name) for name, c in counts(t["words"], t["lines"]).items()]))


def failed(rules, counts: Column) -> Column:
    """The names of the ``rules`` that a text with these ``counts`` breaks, in the order of the table."""
    def broken(rule):
        part, scale = counts[rule.part], F.lit(1)
        if rule.whole is not None:
            part, scale = 100 * part, counts[rule.whole]
        too_low = part < rule.least * scale if rule.least is not None else F.lit(False)
        too_high = part > rule.most * scale if rule.most is not None else F.lit(False)
        return F.when(too_low | too_high, F.lit(rule.name))

    return F.array_compact(F.array(*[broken(r) for r in rules]))


def judged(docs: DataFrame, text_col: str = "text", rules=BASE_RULES + RULES, counts: str = "counts", broken: str = "broken") -> DataFrame:
    """``docs`` with each text's ``counts`` and the names of the rules it has ``broken``.

    A text is good when it breaks none. Null and empty texts have no words and break
    the rule on length; every row is judged by itself, so repeated rows get equal
    results. All columns are kept; those named like the two new ones are replaced.
    """
    return docs.withColumn(counts, measures(F.col(text_col))).withColumn(broken, failed(rules, F.col(counts)))


def ruled_documents(spark, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, with the counts that decide it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    base = F.arrays_overlap("broken", F.array(*[F.lit(r.name) for r in BASE_RULES]))
    return judged(docs).select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines", "counts.n_repeat_words",
        base.alias("base_failed"), (F.size("broken") == 0).alias("kept"))
