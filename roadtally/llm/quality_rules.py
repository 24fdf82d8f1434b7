"""Rules that keep readable documents, compiled from a table into one projection.

All measures are built-in column expressions, so the scan, the measures and
the verdict run as one stage without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of prose, a language a line: English, German, French, Spanish, Italian, Portuguese, Dutch,
# Swedish, Danish and Norwegian, Finnish, Polish, Czech, Romanian, Hungarian, Turkish, Vietnamese, Indonesian, Greek,
# Russian, Ukrainian.
STOP_WORDS = (
    "the of and to in is that it for on with as was be by this are from at or an have not",
    "der die und das von zu den mit ist des im nicht ein eine dem sich auch als auf für",
    "de la le et les des en un une du que est pour qui dans sur par au pas avec",
    "que el en y a los se del las un por con no una su para es al lo como",
    "di il che la in non si per un è una con del da come le nel dei sono gli della alla",
    "que não do da em um para com uma os no se na por mais dos como mas ao das",
    "de van het een en in is dat op te zijn met voor niet aan er om ook als bij",
    "och att det i en på är som för av med den till inte om ett har de var",
    "og i at det er en til på som med for af av den ikke de har et var",
    "ja on ei se että oli hän mutta kun niin ovat myös tai kuin sen joka hänen",
    "w i na z do nie się to że jest od za po jak przez dla o ale",
    "a v se na je že to z do s o i za by pro od jak ale",
    "și de în a la cu pe care nu din să o un pentru este mai",
    "a az és hogy nem is egy ez meg de van volt csak már",
    "ve bir bu da de için ile çok olarak daha gibi ne var olan",
    "và của là có trong được cho không một các những với này đã",
    "yang dan di dengan untuk dari ini itu pada tidak dalam adalah ke akan",
    "και το να του η της με που την από για στο δεν τα οι",
    "и в не на что с по как это из у к за от но для его то же",
    "і в на не що з до як та у за це від про для його",
)
# Letters of scripts whose languages the list lacks: Armenian to Georgian and the Indic ones, East Asian ones.
OTHER_SCRIPTS = "[\u0530-\u1cff\u2e80-\uffdc]"


class Rule(NamedTuple):
    """A document passes if ``measure`` lies between the bounds, if it has fewer words than ``from_words``, or not ``only_if``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    only_if: str = "true"


RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeats_itself", "n_repeat_words / n_words", most=0.2),
    Rule("word_length", "word_chars / n_words", least=2, most=12),
    Rule("symbols", "n_symbols / n_words", most=0.1),
    Rule("stop_words", "n_stop_words / n_words", least=0.06, from_words=40, only_if="2 * n_other_script < word_chars"),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.5, from_words=40),
)

# Words of the windows found at least twice: window starts are sorted by
# window, those with an equal neighbour are put in order, and each then adds
# the words up to the next start, a whole window at most.
_REPEAT_WORDS = """
aggregate(transform(sort_array(transform(
    filter(by_run, (x, i) -> x.run <=> get(by_run, i - 1).run or x.run <=> get(by_run, i + 1).run), x -> x.at)),
    x -> cast(x as long)), struct(0L as total, cast(null as long) as last),
    (a, x) -> struct(a.total + coalesce(least(5L, x - a.last), 5L) as total, x as last), a -> a.total)"""


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts that the rules use, all of them long: n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words, n_stop_words and n_other_script (letters of scripts without stop words).

    A word is a run of characters other than space and tab to carriage return.
    A null text counts as empty. Columns of these names are replaced.
    """
    stop = ", ".join(f"'{w}'" for w in sorted(set(" ".join(STOP_WORDS).split())))
    text = F.coalesce(F.col(text_column), F.lit(""))
    kept = docs.select(F.struct(*docs.columns).alias("row"), text.alias("text"))
    kept = kept.select("row", "text", F.expr(r"filter(split(text, '[ \\x09-\\x0D]+'), w -> w <> '')").alias("words"),
                       F.expr(r"filter(split(text, '\n'), l -> l rlike '[^ \\x09-\\x0D]')").alias("lines"))
    kept = kept.select("*", F.expr(
        "if(size(words) < 5, array(), transform(sequence(0, size(words) - 5), i -> "
        "xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))").alias("runs"))
    kept = kept.select("*", F.expr(
        "if(size(array_distinct(runs)) = size(runs), array(), "
        "sort_array(transform(runs, (r, i) -> struct(r as run, i as at))))").alias("by_run"))
    counts = {
        "n_words": F.expr("size(words)"),
        "word_chars": F.expr(r"length(translate(text, ' \t\n\x0b\f\r', ''))".replace(r"\x0b", "\x0b").replace(r"\f", "\f")),
        "n_symbols": F.expr("length(text) - length(translate(text, '#*$%&|<>', ''))"),
        "n_lines": F.expr("size(lines)"),
        "n_dup_lines": F.expr("size(lines) - size(array_distinct(lines))"),
        "n_repeat_words": F.expr(_REPEAT_WORDS),
        "n_stop_words": F.expr(f"size(filter(words, w -> w in ({stop})))"),
        "n_other_script": F.regexp_count("text", F.lit(OTHER_SCRIPTS)),
    }
    # A filter on a count would otherwise be moved below the steps above, each use of a step repeating it whole.
    measured = F.inline(F.array(F.struct(*[value.cast("long").alias(name) for name, value in counts.items()])))
    return kept.select("row", measured).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in counts], *counts)


def failed_rules(rules: tuple[Rule, ...] = RULES):
    """The names of the rules that a row of measures breaks, as an array column."""
    def broken(rule: Rule):
        value = F.coalesce(F.try_divide(*[F.col(x) for x in rule.measure.split(" / ")])
                           if " / " in rule.measure else F.col(rule.measure), F.lit(0))
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        return F.when((low | high) & (F.col("n_words") >= rule.from_words) & F.expr(rule.only_if), F.lit(rule.name))

    return F.array_compact(F.array(*map(broken, rules)))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with their measures, ``failed`` (names of broken rules) and ``kept`` (none is broken).

    Rows with a null or empty text are rejected as too short; equal rows are
    judged alike. Columns named like a measure or verdict are replaced.
    """
    docs = docs.drop("failed", "kept")
    return text_measures(docs, text_column).withColumn("failed", failed_rules(rules)).withColumn(
        "kept", F.size("failed") == 0)
