"""Quality rules for documents: clean line by line, then judge what is left.

Every line is tested against punctuation, navigation and boilerplate rules.
Lines that fail are removed, and a document is rejected when the removed lines
held too much of its text, or when it fails the basic length and repetition
rules.  Everything is built from Spark SQL functions, one document per row, so
there is no shuffle and no key that could grow hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.components import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: Marks that prose rarely uses: markup, currency and table characters.
SYMBOLS = r"[#*$%&|<>]"
#: Marks of shouting or markup, counted against a line's length.
NOISE = r"[#*$%&<>{}\[\]\\^~=_]|[!?]{2}"
#: Separators between the entries of a menu or breadcrumb line.
MENU_MARKS = r"[|»›•·>](?!\S)"
#: Phrases of notices that sites repeat under every page.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|copyright \(c\)|licen[sc]ed under|public license|privacy policy|"
    r"terms of (?:use|service)|cookie (?:policy|settings)|accept (?:all )?cookies|enable javascript|"
    r"subscribe to our newsletter|sign up for our newsletter|click here to)\b"
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "n_lines", "n_removed_lines", "lost_share", "clean_text", "kept")


def line_fails(line: Column, max_noise: float, min_menu_marks: int, min_menu_share: float,
               min_boilerplate: float) -> Column:
    """Whether one line breaks the punctuation, navigation or boilerplate rule.

    Every rule is set against the line's length, as a line can be a whole paragraph
    of prose that quotes a few words or mentions a policy.
    """
    phrases = F.length(line) - F.length(F.regexp_replace(line, BOILERPLATE, ""))
    marks = F.regexp_count(line, F.lit(MENU_MARKS))
    # Most lines match no rule at all, which one search finds out.
    return F.rlike(line, F.lit(f"{NOISE}|{MENU_MARKS}|{BOILERPLATE}")) & (
        (F.regexp_count(line, F.lit(NOISE)) > max_noise * F.length(line))
        | ((marks >= min_menu_marks) & (marks >= min_menu_share * F.regexp_count(line, F.lit(f"{WORD}+"))))
        | ((phrases > 0) & (phrases >= min_boilerplate * F.length(F.trim(line)))))


def _hash_windows(df: DataFrame, window: int) -> DataFrame:
    """Turn the words in ``windows`` into one hash for each run of ``window`` words, in order.

    Hashes of short runs are paired into hashes of runs up to twice as long, so
    a window of eight costs three passes over an array instead of eight hashes
    at every word.  Each pass is a column of its own, which Spark computes once.
    """
    length = 1
    while length < window:
        step = min(length, window - length)
        n = F.greatest(F.size("windows") - step, F.lit(0))
        df = df.withColumn("windows", F.zip_with(
            F.slice("windows", 1, n), F.slice("windows", step + 1, n), lambda a, b: F.xxhash64(a, b)))
        length += step
    return df


def _is_repeated(placed: Column, item: Column, i: Column) -> Column:
    """Whether a neighbour in hash order has the same hash."""
    same = lambda j: F.coalesce(F.get(placed, j)["hash"] == item["hash"], F.lit(False))
    return same(i - 1) | same(i + 1)


def _covered(starts: Column, window: int) -> Column:
    """Positions covered by windows of one length at ascending starts."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        starts, zero,
        lambda a, s: F.struct((s + window).alias("end"),
                              (a["total"] + s + window - F.greatest(a["end"], s)).alias("total")),
        lambda a: a["total"])


def judge_documents(docs: DataFrame, min_words: int = 20, window: int = 8, max_repeated: float = 0.3,
                    max_noise: float = 0.08, min_menu_marks: int = 3, max_lost: float = 0.4,
                    min_menu_share: float = 0.15, min_boilerplate: float = 0.15) -> DataFrame:
    """Measure every document, clean its lines and decide whether to keep it.

    ``docs`` needs a ``text`` column; all its columns are returned, followed by
    ``MEASURES`` (an input column with one of those names is replaced):

    * ``n_words``, ``word_chars``, ``n_symbols``: words, their characters, and symbol characters;
    * ``n_dup_lines``: lines with a word that equal an earlier line;
    * ``n_repeat_words``: words inside ``window``-word runs that occur twice or more in the text;
    * ``base_failed``: under ``min_words`` words, or more than ``max_repeated`` of them repeated;
    * ``n_lines``, ``n_removed_lines``, ``lost_share``: lines with a word, those
      that failed a line rule, and the share of characters they held;
    * ``clean_text``: the text without the failed lines;
    * ``kept``: false if ``base_failed`` or more than ``max_lost`` of the text was lost.

    A line is navigation if it has ``min_menu_marks`` separators and they make up
    ``min_menu_share`` of its words, and boilerplate if notices make up
    ``min_boilerplate`` of its characters.

    A null or empty text has no words, so it fails; its ``clean_text`` is empty.
    Equal rows are judged alike and all are returned; no rows give no rows.
    """
    own = [c for c in docs.columns if c not in MEASURES]
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"),
        F.coalesce(F.col("text"), F.lit("")).alias("body"),
    ).select(
        "doc", "body",
        F.array_remove(F.split("body", WHITE_SPACE), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: F.rlike(x, F.lit(WORD))).alias("lines"),
    )
    counted = split.select(
        "doc", "lines", F.col("words").alias("windows"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: ~line_fails(
            x, max_noise, min_menu_marks, min_menu_share, min_boilerplate)).alias("good_lines"),
    )
    hashed = _hash_windows(counted, window)
    # Most texts repeat no window; only the others pay for sorting.
    placed = hashed.select(
        "*",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(F.transform(
            "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).alias("placed"),
    )
    starts = F.array_sort(F.transform(
        F.filter("placed", lambda x, i: _is_repeated(F.col("placed"), x, i)), lambda x: x["at"]))
    chars = lambda lines: F.length(F.array_join(lines, ""))
    measured = placed.select(
        "doc", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered(starts, window), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("good_lines")).cast("long").alias("n_removed_lines"),
        F.coalesce(1 - F.try_divide(chars("good_lines"), chars("lines")), F.lit(0.0)).alias("lost_share"),
        F.array_join("good_lines", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeated) * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))
    return judged.select(*[F.col("doc")[c].alias(c) for c in own], *MEASURES)


def keep_clean_documents(docs: DataFrame, **rules: float) -> DataFrame:
    """The documents that pass, with failed lines taken out of their text.

    Returns the columns of ``docs``; ``n_chars``, if there is one, counts the new text.
    """
    # Spark would copy the whole chain of measures into a filter that it moves
    # towards the scan, so the verdicts are written before they are used.
    judged = judge_documents(docs, **rules)
    own = [c for c in docs.columns if c in judged.columns and c != "text"]
    kept = cut_lineage(judged.select(*dict.fromkeys([*own, "clean_text", "kept"]))).where("kept")
    replaced = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    types = dict(docs.dtypes)
    return kept.select(*[replaced[c].cast(types[c]).alias(c) if c in replaced else F.col(f"`{c}`")
                         for c in docs.columns])
