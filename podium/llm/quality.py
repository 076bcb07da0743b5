"""Quality rules, line first.

Every line is judged by its own: navigation, boilerplate and lines broken up by
symbols go, and so do menus of short lines above or below the running text. What
remains is the cleaned text, and a document that loses too much of its text, or
fails the rules for whole documents, is rejected. All of it is one pass of
built-in expressions over each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
#: Phrases that mark legal notices and calls to action rather than text.
BOILERPLATE = (
    "all rights reserved", "licensed under", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "use of cookies", "accept cookies", "lorem ipsum", "enable javascript", "click here", "sign up for", "subscribe to",
)
#: A separator standing alone, as between the entries of a menu, or the same sign three times or more, as in
#: decorated and broken text. Signs that belong to a word or number, such as 5 % or $10, are not matched.
_MARKS = r"(?<!\S)[|•·»›>](?!\S)|([#*$%&|<>=~^_])\1\1++"
_BLANK = r"^[\x20\x09-\x0D]*$"
#: Up to four words, the last of which ends without closing punctuation of any script. Numbered and marked list
#: items and lines of code are none.
_ENTRY = r"""^\s*+(?![-–*+•\d])(?!.*[={}<>;])(?:\S++\s++){0,3}\S*[^\s.!?:;,…。！？：；，、।؟،؛۔)\]"'”’»」』）]\s*$"""
_PARAGRAPH = 100  # characters of a line that is surely running text


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words between ASCII white space, in order."""
    return F.array_remove(F.split(text, _SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text has at least twice.

    Sorted hashes single out the windows that may be repeated; only those are
    then compared as text.
    """
    place_bits = 30  # of each sorted number; the rest is the window's hash

    def covered(places: Column) -> Column:
        # Each repeated window covers the words from its own place up to the next repeated one's, three at most.
        following = F.concat(F.slice(places, 2, F.size(places)), F.array(F.lit(1 << 30)))
        reach = F.zip_with(places, following, lambda a, b: F.when(a.isNull(), 0).otherwise(F.least(b - a, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def alike(values: Column, part) -> Column:
        """The values of which a neighbour has the same ``part``."""
        same = lambda v, i: F.coalesce(part(v) == part(F.get(values, i)), F.lit(False))
        return F.filter(values, lambda v, i: same(v, i - 1) | same(v, i + 1))

    def count(w: Column) -> Column:
        def window(i: Column) -> list[Column]:
            return [F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)]

        def exact(maybe: Column) -> Column:
            place = lambda v: v.bitwiseAND(F.lit((1 << place_bits) - 1)).cast("int")
            texts = F.transform(maybe, lambda v: F.struct(F.concat_ws(" ", *window(place(v))).alias("window"), place(v).alias("place")))
            repeated = let(F.sort_array(texts), lambda t: alike(t, lambda v: v["window"]))
            return let(F.sort_array(F.transform(repeated, lambda v: v["place"])), covered)

        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.shiftleft(F.xxhash64(*window(i)), place_bits).bitwiseOR(i.cast("long"))
        )
        maybe = let(F.sort_array(hashes), lambda h: alike(h, lambda v: F.shiftright(v, place_bits)))
        return F.when(F.size(w) >= 3, let(maybe, lambda m: F.when(F.size(m) > 0, exact(m)).otherwise(0))).otherwise(0)

    return let(words, count)


def line_passes(line: Column) -> Column:
    """Whether a line is text: not made of boilerplate, and with fewer than one mark to four words.

    A line is boilerplate if such phrases hold an eighth of its characters or
    more; an article may mention a privacy policy. Marks are free-standing
    separators and repeated signs; one or two never fail a line.
    """

    def boilerplate(lower: Column) -> Column:
        found = lower.contains(BOILERPLATE[0])
        for phrase in BOILERPLATE[1:]:
            found |= lower.contains(phrase)
        others = F.regexp_replace(lower, "|".join(BOILERPLATE), "")
        return found & (8 * (F.length(lower) - F.length(others)) >= F.length(F.trim(lower)))

    marks = F.regexp_count(line, F.lit(_MARKS))
    broken = (marks >= 3) & (marks * 4 >= F.size(F.split(F.trim(line), _SPACE)))
    return ~(let(F.lower(line), boilerplate) | broken)


def passing_lines(lines: Column) -> Column:
    """The lines that are text by themselves and do not stand in a menu.

    A menu is three or more entries above all text of a page or below it:
    lines of up to four words and 30 characters without closing punctuation.
    Blank and failing lines between them do not count. Only pages with at least
    one whole paragraph on a line have menus; poems, lyrics, lists and code
    consist of short lines and stay, as do short lines between paragraphs.
    """

    def kind(line: Column) -> Column:
        entry = (F.length(F.trim(line)) <= 30) & line.rlike(_ENTRY)
        text = F.when(F.length(line) >= _PARAGRAPH, "p").otherwise("t")
        return F.when(~line_passes(line), "x").when(line.rlike(_BLANK), "b").when(entry, "e").otherwise(text)

    def without_menus(kinds: Column) -> Column:
        def cut(run: Column) -> Column:
            return F.when(F.length(F.translate(run, "bx", "")) >= 3, F.translate(run, "e", "x")).otherwise(run)

        top, bottom = F.regexp_extract(kinds, "^[bex]*+", 0), F.regexp_extract(kinds, "(?<![bex])[bex]++$", 0)
        middle = F.substring(kinds, F.length(top) + 1, F.length(kinds) - F.length(top) - F.length(bottom))
        return F.concat(cut(top), middle, cut(bottom))

    # One letter for each line; "x" goes.
    kinds = let(F.array_join(F.transform(lines, kind), ""), lambda k: F.when(k.contains("p") & k.contains("e"), without_menus(k)).otherwise(k))
    return let(F.split(kinds, ""), lambda k: F.filter(lines, lambda line, i: F.get(k, i) != "x"))


def quality_rules(
    docs: DataFrame, least_words: int = 50, most_repeated: int = 50, most_lost: int = 30, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Measures, verdict and cleaned text of every document.

    Returns ``id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, clean_text``. ``base_failed``: fewer than ``least_words``
    words, or more than ``most_repeated`` percent of them in repeated three-word
    windows. A document is kept if it passes and its failing lines hold at most
    ``most_lost`` percent of its characters. A null or empty text has no words,
    so it is rejected; its clean text is empty. Repeated rows are judged alike.
    """
    return _judged(docs, F.col(id), text, least_words, most_repeated, most_lost)


def clean_documents(
    docs: DataFrame, least_words: int = 50, most_repeated: int = 50, most_lost: int = 30, text: str = "text"
) -> DataFrame:
    """The documents that pass the quality rules, with all their columns and the cleaned text."""
    judged = _judged(docs, F.struct("*").alias("document"), text, least_words, most_repeated, most_lost)
    own = [F.col("clean_text").alias(c) if c == text else F.col(f"document.`{c}`") for c in docs.columns]
    return judged.filter("kept").select(*own)


def _judged(docs: DataFrame, carried: Column, text: str, least_words: int, most_repeated: int, most_lost: int) -> DataFrame:
    """Measures and verdict of every row, behind one column that is carried along."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(carried, whole.alias("_text"))
    name = rows.columns[0]
    rows = rows.select(name, "_text", words_of(F.col("_text")).alias("words"), F.split("_text", "\n").alias("lines"))
    with_word = F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        name,
        F.length("_text").alias("_length"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(with_word, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(passing_lines(F.col("lines")), "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    lost = 100 * (F.col("_length") - F.length("clean_text")) > most_lost * F.col("_length")
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost).drop("_length").select(
        name, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"
    )
