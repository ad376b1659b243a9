"""Drops lines whose template recurs across documents (menus, notices, log output).

Lines go down a tree of fixed depth, as log parsers do: first by their number of tokens, then by
their leading tokens, where a token with a digit counts as a variable field.  Two kinds of
template are read off its leaves:

* lines that are equal once their tokens with digits are masked, and
* lines of one leaf that agree in half of the sections of their remaining tokens; the other
  sections hold variable fields too.  Each combination of sections is counted on its own, so a
  leaf can hold any number of templates beside ordinary lines.

A template recurs if more than ``DOCUMENTS`` different texts hold it.  Copies of a document must
not make its own lines look like boilerplate.  Equal texts therefore count once, and edited copies
count once together: if all but a quarter of a text's lines fit n texts or more, it counts as one
n-th.  A page with lines of its own counts in full, however common its other lines are; for lines
as long as those of an article, most of its lines must be its own.

In a large corpus short lines recur by chance.  A template of few words must therefore stand in
clearly more texts than is likely for as many lines of its length, given how frequent its words are
in the other short lines.

Everything runs as DataFrame operations.  What is counted, sorted and joined are hashes; whole
texts move once, to be joined with the flags of their lines.

Defined cases: blank lines stay and count for nothing; NULL texts stay NULL; a text that loses
all its lines becomes empty; line ends are line feeds, and those of dropped lines go with them.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cascata.session import checkpoint_root
from cascata.sources.files import load_table

# A template recurs in more than this many documents.
DOCUMENTS = 6
# A text counts in full for a short line if more than this share of its lines fits no other text.
OWN_LINES = 0.25
# The same for a line of more than so many tokens, which is rather a paragraph of an article.
NOTICE_TOKENS = 20
OWN_LINES_OF_ARTICLES = 0.5
# Lines of up to this many tokens may recur by chance, and count beyond this multiple of what is expected.
CHANCE_TOKENS = 8
CHANCE_MARGIN = 3
LEADING_TOKENS = 3
# The tokens below the tree fall into this many sections, of which a template fixes this share.
SECTIONS = 4
FIXED_SECTIONS = 0.5

_VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*"


def masked(line: Column) -> Column:
    """The line without outer spaces and with ``<*>`` for each token that has a digit."""
    trimmed = F.trim(line)
    return F.when(line.rlike("[0-9]"), F.regexp_replace(trimmed, _VARIABLE, "<*>")).otherwise(trimmed)


def _leaf(tokens: Column) -> Column:
    return F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS))


def _sections(tokens: Column) -> Column:
    """Hashes of the sections of the tokens below the tree; an empty section is NULL."""
    below = F.size(tokens) - LEADING_TOKENS
    hashes = []
    for number in range(SECTIONS):
        start, stop = (F.floor(below * n / SECTIONS).cast("int") for n in (number, number + 1))
        part = F.slice(tokens, start + LEADING_TOKENS + 1, stop - start)
        hashes.append(F.when((below > 0) & (stop > start), F.xxhash64(part)))
    return F.array(*hashes)


def _words(line: Column) -> Column:
    """Words as they are counted: lower case, without punctuation."""
    return F.split(F.translate(F.lower(line), ".,;:!?\"'()", ""), r"\s+")


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("length"))


def _lines(documents: DataFrame, text: str) -> DataFrame:
    """One row for each line that is not blank: key of its text, number, template, leaf, sections."""
    # Masked inside the array, so that the pattern runs once for each line.
    lines = F.transform(F.split(text, "\n"), masked)
    # Keyed in a step of its own; next to the explosion the whole text would be hashed for each line.
    keyed = documents.select(F.col(text), _text_key(F.col(text)).alias("key"))
    split = keyed.select("key", F.posexplode(lines).alias("number", "line"))
    tokens = F.split("line", " ")
    return split.filter("line != ''").select(
        "key", "number", F.xxhash64("line").alias("template"), _leaf(tokens).alias("leaf"), _sections(tokens).alias("sections"),
        (F.size(tokens) <= NOTICE_TOKENS).alias("brief"),
        F.when(F.size(tokens) <= CHANCE_TOKENS, F.col("line")).alias("short"),
    )


def _combinations(leaf: Column, sections: Column) -> Column:
    """Hashes of the leaf with each choice of as many sections as a template fixes."""
    filled = F.size(F.array_compact(sections))
    hashes = []
    for count in range(2, SECTIONS + 1):
        fixed = math.ceil(FIXED_SECTIONS * count)
        for places in combinations(range(SECTIONS), fixed):
            parts = [F.get(sections, place) for place in places]
            chosen = (filled == count) & reduce(and_, [part.isNotNull() for part in parts])
            hashes.append(F.when(chosen, F.xxhash64(leaf, F.lit(str(places)), *parts)))
    return F.array_compact(F.array(*hashes))


def _patterns(lines: DataFrame) -> DataFrame:
    """Each template of a text with the patterns that it fits: itself and more general ones."""
    own = lines.select("key", "template", "brief", F.col("template").alias("pattern"))
    # Elsewhere no combination can recur.
    crowded = lines.groupBy("leaf").count().filter(F.col("count") > DOCUMENTS).select("leaf")
    general = lines.join(crowded, "leaf", "left_semi").select(
        "key", "template", "brief", F.explode(_combinations(F.col("leaf"), F.col("sections"))).alias("pattern")
    )
    return own.union(general).distinct()


def _weighed(patterns: DataFrame) -> DataFrame:
    """The patterns with the weight at which their text counts for them."""
    texts = patterns.select("key", "pattern").distinct().groupBy("pattern").agg(F.count(F.lit(1)).alias("texts"))
    counted = patterns.join(texts.filter("texts > 1"), "pattern", "left").fillna(1, "texts")
    text = Window.partitionBy("key")
    own = (F.col("pattern") == F.col("template")).cast("int")
    lines = counted.select(
        "key", "template", "brief", "pattern", own.alias("own"), F.max("texts").over(Window.partitionBy("key", "template")).alias("texts")
    )
    ranked = lines.withColumn("all", F.sum("own").over(text)).withColumn("below", F.sum("own").over(text.orderBy("texts")))

    def copies(own_lines: float) -> Column:
        return F.min(F.when(F.col("below") > own_lines * F.col("all"), F.col("texts"))).over(text)

    # Nothing beside a single line could tell that its text is a copy; only long ones are taken for it.
    single = (F.col("all") == 1) & (F.col("own") == 1) & F.col("brief")
    weight = F.when(single, 1.0).when(F.col("brief"), 1 / copies(OWN_LINES)).otherwise(1 / copies(OWN_LINES_OF_ARTICLES))
    return ranked.select("key", "pattern", weight.alias("weight"))


def _expected_by_chance(lines: DataFrame, patterns: DataFrame) -> DataFrame:
    """How many lines of its length would equal each short template if words fell at random.

    A template does not count towards the frequencies of its own words, or no menu entry could
    differ from chance.
    """
    short = lines.filter("short is not null").groupBy("template", "short").agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    tokens = F.size(F.split("short", " ")).alias("tokens")
    parts = short.select("template", "lines", tokens, F.explode(_words(F.col("short"))).alias("word")).filter("word != ''")
    seen = parts.groupBy("word").agg(F.sum("lines").alias("seen"))
    total = parts.agg(F.sum("lines")).first()[0] or 1
    lengths = short.groupBy(tokens).agg(F.sum("lines").alias("alike"))
    wanted = parts.join(patterns, parts["template"] == patterns["pattern"], "left_semi")
    own = wanted.groupBy("template", "lines", "tokens", "word").agg(F.count(F.lit(1)).alias("times")).join(seen, "word")
    others = (F.col("seen") - F.col("times") * F.col("lines")) / total
    # A word that no other line has makes the template impossible by chance.
    likely = own.groupBy("template", "tokens").agg(
        F.exp(F.sum(F.col("times") * F.log(F.greatest(others, F.lit(1e-30))))).alias("share")
    )
    return likely.join(lengths, "tokens").select(F.col("template").alias("pattern"), (F.col("alike") * F.col("share")).alias("expected"))


def _recurring(lines: DataFrame) -> DataFrame:
    """Templates that fit a pattern which more than ``DOCUMENTS`` texts hold, by their weight."""
    patterns = _patterns(lines).checkpoint()
    # Rounded, so that the order of the sum does not matter.
    texts = F.round(F.sum("weight"), 6)
    held = _weighed(patterns).distinct().groupBy("pattern").agg(texts.alias("texts"))
    often = held.filter(F.col("texts") > DOCUMENTS).checkpoint()
    chance = often.join(_expected_by_chance(lines, often), "pattern", "left")
    found = chance.filter(F.col("texts") > DOCUMENTS + CHANCE_MARGIN * F.coalesce("expected", F.lit(0.0)))
    return patterns.join(found, "pattern", "left_semi").select("template").distinct()


def drop_recurring_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents without the lines whose template recurs; all other columns stay as they are."""
    checkpoint_root(documents.sparkSession)
    lines = _lines(documents, text).checkpoint()
    hit = lines.join(_recurring(lines), "template", "left_semi").select("key", "number").distinct()
    # Per text, the numbers of its dropped lines: never more than the text has lines.
    flags = hit.groupBy("key").agg(F.array_sort(F.collect_list("number")).alias("numbers"))
    own = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    joined = own.withColumn("key", _text_key(F.col("row").getField(text))).join(flags, "key", "left")
    return joined.select(_without(F.col("row").getField(text), F.col("numbers")).alias("cleaned"), "row").select(
        *[(F.col("cleaned") if c == text else F.col("row").getField(c)).alias(c) for c in documents.columns]
    )


def _without(text: Column, numbers: Column) -> Column:
    """The text without the lines of the given numbers (ascending; NULL: none)."""
    lines = F.split(text, "\n")
    # Between two dropped lines everything stays: cut the list of lines at the dropped ones.
    cuts = F.concat(F.array(F.lit(-1)), numbers, F.array(F.size(lines)))
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(cuts) - 1),
            lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1),
        )
    )
    return F.when(numbers.isNull(), text).otherwise(F.array_join(kept, "\n"))


def line_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its recurring lines."""
    return drop_recurring_lines(load_table(spark, root, "documents").select("doc_id", "text"))
