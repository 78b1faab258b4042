"""Lines that repeat, exactly or within a few edits, across documents.

If two lines differ by at most ``k`` edits, then of ``k + 1`` segments that one
is cut into at least one occurs unchanged in the other, near the same place.  Lines
are indexed by their segments and their length; every line looks up the few
substrings that can match a segment of a line no longer than itself, and the
pairs that meet are verified by their edit distance, computed in a band as
wide as the limit.  Where many lines share a segment, only those are compared
that also agree on the rest of the text, but for one small place for each edit; so the
comparisons do not grow with the square of a group of lines from one template.
Linked lines form classes, which keep one line.

Only DataFrame functions are used.  A line's 64-bit hash stands for its text; among a
billion different lines two share one with a chance of 3 in 100.

Defined cases: null texts have no lines; empty lines never count as repeated;
lines of at most ``k`` characters, which ``k`` edits turn into any other such
line, have exact copies only; of a class the line of the smallest document id and line number is
the first; repeated rows repeat their lines; an empty table gives an empty
result.  Further columns are not read.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.components import connected_components
from weft.llm.storage import settle

MAX_EDITS = 2
# Lines that each line is compared with, at most, because they share one segment.
MAX_SHARING = 16
# The same for lines that share all but the places of their edits.
MAX_AGREEING = 4
# Parts that such a place is cut into where more lines agree.
FINER = 8


def split_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line_no`` from 0 and ``line`` of every line that is not empty."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).where(
        "line <> ''")


def _segment(length: Column, number: int, count: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of ``count`` segments; the last ones take the characters left over."""
    whole, longer = F.floor(length / count).cast("int"), F.greatest(F.lit(0), number - count + length % count)
    return whole * number + longer, whole + (number + length % count >= count).cast("int")


def _key(start: Column, size: Column, number: int, length: Column) -> Column:
    """Hash of a substring with the segment and line length it is to match."""
    return F.xxhash64(F.substring(F.col("line"), start + 1, size), F.lit(number), length)


def segment_keys(max_edits: int) -> Column:
    """Keys under which a line is found: one for each of its segments."""
    length = F.length("line")
    return F.array(*[_key(*_segment(length, i, max_edits + 1), i, length) for i in range(max_edits + 1)])


def probe_keys(max_edits: int) -> Column:
    """Keys of the substrings that can match a segment of a line up to ``max_edits`` shorter.

    A segment moves by no more than the edits before it, and by no less than
    the length difference that the edits after it leave unexplained.
    """
    keys = []
    for shorter in range(max_edits + 1):
        length = F.length("line") - shorter
        for i in range(max_edits + 1):
            start, size = _segment(length, i, max_edits + 1)
            after = max_edits - i
            for shift in range(max(-i, shorter - after), min(i, shorter + after) + 1):
                keys.append(_key(start + shift, size, i, length))
    return F.array(*keys)


def _rooms(max_edits: int) -> list[tuple[list[int], list[int]]]:
    """Shifts of the texts between edits in a line up to ``max_edits`` longer, with the whole line as place of each edit."""
    shifts = [(0, *s) for s in product(range(-max_edits, max_edits + 1), repeat=max_edits)]
    return [(list(s), [0] * max_edits) for s in shifts
            if s[-1] >= 0 and all(abs(after - before) <= 1 for before, after in zip(s, s[1:]))]


def _rest_key(parts: int, max_edits: int) -> Column:
    """Hash of a line without the ``places`` of its edits, which are parts of the shorter line."""
    length, pieces = F.length("line") - F.col("shifts")[max_edits], []
    for i in range(max_edits + 1):
        start = F.floor(length * (F.col("places")[i - 1] + 1) / parts).cast("int") if i else F.lit(0)
        end = F.floor(length * F.col("places")[i] / parts).cast("int") if i < max_edits else length
        pieces.append(F.substring("line", start + F.col("shifts")[i] + 1, F.greatest(end - start, F.lit(0))))
    return F.xxhash64(length, "places", *pieces)


def _crowded_pairs(crowd: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ``crowd`` (``node``, ``line``), which share much of their text, within ``max_edits`` edits.

    Two such lines are equal but for one place for each edit.  Places are made
    smaller, step by step, only where more than ``MAX_AGREEING`` lines agree on
    all the rest, down to single characters.
    """
    spark, parts, pairs = crowd.sparkSession, 1, []
    places = F.broadcast(spark.createDataFrame([(list(p),) for p in product(range(FINER), repeat=max_edits)], "part array<int>"))
    rooms = crowd.crossJoin(F.broadcast(spark.createDataFrame(_rooms(max_edits), "shifts array<int>, places array<int>")))
    while True:
        parts *= FINER
        same_key = Window.partitionBy("key")
        rooms = rooms.crossJoin(places).withColumn(
            "places", F.zip_with("places", "part", lambda place, part: place * FINER + part)).where(
            F.col("places") == F.sort_array("places"))
        rooms = rooms.select(
            "node", "shifts", "places", _rest_key(parts, max_edits).alias("key"),
            (F.length("line") - F.col("shifts")[max_edits] <= parts).alias("smallest"),
            F.forall("shifts", lambda s: s == 0).alias("indexed"))
        rooms = settle(rooms.withColumn("found", F.count_if("indexed").over(same_key)).withColumn(
            "rows", F.count("*").over(same_key)).where("found > 0 and rows > 1"), "line-places")
        few = rooms.where(F.col("smallest") | (F.col("found") <= MAX_AGREEING))
        pairs.append(few.select(F.col("node").alias("other"), "key").join(few.where("indexed").select("node", "key"), "key").where(
            "node <> other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")))
        rooms = rooms.where(~F.col("smallest") & (F.col("found") > MAX_AGREEING)).select("node", "shifts", "places")
        if rooms.isEmpty():
            return _within(reduce(DataFrame.union, pairs).distinct(), crowd, max_edits).select("a", "b")
        rooms = rooms.join(crowd, "node")


def _within(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Those of ``pairs`` that are within ``max_edits`` edits, with the ``line`` of ``a``."""
    first = pairs.join(lines.select(F.col("node").alias("a"), "line"), "a")
    return first.join(lines.select(F.col("node").alias("b"), F.col("line").alias("other_line")), "b").where(
        F.levenshtein("line", "other_line", max_edits) >= 0).select("a", "b", "line")


def similar_lines(lines: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """All pairs ``a``, ``b`` of ``lines`` (``node``, distinct ``line``) within ``max_edits`` edits.

    Lines that cannot be cut into ``max_edits + 1`` segments of a character or more are in no pair.
    If ``lines`` is partitioned by ``node``, its texts are not moved again.
    """
    lines = lines.where(F.length("line") > max_edits)
    same_key = Window.partitionBy("key")
    indexed = lines.select("node", F.explode(segment_keys(max_edits)).alias("key")).select(
        "node", "key", (F.count("*").over(same_key) > MAX_SHARING).alias("crowded"), F.min("node").over(same_key).alias("least")).where(
        "not crowded or node = least")
    probes = lines.select(F.col("node").alias("other"), F.explode(probe_keys(max_edits)).alias("key"))
    # A line that meets a crowd is paired with itself, which brings its text along.
    pairs = probes.join(indexed, "key").where("crowded or node <> other").withColumn(
        "node", F.when(F.col("crowded"), F.col("other")).otherwise(F.col("node"))).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    found = settle(_within(pairs, lines, max_edits).withColumn("line", F.when(F.col("a") == F.col("b"), F.col("line"))),
                   "line-pairs")
    links, crowd = found.where("a <> b").select("a", "b"), found.where("a = b").select(F.col("a").alias("node"), "line")
    return links if crowd.isEmpty() else links.union(_crowded_pairs(crowd, max_edits)).distinct()


def repeated_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Every line that has a copy or a near copy, with the first line of its class.

    ``documents``: ``doc_id``, ``text``.  Returns ``doc_id``, ``line_no``,
    ``first_doc_id``, ``first_line_no`` and ``links``, the number of other
    texts within ``max_edits`` edits.  All but the first line of a class can
    be dropped.
    """
    found = split_lines(documents).withColumn("node", F.xxhash64("line"))
    links = settle(similar_lines(found.groupBy("node").agg(F.min("line").alias("line")), max_edits), "line-links")
    degrees = links.select("a").union(links.select("b")).groupBy("a").agg(F.count("*").alias("links")).withColumnRenamed(
        "a", "node")
    classes = connected_components(links).join(degrees, "node")
    copies = found.groupBy("node").agg(F.count("*").alias("copies"))
    repeated = settle(copies.join(classes, "node", "left").where("copies > 1 or links is not null").select(
        "node", F.coalesce("component", "node").alias("class"), F.coalesce("links", F.lit(0)).alias("links")),
        "repeated-lines")
    members = settle(found.select("doc_id", "line_no", "node").join(repeated, "node").select(
        "doc_id", "line_no", "class", "links"), "line-classes")
    first = settle(members.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("first")), "first-lines")
    return members.join(first, "class").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"),
        "links")
