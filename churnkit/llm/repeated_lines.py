"""Delete passages that stood earlier in the corpus, by hashes of word sequences at selected words.

Some words are anchors: those whose own hash says so, and those that no such word
follows soon.  The words next to it alone decide whether a word is an anchor, so equal
passages have equal anchors wherever they stand, also in the middle of lines, and every
window of ``min_words`` words has one in its first half.  The windows with the same next
anchor are a run, and the words behind that anchor, which all of them hold, are its seed.
Runs are joined on their seeds.  Runs that repeat an earlier one word by word are deleted
whole.  The others, around the ends of a repeated passage, are compared window by window,
which extends the match to its last common word.  Every occurrence but the first is
deleted.  No two occurrences are ever paired with each other, only with the first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnkit.session import reliable_checkpoint

MIN_WORDS = 50
#: One word in so many is an anchor by its own hash (a power of two).
ANCHOR_EVERY = 8
_SPACE = r"\x20\x09-\x0D"
#: A word with the blank lines and spaces before it and the rest of its line, if only spaces follow.
_PIECE = rf"[{_SPACE}]*[^{_SPACE}]+[\x20\x09\x0B-\x0D]*\n?"
_DOC = ["doc_id", "text_key"]
_PLACE = [*_DOC, "start"]


def _text_key() -> Column:
    return F.xxhash64("text")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _word_hashes(text: Column) -> Column:
    """A hash of every word of a text."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.transform(F.array_remove(F.split(text, " "), ""), lambda word: F.xxhash64(word))


def _runs(texts: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_key, start, end, seed, content): first and last window of every run, and a hash of all its words."""
    reach = (min_words + 1) // 2
    hashed = texts.select(*_DOC, _word_hashes(F.col("text")).alias("words"))
    by_hash = F.array_compact(F.transform("words", lambda word, i: F.when(word.bitwiseAND(ANCHOR_EVERY - 1) == 0, i)))
    found = hashed.select(*_DOC, "words", F.concat(by_hash, F.array(F.size("words"))).alias("found"))

    def with_gap(anchor: Column, n: Column) -> Column:
        """The anchor behind all words before it that have none within reach."""
        before = F.coalesce(F.get("found", n - 1), F.lit(-1))
        return F.when(anchor - before > reach, F.concat(F.sequence(before + 1, anchor - reach), F.array(anchor))).otherwise(F.array(anchor))

    anchors = found.select(*_DOC, "words", F.flatten(F.transform("found", with_gap)).alias("anchors"))
    last = F.size("words") - min_words + 1
    start = F.coalesce(F.get("anchors", F.col("n") - 1) + 2, F.lit(1))
    end = F.least(F.col("anchor") + 1, last)
    # The outer form, since for the plain one Spark also filters on the array and computes it once more for each of its elements.
    return anchors.select(*_DOC, "words", "anchors", F.posexplode_outer("anchors").alias("n", "anchor")).where(start <= last).select(
        *_DOC, start.alias("start"), end.alias("end"),
        F.hash(F.slice("words", F.col("anchor") + 1, min_words - reach + 1)).alias("seed"),
        F.xxhash64(F.slice("words", start, end - start + min_words)).alias("content"))


def _windows(texts: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, text_key, start, content): all windows of the listed ``runs`` one by one, and a hash of their words."""
    hashed = texts.select(*_DOC, "runs", _word_hashes(F.col("text")).alias("words"))
    return (hashed.select(*_DOC, "words", F.inline("runs")).select(*_DOC, "words", F.explode(F.sequence("start", "end")).alias("start"))
            .select(*_PLACE, F.xxhash64(F.slice("words", F.col("start"), min_words)).alias("content")))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once."""
    return rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(key))).where("n > 1").drop("n")


def _with_later(rows: DataFrame, min_words: int) -> DataFrame:
    """Add ``later``: whether the same ``content`` stood before, in order of id and word, without overlapping this place."""
    firsts = rows.groupBy("content").agg(F.min(F.struct(*_PLACE)).alias("first"))
    same_text = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return rows.join(firsts, "content").withColumn("later", ~same_text | (F.col("start") >= F.col("first.start") + min_words)).drop("first")


def repeated_words(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_key, deleted) of documents with passages to delete; ``deleted`` lists their first and last words, from 1."""
    texts = docs.select("doc_id", "text", _text_key().alias("text_key"))
    runs = reliable_checkpoint(_repeated(_runs(texts, min_words), "seed"), "runs")
    marked = reliable_checkpoint(_with_later(runs, min_words), "marked-runs")
    ends = _repeated(marked.where("NOT later"), "seed").groupBy(*_DOC).agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    same = (F.col("d.text_key") == F.col("r.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
    compared = texts.alias("d").join(ends.alias("r"), same).select("d.doc_id", "d.text_key", "text", "runs")
    windows = reliable_checkpoint(_windows(compared, min_words), "windows")
    single = _with_later(windows, min_words).withColumn("end", F.col("start"))
    return _merged(marked.where("later").select(*_PLACE, "end").unionByName(single.where("later").select(*_PLACE, "end")), min_words)


def _merged(windows: DataFrame, min_words: int) -> DataFrame:
    """The words of all windows of a document as an ordered list of ranges that do not touch."""
    reach = windows.groupBy(*_PLACE).agg((F.max("end") + min_words - 1).alias("end"))
    doc = Window.partitionBy(*_DOC).orderBy("start")
    before = F.max("end").over(doc.rowsBetween(Window.unboundedPreceding, -1))
    fresh = reach.withColumn("fresh", F.coalesce(F.col("start") > before + 1, F.lit(True)).cast("int"))
    ranges = fresh.withColumn("range", F.sum("fresh").over(doc)).groupBy(*_DOC, "range").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    return ranges.groupBy(*_DOC).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("deleted"))


def _newlines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def _without(text: Column, deleted: Column) -> Column:
    """The text without the deleted words and the lines they leave empty, and how many lines went."""
    def left_by(pieces: Column, r: Column) -> Column:
        gone = F.array_join(F.slice(pieces, r["start"], r["end"] - r["start"] + 1), "")
        inside_line = (r["start"] > 1) & ~F.endswith(F.get(pieces, r["start"] - 2), F.lit("\n"))
        return F.when(inside_line, F.when(F.contains(gone, F.lit("\n")), "\n").otherwise("")).otherwise(
            F.regexp_extract(F.get(pieces, r["start"] - 1), rf"^(?:[{_SPACE}]*\n)?", 0))

    def cleaned(pieces: Column) -> Column:
        def part(r: Column, n: Column) -> Column:
            done = F.coalesce(F.get(deleted, n - 1)["end"], F.lit(0))
            return F.concat(F.array_join(F.slice(pieces, done + 1, r["start"] - done - 1), ""), left_by(pieces, r))

        last = F.element_at(deleted, -1)["end"]
        rest = F.concat(F.array_join(F.slice(pieces, last + 1, F.size(pieces)), ""),
                        F.substr(text, F.length(F.array_join(pieces, "")) + 1))
        open_end = (last == F.size(pieces)) & ~F.endswith(text, F.lit("\n")) & ~F.endswith(F.element_at(pieces, -1), F.lit("\n"))
        return _let(F.concat(F.array_join(F.transform(deleted, part), ""), rest), lambda kept: _let(
            F.when(open_end, F.regexp_replace(kept, r"\n\z", "")).otherwise(kept), lambda out: F.struct(
                out.alias("text"), (_newlines(text) - _newlines(out) + (open_end & (kept == "")).cast("int")).alias("lines"))))

    return _let(F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0)), cleaned)


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text, deleted_lines) for every row of ``docs`` (doc_id, text), repeated passages taken out.

    A word is deleted if it belongs to a passage of at least ``min_words`` words that
    occurred in a document of smaller id or further up in this one, wherever in a
    line the passage starts and ends.  Lines left without words go, with blank lines
    inside the passage; ``deleted_lines`` counts them.  The first occurrence stays whole
    unless parts of it repeat something earlier still.  Words are compared exactly,
    the white space between them is not.  Null texts stay null, a text that only repeats
    others becomes empty, and rows that repeat id and text are treated alike.
    """
    deleted = repeated_words(docs, min_words)
    keyed = docs.select("doc_id", "text", _text_key().alias("text_key")).alias("d")
    same = (F.col("d.text_key") == F.col("r.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
    cleaned = F.when(F.col("deleted").isNotNull(), _without(F.col("text"), F.col("deleted")))
    return (keyed.join(deleted.alias("r"), same, "left").select("d.doc_id", "text", "deleted", cleaned.alias("cleaned"))
            .select("doc_id", F.when(F.col("deleted").isNull(), F.col("text")).otherwise(F.col("cleaned.text")).alias("text"),
                    F.coalesce("cleaned.lines", F.lit(0)).alias("deleted_lines")))
