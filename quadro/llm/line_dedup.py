"""Fuzzy deduplication of lines with DataFrame functions only.

Lines are near each other if at most one word in five has to be edited to turn
one into the other.  Some three words in a row then stay whole, so lines are
compared if they share one of a few such runs, picked by hash and thus alike in
both.  Of each connected group one line stays.

Each edit of a word flips at most two bits of a parity sketch of the line's
words.  This spares most comparisons of texts and misses no near line.  The rest
are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadro.llm.common import written
from quadro.llm.linking import in_shared_buckets, link_buckets

#: Near lines have at most one edited word in so many; shorter lines must be equal.
WORDS_AN_EDIT = 5
#: Runs of three words by which a line is found.  With a fifth of the words changed
#: at random, a third of both lines' runs are common: one pair in 150 shares none of 12.
RUNS = 12

_PARTS = 2  # longs of the parity sketch; one alone fills up with the words of a long line
_CHARACTERS = 0xD7FF  # from U+0001 to the first surrogate


def normalised(line: Column) -> Column:
    """Lower case without digits and punctuation."""
    return F.regexp_replace(F.lower(line), r"[\p{P}\p{N}\p{S}]+", "")


def word_runs(hashes: Column) -> Column:
    """Hashes of the runs of three words by which a line is found, from its words' ``hashes``."""
    at = lambda k: F.get(hashes, k)
    runs = F.transform(F.slice(hashes, 1, F.size(hashes) - 2), lambda h, k: F.xxhash64(h, at(k + 1), at(k + 2)))
    # an edit in the middle of five words leaves no run of three
    around = F.array(F.xxhash64(at(F.lit(0)), at(F.lit(1)), at(F.lit(3)), at(F.lit(4))))
    runs = F.when(F.size(hashes) == 5, F.concat(runs, around)).otherwise(runs)
    return F.when(F.size(hashes) >= WORDS_AN_EDIT, F.slice(F.sort_array(F.array_distinct(runs)), 1, RUNS))


def sketch(hashes: Column) -> Column:
    """The number of words, and the parity of those that fall on each bit of ``_PARTS`` longs."""
    bit = lambda h: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))
    on = lambda h, part: F.when(F.pmod(F.shiftright(h, 6), F.lit(_PARTS)) == part, bit(h)).otherwise(F.lit(0).cast("long"))
    parity = lambda part: F.aggregate(hashes, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(on(h, part)))
    return F.struct(F.size(hashes).alias("words"), *(parity(k).alias(f"part_{k}") for k in range(_PARTS)))


def may_be_near(a: Column, b: Column) -> Column:
    """Whether lines with the sketches ``a`` and ``b`` can be near; true for all that are."""
    edits = F.floor(F.greatest(a["words"], b["words"]) / WORDS_AN_EDIT)
    flipped = sum(F.bit_count(a[f"part_{k}"].bitwiseXOR(b[f"part_{k}"])) for k in range(_PARTS))
    return (F.abs(a["words"] - b["words"]) <= edits) & (flipped <= 2 * edits)


def coded(words: Column, half: int) -> Column:
    """One UTF-16 character for each word, by the lower or upper half of its 32-bit hash."""
    part = lambda w: F.pmod(F.shiftrightunsigned(w, 16 * half).bitwiseAND(F.lit(0xFFFF)), F.lit(_CHARACTERS)) + 1
    return F.unhex(F.array_join(F.transform(words, lambda w: F.lpad(F.hex(part(w)), 4, "0")), ""))


def document_lines(rows: DataFrame) -> DataFrame:
    """One row for each line with words of ``rows`` (row, doc_id, text): row, doc_id, line_no (from 0), line, words.

    ``line`` identifies the normalised line by a 64-bit hash of its words, and
    ``words`` has a 32-bit hash of each.
    """
    place = ["row", "doc_id", "line_no"]
    lines = rows.select("row", "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # a filter on the words themselves would split every line twice
    worded = lines.where(F.lower("line").rlike(r"[^\p{P}\p{N}\p{S}\s]"))
    words = worded.select(*place, F.array_remove(F.split(normalised(F.col("line")), r"\s+"), "").alias("words"))
    hashed = words.select(*place, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    hashes = F.col("hashes")
    small = F.transform(hashes, lambda h: F.pmod(h, F.lit(1 << 32)) - (1 << 31)).cast("array<int>")
    return hashed.select(*place, F.xxhash64(hashes).alias("line"), small.alias("words"))


def numbered(documents: DataFrame) -> DataFrame:
    """Each document under a row number, which tells repeated ids apart: row, document."""
    return documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*(documents[c] for c in documents.columns)).alias("document"))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Per line with words of ``documents`` (doc_id, text): its group and whether it stays.

    Columns: row, doc_id, line_no, group_lines (lines in its group), first_doc_id
    and kept.  The line of the smallest doc_id (null first), then of the first
    such row, then the earliest in the text stays.  Blank lines and lines of
    digits and marks only are in no group and not listed.
    """
    return _grouped(numbered(documents.select("doc_id", "text")))


def _grouped(rows: DataFrame) -> DataFrame:
    """The lines of the ``rows`` that :func:`numbered` gives, grouped."""
    texts = rows.select("row", F.col("document.doc_id").cast("long").alias("doc_id"), F.col("document.text").alias("text"))
    lines = written(document_lines(texts), "lines")
    # runs in one line only lead nowhere and are dropped before anything is carried with them
    entries = lines.select(F.explode(word_runs(F.col("words"))).alias("bucket"), F.col("line").alias("id"))
    found = in_shared_buckets(entries)
    chosen = lines.join(found.select(F.col("id").alias("line")).distinct(), "line", "left_semi")
    words = chosen.groupBy("line").agg(F.first("words").alias("words"))
    # coded once for each line, not for each pair
    codes = (coded(F.col("words"), half).alias(f"code_{half}") for half in (0, 1))
    texts = written(words.select("line", sketch(F.col("words")).alias("mark"), *codes), "shared-lines")
    members = found.join(texts.select(F.col("line").alias("id"), "mark"), "id").select("bucket", "id", "mark")

    def similar(pairs: DataFrame) -> DataFrame:
        """Pairs of lines that few enough edits of words turn into each other."""
        left, right = (texts.select(F.col("line").alias(x), *(F.col(f"code_{h}").alias(f"{x}_{h}") for h in (0, 1))) for x in "ab")
        sizes = [F.octet_length(f"{x}_0") / 2 for x in "ab"]
        both = pairs.join(left, "a").join(right, "b").withColumn("most", F.floor(F.greatest(*sizes) / WORDS_AN_EDIT).cast("int"))
        near = F.abs(sizes[0] - sizes[1]) <= F.col("most")
        for half in (0, 1):  # different words have the same two characters once in billions
            a_text, b_text = (F.decode(f"{x}_{half}", "UTF-16BE") for x in "ab")
            near &= F.call_function("levenshtein", a_text, b_text, F.col("most")) >= 0
        return both.where(near).select("a", "b")

    linked = link_buckets(members, may_be_near, similar)
    grouped = lines.drop("words").join(linked.withColumnRenamed("id", "line"), "line", "left").withColumn("group", F.coalesce("component", "line"))
    place = F.struct("doc_id", "row", "line_no")
    # written, so that the join below may split a very common line's rows over tasks
    groups = written(grouped.groupBy("group").agg(F.min(place).alias("first"), F.count("*").alias("group_lines")), "line-groups")
    return grouped.join(groups, "group").select(
        "row", "doc_id", "line_no", "group_lines", F.col("first.doc_id").alias("first_doc_id"), (place == F.col("first")).alias("kept")
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with the lines taken out that stay elsewhere.

    A document that had words and loses them all goes.  Rows that repeat a doc_id
    are documents of their own: of two equal rows one stays whole.
    """
    rows = written(numbered(documents), "numbered-documents")
    found = _grouped(rows).groupBy("row").agg(F.collect_set(F.when(~F.col("kept"), F.col("line_no"))).alias("dropped"), F.count_if("kept").alias("left"))
    changed = written(found.where("size(dropped) > 0"), "dropped-lines")
    joined = rows.join(changed, "row", "left").where("left IS NULL OR left > 0")
    lines = F.filter(F.split("document.text", "\n"), lambda _, k: ~F.array_contains("dropped", k))
    text = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(F.array_join(lines, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns))
