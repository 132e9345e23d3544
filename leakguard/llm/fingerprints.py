"""Document fingerprints from spot signatures.

A spot signature starts at a common word such as "the" and chains the next content
words, skipping common ones. Running text is full of common words while menus, ads and
tables are not, so the signatures follow the text proper. Long stretches without a common
word, such as text in other languages, give all their runs of words instead. Both depend on
nearby text only, so an edit leaves the signatures of the rest alone. A fingerprint is the sorted set
of signature hashes. Everything here is a Spark SQL expression or join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.sources.tables import read_table

#: Common words of English, French, German and Spanish, which anchor and never join a chain.
COMMON_WORDS = ["the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "a",
                "la", "le", "les", "des", "et", "que", "un", "une",
                "der", "die", "das", "und", "ist", "ein", "nicht", "el", "los", "las", "en", "y", "de"]
CHAIN_WORDS = 2
#: Characters between two common words from which on every run of words is a signature.
BARE_CHARS = 80
#: Ids that differ only in so many last bits are neighbours.
NEIGHBOUR_BITS = 10
#: Each level of blocks joins up to 2 ** 18 of the level below, so three levels hold all 64-bit ids.
LEVEL_BITS = 18

_COMMON = "(?:" + "|".join(COMMON_WORDS) + ")"
_GAP = r"[^\p{L}\p{N}]++"
_CONTENT = rf"(?!{_COMMON}(?![\p{{L}}\p{{N}}]))[\p{{L}}\p{{N}}]++"
#: The chain after an anchor is captured, not consumed, so chains may overlap. Of common words in a
#: row only the last is an anchor, as the others lead to the same chain.
CHAIN = (rf"(?<![\p{{L}}\p{{N}}]){_COMMON}"
         rf"(?=({_GAP}{_CONTENT}(?:{_GAP}(?:{_COMMON}{_GAP})*+{_CONTENT}){{{CHAIN_WORDS - 1}}}))")
#: A common word inside a chain with the gap around it, or a gap alone.
FILLER = rf"{_GAP}(?:{_COMMON}{_GAP})*+"
#: A common word on its own.
ANCHOR = rf"(?<![\p{{L}}\p{{N}}]){_COMMON}(?![\p{{L}}\p{{N}}])"

#: Scripts written without spaces, where each character counts as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_SPACED = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_UNSPACED}]]"
_WORD = rf"(?:[{_UNSPACED}]|{_SPACED}++)"
_BETWEEN = r"[^\p{L}\p{N}\p{M}]"
#: Consecutive words from each word on, captured before the first one is consumed.
RUN = (rf"(?:(?<!{_SPACED})|(?=[{_UNSPACED}]))"
       rf"(?=({_WORD}(?:{_BETWEEN}*+{_WORD}){{{CHAIN_WORDS - 1}}})){_WORD}")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(RUN), F.lit(1)),
                       lambda r: F.crc32(F.regexp_replace(r, _BETWEEN + "++", " ").cast("binary")))


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of the spot signatures.

    A text without any gives all its runs of words, and one without these is its own signature.
    """
    lower = F.lower(text)
    chains = F.transform(F.regexp_extract_all(lower, F.lit(CHAIN), F.lit(1)),
                         lambda c: F.crc32(F.regexp_replace(c, FILLER, " ").cast("binary")))
    bare = F.filter(F.split(lower, ANCHOR), lambda s: F.length(s) >= BARE_CHARS)
    in_order = lambda hashes: F.array_sort(F.array_distinct(hashes))
    or_whole = lambda runs: F.when(F.size(runs) > 0, runs).otherwise(F.array(F.crc32(text.cast("binary"))))
    return F.when(F.length(text) == 0, F.array().cast("array<bigint>")).otherwise(_once(
        in_order(F.concat(chains, F.flatten(F.transform(bare, _runs)))),
        lambda found: F.when(F.size(found) > 0, found).otherwise(_once(in_order(_runs(lower)), or_whole))))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text."""
    return F.array_join(F.transform(signature_set, lambda s: F.lower(F.hex(s))), " ")


def likeness(one: Column, other: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 without a comparison if their sizes rule out
    ``at_least``. Two empty sets are equal."""
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    common = F.size(F.array_intersect(one, other))
    return (F.when(one == other, 1.0).when((small == 0) | (small < at_least * large), 0.0)
            .otherwise(common / (small + large - common)))


def similar_fingerprints(prints: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Pairs of different signature sets with a Jaccard similarity of ``at_least``.

    ``prints`` has doc_id and signatures. Equal sets are merged to the smallest doc_id first. Sets
    are partitioned by length, so that a set meets only its own and the next partition, and are
    compared if they share one of the first signatures that any similar pair must share, rarest
    first. Returns doc_id, other_id, likeness with doc_id of the shorter set.
    """
    sets = prints.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
    part = F.floor(F.log(F.size("signatures").cast("double")) / -F.log(F.lit(at_least)) + 1e-9)
    counts = sets.select(F.explode("signatures").alias("s")).groupBy("s").agg(F.count("*").alias("n"))
    ranked = (sets.select("doc_id", F.explode("signatures").alias("s")).join(counts, "s")
              .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "s"))).alias("ranked")))
    keep = F.size("ranked") - F.ceil(F.size("ranked") * at_least - 1e-9) + 1
    keyed = (ranked.select("doc_id", F.explode(F.slice("ranked", F.lit(1), keep.cast("int"))).alias("r"))
             .where("r.n > 1").select("doc_id", F.col("r.s").alias("s"))
             .join(sets.select("doc_id", "signatures", part.alias("part")), "doc_id"))
    mine = keyed.withColumn("part", F.explode(F.array(F.col("part"), F.col("part") + 1)))
    other = keyed.select(F.col("doc_id").alias("other_id"), "s", F.col("signatures").alias("other"), "part")
    size, size_other = F.size("signatures"), F.size("other")
    ordered = (size < size_other) | ((size == size_other) & (F.col("doc_id") < F.col("other_id")))
    return (mine.join(other, ["s", "part"]).where(ordered & (size >= at_least * size_other))
            .select("doc_id", "other_id", likeness(F.col("signatures"), F.col("other"), at_least).alias("likeness"))
            .where(F.col("likeness") >= at_least).distinct())


def _followers(blocks: DataFrame) -> DataFrame:
    """The next larger block of each (column block, all different); the last is followed by the first.

    Blocks follow one another within groups, groups within larger ones, so that no task sorts
    more than 2 ** LEVEL_BITS of them, however sparse the ids are.
    """
    above = None
    for level in (2, 1, 0):
        own = blocks.groupBy(F.shiftright("block", level * LEVEL_BITS).alias("part")).agg(F.min("block").alias("begin"))
        if above is None:
            everything = Window.orderBy("part")
            after = F.min("begin").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            order = everything
        else:
            own = own.withColumn("up", F.shiftright("part", LEVEL_BITS)).join(above, "up")
            after, order = F.col("after"), Window.partitionBy("up").orderBy("part")
        following = F.coalesce(F.lead("begin").over(order), after)
        above = own.select(F.col("part").alias("up"), following.alias("after"))
    return above.select(F.col("up").alias("block"), F.col("after").alias("follower"))


def with_next(rows: DataFrame, derived: dict[str, Column]) -> DataFrame:
    """Add columns derived from the text, and ``next``: the text and these of the next larger doc_id.

    The last row gets the first one's. Only the first row of every block of neighbouring ids moves
    to another block. Rows without a doc_id get a null.
    """
    block = F.shiftright(F.col("doc_id").cast("long"), NEIGHBOUR_BITS)
    rows = rows.withColumn("block", F.coalesce(block, F.xxhash64("text")))
    order = Window.partitionBy("block").orderBy("doc_id")
    value = F.struct("text", *derived)
    inside = rows.withColumns(derived).withColumn("next", F.lead(value).over(order))

    # derived after the choice, so only for the first row of each block
    heads = (rows.where("doc_id is not null").groupBy("block").agg(F.min_by("text", "doc_id").alias("text"))
             .withColumns(derived).select("block", value.alias("head")))
    follow = _followers(rows.where("doc_id is not null").select("block").distinct())
    following = follow.join(heads.withColumnRenamed("block", "follower"), "follower").select("block", "head")
    return inside.join(following, "block", "left").withColumn(
        "next", F.when(F.col("doc_id").isNotNull(), F.coalesce("next", "head"))).drop("head", "block")


def edited_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and a copy whose second half is replaced.

    The last half (rounded down) of the code points gives way to as many from the start of the
    document with the next larger doc_id, or all it has. Returns doc_id, n_chars, edited (the
    copy), signatures, edited_signatures and next_signatures. A null text is empty. A row without a
    doc_id has no next document: its copy is cut only. Equal ids follow each other in any order.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(rows, {"signatures": signatures(F.col("text"))})
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), half))
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "signatures",
                       F.coalesce("next.signatures", F.array().cast("array<bigint>")).alias("next_signatures")) \
        .withColumn("edited_signatures", signatures(F.col("edited")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike those of an edited copy and a neighbour are."""
    out = edited_documents(read_table(spark, folder, "documents"))
    return out.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))
