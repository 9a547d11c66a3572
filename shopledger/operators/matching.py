"""Texts that share most of their words, found without comparing every two of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ways to deal a text's words into groups; the next one serves texts that leave a group empty.
DEALS = 4


def distinct_words(text: str | Column) -> Column:
    """The runs of Unicode letters and decimal digits in lower case, each once, in binary order."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(runs, F.lower)))


def _word_sets(texts: DataFrame, text: str) -> DataFrame:
    """``texts`` with ``words`` and ``words_id``, a digest that equal sets of words share."""
    return texts.withColumn("words", distinct_words(text)).where(F.size("words") > 0).withColumn(
        "words_id", F.md5(F.array_join("words", " ")))


def _parities() -> Column:
    """64 bits, of which every word turns over one: sets that differ in n words differ in n bits at most."""
    one = F.lit(1).cast("long")
    return F.aggregate("words", F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", one, F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))))


def _keys(sets: DataFrame, side: str, least: float) -> DataFrame:
    """``key, words_<side>, size_<side>, bits_<side>, spare``: what two similar sets of words have in common.

    Sets of n and m words that are similar enough differ in at most ``spare`` words, a fixed
    share of n + m.  Words are dealt by hash into one group more, so at least one group is the
    same in both sets.  Where that group may be empty, which tells nothing, another deal follows.
    """
    share = (1 - least) / (1 + least)
    size = F.size("words")
    # The other set has between least * n and n / least words.
    spares = F.sequence(F.floor(size * (1 - least)), F.floor(size * share * (1 + 1 / least) + 1e-9))
    groups = F.col("spare") + 1

    def group_of(word: Column, deal: Column) -> Column:
        return F.pmod(F.xxhash64(word, deal), groups)

    def leaves_one_empty(deal: Column) -> Column:
        return F.size(F.array_distinct(F.transform("words", lambda word: group_of(word, deal)))) < groups

    deals = F.filter(F.sequence(F.lit(0), F.lit(DEALS - 1)), lambda deal: (deal == 0) | F.forall(
        F.sequence(F.lit(0), F.greatest(deal - 1, F.lit(0))), leaves_one_empty))
    dealt = (sets.select("words_id", "words", _parities().alias("bits"), F.explode(spares).alias("spare"))
             .select("*", F.explode(deals).alias("deal"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("spare"))).alias("group"))
             .withColumn("members", F.filter("words", lambda word: group_of(word, F.col("deal")) == F.col("group"))))
    return dealt.where((F.size("members") > 0) | (F.col("deal") == DEALS - 1)).select(
        F.xxhash64("spare", "deal", "group", "members").alias("key"), "spare",
        F.col("words_id").alias(f"words_{side}"), size.alias(f"size_{side}"), F.col("bits").alias(f"bits_{side}"))


def sets_to_compare(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``words_left, words_right`` (ids) of the sets of words that may be similar, among them all that are.

    Most sets that share a group differ in too many words, and a few bits of each tell so where
    they meet.  So hardly more pairs are passed on than there are similar sets.
    """
    share = (1 - least) / (1 + least)
    return _keys(left, "left", least).join(_keys(right, "right", least), ["key", "spare"]).where(
        (F.col("spare") == F.floor((F.col("size_left") + F.col("size_right")) * share + 1e-9))
        & (F.bit_count(F.col("bits_left").bitwiseXOR(F.col("bits_right"))) <= F.col("spare"))).select(
        "words_left", "words_right").distinct()


def similar_texts(left: DataFrame, right: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of a left and a right text with at least ``least`` of their words in common.

    ``left`` and ``right`` have ``id`` and ``text``.  Returns ``left_id, right_id, similarity``:
    the number of shared words divided by the number of different words in both.  An id may have
    several texts; the most similar ones count.  Null texts and texts without words match nothing.

    Equal sets of words are compared once, whatever the number of texts that have them.
    """
    if not 0 < least <= 1:
        raise ValueError(f"least must be above 0 and at most 1, not {least}")
    texts = {"left": _word_sets(left, "text"), "right": _word_sets(right, "text")}
    sets = {side: own.select("words_id", "words").distinct() for side, own in texts.items()}
    met = sets_to_compare(sets["left"], sets["right"], least)
    for side, own in sets.items():
        met = met.join(own.select(F.col("words_id").alias(f"words_{side}"), F.col("words").alias(side)), f"words_{side}")
    shared = F.size(F.array_intersect("left", "right"))
    alike = met.withColumn("similarity", shared / (F.size("left") + F.size("right") - shared)).where(
        F.col("similarity") >= least).select("words_left", "words_right", "similarity")
    for side, own in texts.items():
        alike = alike.join(own.select(F.col("words_id").alias(f"words_{side}"), F.col("id").alias(f"{side}_id")),
                           f"words_{side}")
    return alike.groupBy("left_id", "right_id").agg(F.max("similarity").alias("similarity"))
