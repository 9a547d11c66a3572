"""Categories of listings, learned from the words of other listings' titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.operators.matching import distinct_words

# Listings are dealt into so many parts; each part is predicted from the others.
PARTS = 5


def predict_categories(listings: DataFrame) -> DataFrame:
    """``listing_id, title, categories, predicted_categories`` for every distinct listing row.

    Every word of a title, and every two neighbouring words, votes for the category that most
    listings with it have; the vote with the surest majority counts.  A prediction never draws on
    rows with the same ``listing_id``, and is null only if no other listing has a category.
    """
    rows = listings.select("listing_id", "title", "categories").distinct().withColumn(
        "part", F.pmod(F.xxhash64("listing_id"), F.lit(PARTS)).cast("int"))
    words = F.split(F.lower("title"), r"[^\p{L}\p{Nd}]+")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda one, other: F.concat(one, F.lit(" "), other))
    # The empty term stands for any title.
    terms = F.array_distinct(F.array_compact(F.concat(distinct_words("title"), pairs, F.array(F.lit("")))))
    used = rows.withColumn("term", F.explode(F.coalesce(terms, F.array(F.lit("")))))

    known = used.where("categories is not null").select("listing_id", "part", "term", "categories").distinct()
    counts = known.groupBy("term", "categories").agg(
        F.count("*").alias("all"), *(F.count_if(F.col("part") == part).alias(f"in_{part}") for part in range(PARTS)))
    others = counts.select("term", "categories", F.posexplode(
        F.array(*(F.col("all") - F.col(f"in_{part}") for part in range(PARTS)))).alias("part", "times")).where("times > 0")
    votes = others.groupBy("term", "part").agg(
        F.max(F.struct("times", "categories")).alias("best"), F.sum("times").alias("times")).select(
        "term", "part", F.struct((F.col("best.times") / (F.col("times") + 2)).alias("sureness"),
                                 F.col("best.categories").alias("categories")).alias("vote"))
    # Rows of a frequent term are dealt to several tasks, its votes go to each.  At most a thousand
    # terms can have a thousandth of all rows, so those are broadcast.
    total = F.broadcast(used.agg(F.count("*").alias("total")))
    frequent = F.broadcast(used.groupBy("term").agg(F.count("*").alias("times")).join(total).select(
        "term", F.ceil(F.col("times") * 1_000 / F.col("total")).alias("deals")).where("deals > 1"))
    deals = F.coalesce("deals", F.lit(1))
    dealt = used.join(frequent, "term", "left").withColumn("deal", F.pmod(F.xxhash64("listing_id", "title"), deals))
    everywhere = votes.join(frequent, "term", "left").select(
        "term", "part", "vote", F.explode(F.sequence(F.lit(0).cast("long"), deals - 1)).alias("deal"))
    chosen = dealt.join(everywhere, ["term", "part", "deal"], "left").groupBy("listing_id", "title", "categories").agg(
        F.max("vote").alias("vote"))

    # One row: two listings with a category, for listings whose own part has all the others.
    named = listings.where("categories is not null and listing_id is not null")
    ends = F.broadcast(named.agg(F.min(F.struct("listing_id", "categories")).alias("first"),
                                 F.max(F.struct("listing_id", "categories")).alias("last")))
    spare = F.when(~F.col("listing_id").eqNullSafe(F.col("first.listing_id")), F.col("first.categories")).when(
        ~F.col("listing_id").eqNullSafe(F.col("last.listing_id")), F.col("last.categories"))
    return chosen.join(ends).select("listing_id", "title", "categories",
                                    F.coalesce("vote.categories", spare).alias("predicted_categories"))
