"""Which listed name a filed text means, by edit distance.

Texts within ``n`` edits of each other become equal after deleting at most ``n``
characters from each.  Both sides are therefore expanded into what is left after
deletions, and an ordinary join on equal remainders finds all candidates; their
true distance is computed afterwards.  No text is compared with every name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_text(c: Column | str) -> Column:
    """Lower case, no white space at either end, inner runs of it as one blank."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def _remainders(text: Column, deletions: int) -> Column:
    """The text and all that is left of it after up to ``deletions`` deletions."""

    def shorter(t: Column) -> Column:
        places = F.when(F.char_length(t) > 0, F.sequence(F.lit(1), F.char_length(t))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t))))

    found = last = F.array(text)
    for _ in range(deletions):
        last = F.array_distinct(F.flatten(F.transform(last, shorter)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def resolve_names(texts: DataFrame, names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Candidates among ``names`` (kind, name) for filed ``texts`` (kind, filed_text) that aren't listed.

    Per text the names at the smallest distance, if that is at most
    ``max_distance``: (kind, filed_text, candidate, distance, candidates,
    row_count).  A text without any has one row with a null candidate.  Case and
    white space don't count.  Nulls and exact names are left out.  Each
    different text is looked up once, whatever its ``row_count``.
    """
    counted = texts.where("filed_text IS NOT NULL").groupBy("kind", "filed_text").agg(F.count("*").alias("row_count"))
    unlisted = counted.join(names.select("kind", F.col("name").alias("filed_text")), ["kind", "filed_text"], "left_anti").withColumn("plain", plain_text("filed_text"))
    listed = names.select("kind", F.col("name").alias("candidate"), plain_text("name").alias("plain_name"))
    longest = names.agg(F.max(F.char_length("name"))).head()[0] or 0
    # Texts that are much longer than every name can't match any.
    short = unlisted.where(F.char_length("plain") <= longest + max_distance)
    left = short.select("kind", "filed_text", "plain", F.explode(_remainders(F.col("plain"), max_distance)).alias("rest"))
    right = listed.select("*", F.explode(_remainders(F.col("plain_name"), max_distance)).alias("rest"))
    pairs = left.join(right, ["kind", "rest"]).groupBy("kind", "filed_text", "candidate").agg(F.min(F.levenshtein("plain", "plain_name")).alias("distance"))
    text = Window.partitionBy("kind", "filed_text")
    closest = pairs.where(F.col("distance") <= max_distance).withColumn("least", F.min("distance").over(text)).where("distance = least")
    closest = closest.withColumn("candidates", F.count("*").over(text).cast("int")).drop("least")
    found = unlisted.select("kind", "filed_text", "row_count").join(closest, ["kind", "filed_text"], "left")
    return found.select("kind", "filed_text", "candidate", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"), "row_count")
