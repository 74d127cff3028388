"""Where authors publish, and how venues draw and keep them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import ratio

_ARTICLE = ["venue_type", "article_id"]

#: The ranks that get a column of their own, per venue type; other articles are counted as other_<venue type>.
RANK_COLUMNS = {
    "journal": {"Q1": "q1", "Q2": "q2", "Q3": "q3", "Q4": "q4"},
    "conference": {"A*": "a_star", "A": "a", "B": "b", "C": "c"},
}


def author_ranked_output(tables) -> DataFrame:
    """Every author's articles by journal quartile and conference rank, with total_articles and top_share.

    ``top_share`` is the part in first-quartile journals and A* conferences,
    and NULL for authors without articles.
    """
    ranked = None
    for kind, column in (("journal", "best_quartile"), ("conference", "rank_value")):
        venues = tables.venues(kind).select("venue_id", F.col(column).alias("rank"))
        rows = tables.facts(kind).join(venues, "venue_id", "left").select(F.lit(kind).alias("venue_type"), "article_id", "rank")
        ranked = rows if ranked is None else ranked.unionByName(rows)
    counts, names = [], []
    for kind, columns in RANK_COLUMNS.items():
        here = F.col("venue_type") == kind
        counts += [F.count_if(here & (F.col("rank") == rank)).alias(name) for rank, name in columns.items()]
        other = ~F.coalesce(F.col("rank").isin(list(columns)), F.lit(False))
        counts.append(F.count_if(here & other).alias(f"other_{kind}"))
        names += [*columns.values(), f"other_{kind}"]
    per_author = tables.authorships().join(ranked, _ARTICLE).groupBy("author_id").agg(*counts, F.count(F.lit(1)).alias("total_articles"))
    filled = tables.table("lookup_authors").join(per_author, "author_id", "left").fillna(0, [*names, "total_articles"])
    return filled.select("author_id", "author_name", *names, "total_articles", ratio(F.col("q1") + F.col("a_star"), F.col("total_articles")).alias("top_share"))


def venue_author_turnover(tables) -> DataFrame:
    """Per venue and year, how many authors it had, and how many were new there, new anywhere, or came back later.

    Returns venue_type, venue_id, year, distinct_authors, new_to_venue,
    new_to_corpus and back_later.  Articles without a year don't count.

    An author's years at a venue are one short array (valid years span two
    centuries), so first and last years are read off it without a window.
    """
    articles = tables.articles().filter("year IS NOT NULL").select(*_ARTICLE, "venue_id", "year")
    dated = tables.authorships().join(articles, _ARTICLE)
    stays = dated.groupBy("author_id", "venue_type", "venue_id").agg(F.collect_set("year").alias("years"))
    debuts = stays.groupBy("author_id").agg(F.min(F.array_min("years")).alias("debut"))
    active = stays.join(debuts, "author_id").select(
        "venue_type", "venue_id", "debut", F.array_min("years").alias("first"), F.array_max("years").alias("last"), F.explode("years").alias("year")
    )
    return active.groupBy("venue_type", "venue_id", "year").agg(
        F.count(F.lit(1)).alias("distinct_authors"),
        F.count_if(F.col("year") == F.col("first")).alias("new_to_venue"),
        F.count_if(F.col("year") == F.col("debut")).alias("new_to_corpus"),
        F.count_if(F.col("year") < F.col("last")).alias("back_later"),
    )
