"""Authors and journals that stand in the warehouse under several names, counted together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import ACRONYM_STOP_WORDS, fold_key, fold_literal, normalize_title
from shelfmark.operators.quality import NAME_COLLATION
from shelfmark.operators.selective import join_selected

_ARTICLE = ["venue_type", "article_id"]


def author_groups(tables) -> DataFrame:
    """Authors whose names the collation of unique names calls equal: kept_id, author_name, spellings, author_ids.

    ``kept_id`` is the author that stays when unique names are enforced, and
    ``author_name`` the name of that author.  A group holds as many rows as
    there are ways to write one name.
    """
    named = tables.table("lookup_authors").select("author_id", "author_name", F.collate("author_name", NAME_COLLATION).alias("_key"))
    return named.groupBy("_key").agg(
        F.min("author_id").alias("kept_id"),
        F.min_by("author_name", "author_id").alias("author_name"),
        F.sort_array(F.collect_list("author_name")).alias("spellings"),
        F.collect_list("author_id").alias("author_ids"),
    ).drop("_key")


def search_author_groups(tables, name_query: str | None = None) -> DataFrame:
    """Authors found by any spelling of their name, one row per group of ``author_groups``.

    Returns author_id, author_name, spellings, total_articles (articles of any
    author of the group, each once), earliest_year and latest_year.  Case and
    accents don't matter, ``%`` and ``_`` in ``name_query`` are wildcards, and
    without it every group is returned.
    """
    if name_query == "":
        raise ValueError("name_query must be non-empty text")
    groups = author_groups(tables)
    if name_query is not None:
        pattern = "%" + fold_literal(name_query).replace("\\", "\\\\") + "%"
        hits = tables.table("lookup_authors").filter(fold_key(F.col("author_name")).like(pattern)).select("author_id")
        members = groups.select("kept_id", F.explode("author_ids").alias("author_id"))
        groups = groups.join(members.join(hits, "author_id", "left_semi").select("kept_id").distinct(), "kept_id", "left_semi")
    members = groups.select("kept_id", F.explode("author_ids").alias("author_id"))
    links = tables.authorships()
    links = links.join(members, "author_id") if name_query is None else join_selected(links, members, "author_id")
    # Partitioned by article for the join, so that dropping an article's repeats within a group needs no further shuffle.
    dated = links.join(tables.articles().select(*_ARTICLE, "year"), _ARTICLE).groupBy(*_ARTICLE, "kept_id").agg(F.first("year").alias("year"))
    counts = dated.groupBy("kept_id").agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("earliest_year"), F.max("year").alias("latest_year"))
    return groups.join(counts, "kept_id", "left").select(
        F.col("kept_id").alias("author_id"), "author_name", "spellings",
        F.coalesce("n", F.lit(0)).cast("long").alias("total_articles"), "earliest_year", "latest_year",
    )


def journal_key(title: Column) -> Column:
    """What abbreviated and full names of a journal have in common: accents, abbreviations and link words don't count."""
    words = F.split(normalize_title(fold_key(title)), " ")
    return F.array_join(F.filter(words, lambda w: ~w.isin(ACRONYM_STOP_WORDS)), " ")


def journal_members(tables) -> DataFrame:
    """The merged journal of each journal: journal_id, merged_id (the lowest id with the same ``journal_key``).

    A title without any word that counts stays alone.
    """
    keyed = tables.table("lookup_journals").select("journal_id", journal_key(F.col("title")).alias("_key"))
    keyed = keyed.withColumn("_alone", F.when(F.col("_key") == "", F.col("journal_id")).otherwise(0))
    first = keyed.groupBy("_key", "_alone").agg(F.min("journal_id").alias("merged_id"))
    return keyed.join(first, ["_key", "_alone"]).select("journal_id", "merged_id")


def merged_journals(tables, members: DataFrame) -> DataFrame:
    """The dimension of merged journals: journal_id, title, names and best_quartile.

    Title and quartile are those of the lowest id, and of the lowest id that has one.
    """
    ranked = F.when(F.col("best_quartile").isNotNull(), F.struct("journal_id", "best_quartile"))
    merged = tables.table("lookup_journals").join(members, "journal_id").groupBy("merged_id").agg(
        F.min_by("title", "journal_id").alias("title"),
        F.sort_array(F.collect_list("title")).alias("names"),
        F.min(ranked)["best_quartile"].alias("best_quartile"),
    )
    return merged.withColumnRenamed("merged_id", "journal_id")


def merged_facts(tables, members: DataFrame) -> DataFrame:
    """The journal articles, each pointing to its merged journal."""
    facts = tables.table("fact_journal_articles")
    return facts.join(members, "journal_id").withColumn("journal_id", F.col("merged_id")).select(*facts.columns)


def merged_journal_totals(journals: DataFrame, facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """``merged_journals`` with total_articles, earliest_year, latest_year and distinct_authors_total over all names."""
    articles = facts.groupBy("journal_id").agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("earliest_year"), F.max("year").alias("latest_year"))
    authors = bridge.join(facts.select("article_id", "journal_id"), "article_id").groupBy("journal_id").agg(F.countDistinct("author_id").alias("authors"))
    counted = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return journals.join(articles, "journal_id", "left").join(authors, "journal_id", "left").select(
        *journals.columns, counted("n").alias("total_articles"), "earliest_year", "latest_year", counted("authors").alias("distinct_authors_total")
    )
