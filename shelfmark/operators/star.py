"""Building the star: dimensions, facts and author bridges.

Name identity follows ``fold_key``.  Fold keys are computed on *distinct*
names (venue- or author-sized), never per article, and facts reach their
dimension through a name -> id map.  Bridges are built by joining distinct
(source_id, author_id) pairs to the facts on ``source_id``; pre-aggregating
the author side first keeps a repeated source id from multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import (
    author_segments,
    canonicalize_booktitle,
    collapse_ws,
    fold_key,
    trim_ws,
)
from shelfmark.operators.ingest import valid_articles
from shelfmark.operators.keys import number_by_position, number_rows
from shelfmark.operators.matching import (
    JOURNAL_RANKING_TEXT,
    METRIC_COLUMNS,
    resolve_conferences,
    resolve_journals,
)

JOURNAL_TEXT_WIDTHS = {"publisher": 255, "country": 100, "best_quartile": 2, "best_subject_area": 100}
CONFERENCE_TEXT_WIDTHS = {"acronym": 50, "rank_value": 50, "primary_for": 20}


# ---------------------------------------------------------------------------
# Research fields


def build_research_fields(rows: DataFrame) -> DataFrame:
    """Field-of-research dimension: code, description, parent_code.

    Codes trimmed, descriptions collapsed; rows with a blank code or
    description dropped; the first row per code (table order) wins.  A
    six-digit code's parent is its first four digits.
    """
    cleaned = rows.select(
        "record_no",
        trim_ws(F.col("code")).alias("code"),
        collapse_ws(F.col("description")).alias("description"),
    ).filter((F.col("code") != "") & (F.col("description") != ""))
    first = cleaned.groupBy("code").agg(F.min_by("description", "record_no").alias("description"))
    return first.select(
        "code",
        "description",
        F.when(F.col("code").rlike("^[0-9]{6}$"), F.substring("code", 1, 4)).alias("parent_code"),
    )


# ---------------------------------------------------------------------------
# Authors


def _place(source_rank: int, record_no: Column, position: Column) -> Column:
    """A number that sorts by source rank, record and position, in that order.

    It has room for 2**40 records of 2**22 names each.  Spark keeps the smallest number
    of a group in a hash table, but would sort all rows to find the smallest struct.
    """
    return F.lit(source_rank << 62) + F.shiftleft(record_no, 22) + position


def author_occurrences(staged: DataFrame, source_rank: int) -> DataFrame:
    """One row per cleaned author name of each raw row, with its position.

    Columns: source_id, author_name, first (source rank, record_no and position
    in the list as one number) for "first spelling" rules.
    """
    return staged.select(
        "source_id",
        "record_no",
        F.posexplode(author_segments(F.col("author"))).alias("_pos", "author_name"),
    ).select(
        "source_id",
        "author_name",
        _place(source_rank, F.col("record_no"), F.col("_pos")).alias("first"),
    )


def author_spellings(conference_staged: DataFrame, journal_staged: DataFrame) -> DataFrame:
    """Every distinct cleaned author spelling with its first occurrence and
    fold key: author_name, first, _key.

    All rows of both dumps count, conference papers first.  The spelling
    count is pre-aggregated per task before the shuffle, so a prolific name
    costs one row per task.
    """
    occurrences = author_occurrences(conference_staged, 0).unionByName(author_occurrences(journal_staged, 1))
    return (
        occurrences.groupBy("author_name")
        .agg(F.min("first").alias("first"))
        .withColumn("_key", fold_key(F.col("author_name")))
    )


def number_authors(spellings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Author dimension and spelling -> author_id map from ``author_spellings``.

    One author per fold key; the name is the first spelling met; ids follow
    the names in code-point order.
    """
    authors = spellings.groupBy("_key").agg(F.min_by("author_name", "first").alias("author_name"))
    authors = number_rows(authors, ["author_name"], "author_id")
    spelling_map = spellings.join(authors.select("_key", "author_id"), "_key").select("author_name", "author_id")
    return authors.select("author_id", "author_name"), spelling_map


def build_authors(conference_staged: DataFrame, journal_staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Author dimension and the spelling -> author_id map used by bridges."""
    return number_authors(author_spellings(conference_staged, journal_staged))


# ---------------------------------------------------------------------------
# Journals


def journal_names(journal_staged: DataFrame) -> DataFrame:
    """Distinct cleaned journal names of all rows with their fold key and
    first position: journal, _key, _first."""
    return (
        journal_staged.filter(F.col("journal").isNotNull() & (F.col("journal") != ""))
        .groupBy("journal")
        .agg(F.min("record_no").alias("_first"))
        .withColumn("_key", fold_key(F.col("journal")))
    )


def journal_groups(names: DataFrame) -> DataFrame:
    """One row per fold key of ``journal_names``: first spelling and position."""
    return names.groupBy("_key").agg(
        F.min_by("journal", "_first").alias("journal"), F.min("_first").alias("_first")
    )


def number_journals(names: DataFrame) -> DataFrame:
    """One row per journal of ``journal_names``: _key, journal (its first spelling) and journal_id, by first appearance."""
    return number_rows(journal_groups(names), ["_first"], "journal_id").select("_key", "journal", "journal_id")


def journal_name_map(names: DataFrame, numbered: DataFrame) -> DataFrame:
    """Name -> journal_id for every name of ``journal_names``."""
    return names.join(numbered.select("_key", "journal_id"), "_key").select("journal", "journal_id")


def journal_dimension(numbered: DataFrame, resolution: DataFrame, rankings: DataFrame) -> DataFrame:
    """The journals of ``number_journals`` with the ranking columns that ``resolution`` finds for them."""
    ranked = rankings.select(
        "sourceid",
        *[F.substring(trim_ws(F.col(c)), 1, w).alias(c) for c, w in JOURNAL_TEXT_WIDTHS.items()],
        *METRIC_COLUMNS,
    )
    dim = numbered.join(resolution.select("journal", "sourceid"), "journal", "left").join(ranked, "sourceid", "left")
    return dim.select("journal_id", F.substring("journal", 1, 500).alias("title"), *JOURNAL_RANKING_TEXT, *METRIC_COLUMNS)


def build_journals(
    journal_staged: DataFrame,
    rankings: DataFrame,
    cutoff: float = 80,
    resolution: DataFrame | None = None,
    names: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Journal dimension, name -> journal_id map and the resolution table.

    One journal per fold key of the names of all rows (rejected included);
    title is the first spelling, ids follow first appearance.  Ranking
    columns come from the row ``resolve_journals`` picks (pass a stored
    ``resolution`` to reuse one).
    """
    if names is None:
        names = journal_names(journal_staged)
    if resolution is None:
        resolution = resolve_journals(journal_groups(names).select("journal"), rankings, cutoff)
    numbered = number_journals(names)
    return journal_dimension(numbered, resolution, rankings), journal_name_map(names, numbered), resolution


def build_journal_facts(journal_staged: DataFrame, name_map: DataFrame) -> DataFrame:
    """Journal-article facts: valid rows in table order, linked by name."""
    valid = valid_articles(journal_staged, "journal").join(name_map, "journal")
    facts = number_by_position(valid, "record_no", "article_id")
    return facts.select("article_id", "source_id", "title", "year", "pages", "url", "journal_id")


# ---------------------------------------------------------------------------
# Conferences


def conference_aliases(conference_staged: DataFrame) -> DataFrame:
    """Booktitle -> canonical conference title.

    Input: booktitles of valid conference rows.  Canonical forms with the
    same fold key are one conference, titled by the form that occurs first.
    Booktitles with an empty form are absent.  Output: booktitle,
    conference_title, _first (first position of the conference).

    The canonical form and its key are computed once per distinct booktitle;
    the conference of each booktitle comes from a window over the booktitles
    sharing a key (the variants of one conference).
    """
    valid = conference_staged.filter(F.col("reason").isNull())
    booktitles = (
        valid.groupBy("booktitle")
        .agg(F.min("record_no").alias("_seen"))
        .withColumn("_canonical", canonicalize_booktitle(F.col("booktitle")))
        .withColumn("_key", fold_key(F.col("_canonical")))
        .withColumn("_named", F.col("_canonical") != "")
    )
    variants = Window.partitionBy("_key", "_named")
    conferences = booktitles.select(
        "booktitle",
        F.min_by("_canonical", "_seen").over(variants).alias("conference_title"),
        F.min("_seen").over(variants).alias("_first"),
    )
    # Filtered by a result of the window: Spark would move a filter on the canonical form
    # below the grouping, and derive that form for every paper.
    return conferences.filter(F.col("conference_title") != "")


def number_conferences(aliases: DataFrame) -> DataFrame:
    """One row per conference of ``conference_aliases``: conference_title and conference_id, by first appearance."""
    conferences = aliases.groupBy("conference_title").agg(F.min("_first").alias("_first"))
    return number_rows(conferences, ["_first"], "conference_id").drop("_first")


def conference_dimension(numbered: DataFrame, resolution: DataFrame, rankings: DataFrame) -> DataFrame:
    """The conferences of ``number_conferences`` with the ranking columns that ``resolution`` finds for them."""
    ranked = rankings.select(
        "entry_id",
        *[F.substring(trim_ws(F.col(c)), 1, w).alias(c) for c, w in CONFERENCE_TEXT_WIDTHS.items()],
    )
    dim = numbered.join(resolution.select("conference_title", "entry_id"), "conference_title", "left").join(ranked, "entry_id", "left")
    title = F.substring("conference_title", 1, 500).alias("title")
    return dim.select("conference_id", title, "acronym", "rank_value", "primary_for", "conference_title")


def build_conferences(
    aliases: DataFrame,
    rankings: DataFrame,
    cutoff: float = 88,
    resolution: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Conference dimension and the resolution table.

    One row per canonical conference, ids by first appearance; acronym,
    rank_value and primary_for from the ranking row ``resolve_conferences``
    picks, trimmed and cut (pass a stored ``resolution`` to reuse one).
    """
    numbered = number_conferences(aliases)
    if resolution is None:
        resolution = resolve_conferences(numbered.select("conference_title"), rankings, cutoff)
    return conference_dimension(numbered, resolution, rankings), resolution


def build_conference_facts(conference_staged: DataFrame, aliases: DataFrame, conferences: DataFrame) -> DataFrame:
    """Conference-paper facts: valid rows whose booktitle has a canonical
    conference, numbered in table order, linked to that conference."""
    valid = (
        valid_articles(conference_staged, "booktitle")
        .join(aliases.select("booktitle", "conference_title"), "booktitle")
        .join(conferences.select("conference_title", "conference_id"), "conference_title")
    )
    facts = number_by_position(valid, "record_no", "article_id")
    return facts.select("article_id", "source_id", "title", "year", "pages", "url", "conference_id")


# ---------------------------------------------------------------------------
# Bridges


def build_author_bridge(staged: DataFrame, facts: DataFrame, spelling_map: DataFrame) -> DataFrame:
    """Distinct (article_id, author_id) pairs of one venue type.

    A fact gets every author of every raw row (valid or not) whose trimmed id
    equals its source_id; a NULL source_id gets none.
    """
    by_source = (
        author_occurrences(staged, 0)
        .filter(F.col("source_id").isNotNull())
        .join(spelling_map, "author_name")
        .select("source_id", "author_id")
        .distinct()
    )
    return (
        facts.filter(F.col("source_id").isNotNull())
        .select("article_id", "source_id")
        .join(by_source, "source_id")
        .select("article_id", "author_id")
    )
