"""Cleaning, validation and quarantine of raw publication records.

``stage_publications`` cleans a raw dump once (all rows, with the reason a
row is rejected, if any); the cleaned stage is written by the build and every
later step reads it instead of re-parsing the raw text.  ``valid_articles``
and ``rejections`` are projections of the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import canonicalize_booktitle, collapse_ws, parse_year, trim_ws

#: Column widths of the cleaned article fields.
TITLE_WIDTH = 500
PAGES_WIDTH = 100
URL_WIDTH = 500

REJECTION_COLUMNS = ["source_file", "record_no", "source_id", "reason", "raw_row"]


def stage_publications(raw: DataFrame, venue: str) -> DataFrame:
    """Clean every raw row and tag the rejected ones.

    Output: record_no, source_id (id trimmed), author (unchanged), ``venue``
    and title (trimmed, white space collapsed, uncut), year_text, pages and
    url (trimmed, uncut), reason (``missing_<venue>``, ``missing_title`` or
    NULL for a valid row).
    """
    venue_clean = collapse_ws(F.col(venue))
    title_clean = collapse_ws(F.col("title"))
    reason = F.when(
        venue_clean.isNull() | (venue_clean == ""), F.lit(f"missing_{venue}")
    ).when(title_clean.isNull() | (title_clean == ""), F.lit("missing_title"))
    return raw.select(
        "record_no",
        trim_ws(F.col("id")).alias("source_id"),
        "author",
        venue_clean.alias(venue),
        title_clean.alias("title"),
        trim_ws(F.col("year")).alias("year_text"),
        trim_ws(F.col("pages")).alias("pages"),
        trim_ws(F.col("url")).alias("url"),
        reason.alias("reason"),
    )


def cleaned_articles(staged: DataFrame, venue: str) -> DataFrame:
    """Every row, rejected ones too, with widths cut and the year parsed.

    Columns: record_no, source_id, author, ``venue``, title, year, pages, url,
    reason.  Repeated raw rows stay separate rows.
    """
    return staged.select(
        "record_no",
        "source_id",
        "author",
        venue,
        F.substring("title", 1, TITLE_WIDTH).alias("title"),
        parse_year(F.col("year_text")).alias("year"),
        F.substring("pages", 1, PAGES_WIDTH).alias("pages"),
        F.substring("url", 1, URL_WIDTH).alias("url"),
        "reason",
    )


def valid_articles(staged: DataFrame, venue: str) -> DataFrame:
    """The rows of ``cleaned_articles`` that pass validation, without the reason."""
    return cleaned_articles(staged.filter(F.col("reason").isNull()), venue).drop("reason")


def raw_row_json(venue: str) -> F.Column:
    """The quarantined record as JSON: id, venue, title, year, pages, url
    (trimmed, uncut; NULL kept as JSON null; author left out)."""
    return F.to_json(
        F.struct(
            F.col("source_id").alias("id"),
            F.col(venue).alias(venue),
            F.col("title").alias("title"),
            F.col("year_text").alias("year"),
            F.col("pages").alias("pages"),
            F.col("url").alias("url"),
        ),
        {"ignoreNullFields": "false"},
    )


def rejections(staged: DataFrame, venue: str, source_file: str) -> DataFrame:
    """Rows rejected by validation, in the rejection-log shape."""
    return staged.filter(F.col("reason").isNotNull()).select(
        F.lit(source_file).alias("source_file"),
        "record_no",
        "source_id",
        "reason",
        raw_row_json(venue).alias("raw_row"),
    )


def empty_canonical_rejections(
    staged: DataFrame, aliases: DataFrame, source_file: str = "conference_papers"
) -> DataFrame:
    """Valid conference rows whose booktitle has an empty canonical form."""
    valid = staged.filter(F.col("reason").isNull())
    missing = valid.join(aliases.select("booktitle"), "booktitle", "left_anti")
    return missing.select(
        F.lit(source_file).alias("source_file"),
        "record_no",
        "source_id",
        F.lit("empty_canonical_booktitle").alias("reason"),
        raw_row_json("booktitle").alias("raw_row"),
    )


def unnamed_conferences(staged: DataFrame) -> DataFrame:
    """The booktitles of valid rows whose canonical form is empty."""
    booktitles = staged.filter(F.col("reason").isNull()).select("booktitle").distinct()
    return booktitles.filter(canonicalize_booktitle(F.col("booktitle")) == "")


def mark_unnamed_conferences(staged: DataFrame, unnamed: DataFrame) -> DataFrame:
    """``staged`` conference rows, also rejected when their booktitle is in ``unnamed``."""
    reasons = unnamed.withColumn("_unnamed", F.lit("empty_canonical_booktitle"))
    return staged.join(reasons, "booktitle", "left").withColumn("reason", F.coalesce("reason", "_unnamed")).drop("_unnamed")


def rejection_log(
    journal_staged: DataFrame,
    conference_staged: DataFrame,
    conference_aliases: DataFrame,
) -> DataFrame:
    """The quarantine of both dumps: validation failures of each and the
    conference rows without a canonical venue."""
    return (
        rejections(journal_staged, "journal", "journal_articles")
        .unionByName(rejections(conference_staged, "booktitle", "conference_papers"))
        .unionByName(empty_canonical_rejections(conference_staged, conference_aliases))
    )
