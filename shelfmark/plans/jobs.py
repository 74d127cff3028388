"""Ready-to-run jobs: each takes a session and the folder of raw inputs.

``source_dir`` holds the five raw tables (``journal_articles``,
``conference_papers``, ``journal_rankings``, ``conference_rankings``,
``research_fields``).  Jobs over the warehouse build its tables once per input (see
``Warehouse.for_sources``) and then query the written tables.  Keyword
parameters default to the values a dashboard would use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import text
from shelfmark.operators import aggregates as agg
from shelfmark.operators import article_search, careers, collaboration, ingest, matching, profiling, quality, same_names, star
from shelfmark.operators.paging import Paging
from shelfmark.operators.timeseries import bucket_years as bucket_series
from shelfmark.operators.timeseries import partial_last_years
from shelfmark.plans import charts
from shelfmark.plans import queries as q
from shelfmark.plans import refresh
from shelfmark.plans.warehouse import Warehouse
from shelfmark.session import work_dir
from shelfmark.sources import exchange
from shelfmark.sources.raw import RawSources, read_publications


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse built from ``source_dir`` (each table is built when it's first read)."""
    return Warehouse.for_sources(spark, source_dir)


def _sources(spark: SparkSession, source_dir: str) -> RawSources:
    return RawSources(spark, source_dir)


# ---------------------------------------------------------------------------
# Raw inputs and cleaning


def _new_tables(spark: SparkSession, name: str) -> Warehouse:
    """An empty table folder of this run's own below the shared checkpoint folder."""
    return Warehouse(spark, work_dir(spark, "shelfmark", f"{name}-{uuid.uuid4().hex}"))


def _ingest(raw: DataFrame, venue: str, name: str) -> DataFrame:
    out = _new_tables(raw.sparkSession, "ingest")
    staged = out.write(ingest.stage_publications(raw, venue), f"staged_{name}")
    out.write(ingest.rejections(staged, venue, name), "rejection_logs")
    return out.write(ingest.valid_articles(staged, venue), name)


def ingest_journal_articles(spark: SparkSession, source_dir: str, sample_rows: int | None = None) -> DataFrame:
    """Write the valid, cleaned journal-article records, and the rejected ones apart; returns the valid."""
    raw = RawSources(spark, source_dir, sample_rows).journal_articles()
    return _ingest(raw, "journal", "journal_articles")


def ingest_conference_papers(spark: SparkSession, source_dir: str, sample_rows: int | None = None) -> DataFrame:
    """Write the valid, cleaned conference-paper records, and the rejected ones apart; returns the valid."""
    raw = RawSources(spark, source_dir, sample_rows).conference_papers()
    return _ingest(raw, "booktitle", "conference_papers")


def ingest_delimited_dumps(spark: SparkSession, journal_path: str, conference_path: str) -> DataFrame:
    """Read both publication dumps from delimited text, and write the accepted and the rejected records apart.

    Returns every record, cleaned, with source_file, record_no, venue and the
    reason if it was rejected.
    """
    out, every = _new_tables(spark, "ingest"), None
    for name, venue, path in (("journal_articles", "journal", journal_path), ("conference_papers", "booktitle", conference_path)):
        staged = out.write(ingest.stage_publications(read_publications(spark, path, venue, fmt="csv"), venue), f"staged_{name}")
        if venue == "booktitle":
            # Stored, so that its size is known: as long as it's small, no record has to be shuffled for it.
            unnamed = out.write(ingest.unnamed_conferences(staged), "unnamed_conferences")
            staged = ingest.mark_unnamed_conferences(staged, unnamed)
        rejected = ingest.rejections(staged, venue, name)
        out.write(rejected, f"rejected_{name}")
        out.write(ingest.valid_articles(staged, venue), name)
        rows = ingest.cleaned_articles(staged, venue).select(
            F.lit(name).alias("source_file"), "record_no", "reason", "source_id", "author", F.col(venue).alias("venue"), "title", "year", "pages", "url"
        )
        every = rows if every is None else every.unionByName(rows)
    return every


def rejection_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of both dumps."""
    return Warehouse.with_rejections(spark, source_dir).table("rejection_logs")


def read_journal_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed journal ranking list, one row per title."""
    return matching.read_journal_rankings(_sources(spark, source_dir).journal_rankings()).drop("record_no")


def read_conference_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conference ranking list as text."""
    return matching.read_conference_rankings(_sources(spark, source_dir).conference_rankings()).drop("record_no")


def build_research_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the research-field dimension with parent codes."""
    fields = star.build_research_fields(_sources(spark, source_dir).research_fields())
    return _new_tables(spark, "research-fields").write(fields, "lookup_field_of_research_categories")


def _author_values(src: RawSources) -> DataFrame:
    names = None
    for df in (src.conference_papers(), src.journal_articles()):
        segs = df.select(
            F.explode(
                F.filter(F.transform(F.split(F.col("author"), r"\|"), lambda s: text.collapse_ws(s)), lambda s: s != "")
            ).alias("value")
        )
        names = segs if names is None else names.unionByName(segs)
    return names


def fold_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity keys of every distinct author name and journal name."""
    src = _sources(spark, source_dir)
    journals = src.journal_articles().select(F.col("journal").alias("value"))
    values = _author_values(src).unionByName(journals).filter(F.col("value").isNotNull()).distinct()
    return values.select("value", text.fold_key(F.col("value")).alias("key"))


def normalize_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comparison forms of every journal name and ranking title."""
    src = _sources(spark, source_dir)
    values = (
        src.journal_articles().select(F.col("journal").alias("value"))
        .unionByName(src.journal_rankings().select(F.col("title").alias("value")))
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", text.normalize_title(F.col("value")).alias("normalized"))


def generate_acronyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generated acronyms of each distinct ranking title."""
    titles = _sources(spark, source_dir).journal_rankings().select("title").distinct()
    return titles.select("title", F.explode(text.generate_acronyms(F.col("title"))).alias("acronym")).distinct()


def flag_acronyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acronym-shaped flag of every distinct journal name."""
    values = _sources(spark, source_dir).journal_articles().select(F.col("journal").alias("value"))
    values = values.filter(F.col("value").isNotNull()).distinct()
    return values.select("value", text.is_acronym_shaped(F.col("value")).alias("is_acronym"))


def canonicalize_booktitles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent-conference form of every distinct booktitle."""
    values = _sources(spark, source_dir).conference_papers().select("booktitle").distinct()
    return values.select("booktitle", text.canonicalize_booktitle(F.col("booktitle")).alias("canonical"))


def conference_acronym_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acronym match key of every distinct booktitle."""
    values = _sources(spark, source_dir).conference_papers().select("booktitle").distinct()
    return values.select("booktitle", text.conference_acronym_key(F.col("booktitle")).alias("acronym_key"))


def display_acronym(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display label of every conference."""
    dim = warehouse(spark, source_dir).table("lookup_conferences")
    return dim.select("conference_id", text.display_acronym(F.col("acronym"), F.col("title")).alias("label"))


# ---------------------------------------------------------------------------
# Entity resolution


def _journal_names(wh: Warehouse) -> DataFrame:
    return wh.table("journal_resolution").select("journal")


def match_exact_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journal names matched on equal normalised titles."""
    wh = warehouse(spark, source_dir)
    return matching.match_exact_title(_journal_names(wh), wh.table("journal_rankings_typed"))


def match_generated_acronym(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acronym-shaped journal names matched to generated acronyms."""
    wh = warehouse(spark, source_dir)
    return matching.match_generated_acronym(_journal_names(wh), wh.table("journal_rankings_typed"))


def match_listed_acronym(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical conference titles matched by listed acronym."""
    wh = warehouse(spark, source_dir)
    titles = wh.table("conference_aliases").select("conference_title").distinct()
    return matching.match_listed_acronym(titles, wh.table("conference_rankings_typed"))


def fuzzy_title_match(spark: SparkSession, source_dir: str, cutoff: float = 80) -> DataFrame:
    """Similarity join of normalised journal names to ranking titles."""
    wh = warehouse(spark, source_dir)
    left = _journal_names(wh).select(text.normalize_title(F.col("journal")).alias("left_title"))
    right = wh.table("journal_rankings_typed").select(
        text.normalize_title(F.col("title")).alias("right_title"), "record_no"
    )
    return matching.fuzzy_title_match(left, right, cutoff)


def resolve_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each journal name was resolved to a ranking row."""
    return warehouse(spark, source_dir).table("journal_resolution")


def conference_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booktitle -> canonical conference title."""
    return warehouse(spark, source_dir).table("conference_aliases").select("booktitle", "conference_title")


def resolve_conferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each canonical conference was resolved to a ranking row."""
    return warehouse(spark, source_dir).table("conference_resolution")


def venue_match_review(
    spark: SparkSession,
    source_dir: str,
    journal_cutoff: float = 80,
    conference_cutoff: float = 88,
    band: float = matching.REVIEW_BAND,
) -> DataFrame:
    """Similarity-resolved journals and conferences with their best and
    runner-up ranking candidates, flagged for manual review."""
    wh = Warehouse.for_sources(spark, source_dir, journal_cutoff=journal_cutoff, conference_cutoff=conference_cutoff)
    journals = matching.match_review(
        wh.table("journal_resolution"), wh.table("journal_rankings_typed"), "journal", journal_cutoff, band
    )
    conferences = matching.match_review(
        wh.table("conference_resolution"), wh.table("conference_rankings_typed"), "conference", conference_cutoff, band
    )
    return journals.unionByName(conferences)


def match_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven match counters of the build."""
    return warehouse(spark, source_dir).table("match_statistics")


# ---------------------------------------------------------------------------
# The star


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the nine-table star; returns its table row counts."""
    return quality.table_row_counts(warehouse(spark, source_dir))


def build_authors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The author dimension."""
    return warehouse(spark, source_dir).table("lookup_authors")


def build_journals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The journal dimension."""
    return warehouse(spark, source_dir).table("lookup_journals")


def build_conferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conference dimension."""
    return warehouse(spark, source_dir).table("lookup_conferences")


def build_journal_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The journal-article fact table."""
    return warehouse(spark, source_dir).table("fact_journal_articles")


def build_conference_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The conference-paper fact table."""
    return warehouse(spark, source_dir).table("fact_conference_articles")


def build_journal_author_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journal article -> author links."""
    return warehouse(spark, source_dir).table("bridge_journal_article_authors")


def build_conference_author_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conference paper -> author links."""
    return warehouse(spark, source_dir).table("bridge_conference_article_authors")


def export_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the nine tables as delimited text; returns rows written."""
    return exchange.export_tables(warehouse(spark, source_dir), _new_tables(spark, "export").root)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export, then reload the typed tables; returns rows loaded."""
    out = _new_tables(spark, "export").root
    exchange.export_tables(warehouse(spark, source_dir), out).collect()
    return exchange.load_warehouse(spark, out, _new_tables(spark, "loaded"))


def materialize_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six stored aggregates; returns their row counts."""
    return refresh.materialize_snapshots(warehouse(spark, source_dir))


def snapshot_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each stored snapshot still equals its aggregate over the
    current warehouse tables ('absent' when it was never materialised)."""
    return refresh.snapshot_freshness(warehouse(spark, source_dir))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full refresh; returns the table row counts afterwards."""
    _final, counts, _integrity = refresh.refresh_warehouse(spark, source_dir, _new_tables(spark, "refresh").root)
    return counts


def warehouse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse, and write and return the full quality report on it."""
    refreshed, _counts, _integrity = refresh.refresh_warehouse(spark, source_dir, _new_tables(spark, "refresh").root)
    return refreshed.write(quality.audit_report(refreshed, refreshed.table("removed_rows")), "audit_report")


def enforce_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the dimensions without repeated names; returns the dropped rows with the kept id."""
    wh, target = warehouse(spark, source_dir), _new_tables(spark, "unique-names")
    dropped = refresh.enforce_unique_names(wh, target)
    refresh.report_removed_rows(wh, target, refresh.DIMENSIONS)
    return dropped


def purge_orphan_authorships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the bridges without authors dropped for a repeated name; returns the remaining pairs."""
    wh, target = warehouse(spark, source_dir), _new_tables(spark, "authorships")
    refresh.enforce_unique_names(wh, target)
    remaining = refresh.purge_orphan_authorships(wh, target)
    refresh.report_removed_rows(wh, target, refresh.DIMENSIONS + refresh.BRIDGES)
    return remaining


# ---------------------------------------------------------------------------
# Aggregates and audit


def journal_profiles(spark, source_dir):
    """Every journal with its measures."""
    return agg.journal_profiles(warehouse(spark, source_dir))


def journal_yearly_statistics(spark, source_dir):
    """Per journal and year statistics."""
    return agg.journal_yearly_statistics(warehouse(spark, source_dir))


def conference_profiles(spark, source_dir):
    """Every conference with its measures."""
    return agg.conference_profiles(warehouse(spark, source_dir))


def conference_yearly_statistics(spark, source_dir):
    """Per conference and year statistics."""
    return agg.conference_yearly_statistics(warehouse(spark, source_dir))


def year_summary(spark, source_dir):
    """Per-year summary over both venue types."""
    return agg.year_summary(warehouse(spark, source_dir))


def author_profiles(spark, source_dir):
    """Every author with totals over both venue types."""
    return agg.author_profiles(warehouse(spark, source_dir))


def author_yearly_statistics(spark, source_dir):
    """Per author and year article counts."""
    return agg.author_yearly_statistics(warehouse(spark, source_dir))


def publisher_quartile_counts(spark, source_dir):
    """Journals per publisher and quartile."""
    return agg.publisher_quartile_counts(warehouse(spark, source_dir))


def subject_area_yearly_summary(spark, source_dir):
    """Per subject area and year: active journals and articles."""
    return agg.subject_area_yearly_summary(warehouse(spark, source_dir))


def research_field_yearly_summary(spark, source_dir):
    """Per field code and year: active conferences and articles."""
    return agg.research_field_yearly_summary(warehouse(spark, source_dir))


def corpus_totals(spark, source_dir):
    """One row of corpus totals."""
    return agg.corpus_totals(warehouse(spark, source_dir))


def venue_scatter_base(spark, source_dir, venue_type: str = "journal"):
    """Scatter base of one venue type."""
    return agg.venue_scatter_base(warehouse(spark, source_dir), venue_type)


def table_row_counts(spark, source_dir):
    """Row counts of the nine tables."""
    return quality.table_row_counts(warehouse(spark, source_dir))


def match_rates(spark, source_dir):
    """Shares of ranked journals and conferences."""
    return quality.match_rates(warehouse(spark, source_dir))


def rejection_breakdown(spark, source_dir):
    """Rejected rows per reason."""
    return quality.rejection_breakdown(Warehouse.with_rejections(spark, source_dir))


def integrity_checks(spark, source_dir):
    """Ten referential and not-null checks."""
    return quality.integrity_checks(warehouse(spark, source_dir))


def dimension_cardinalities(spark, source_dir):
    """Distinct areas, publishers, field codes and ranks."""
    return quality.dimension_cardinalities(warehouse(spark, source_dir))


# ---------------------------------------------------------------------------
# Parameterised queries


def search_journals(spark, source_dir, paging: Paging = Paging(), **filters):
    """Search and page the journal list."""
    return q.search_journals(warehouse(spark, source_dir), paging=paging, **filters)


def journal_profile(spark, source_dir, journal_id: int = 1, start_year=None, end_year=None):
    """One journal's profile."""
    return q.journal_profile(warehouse(spark, source_dir), journal_id, start_year, end_year)


def journal_timeline(spark, source_dir, journal_id: int = 1, start_year=None, end_year=None, include_partial_last_year=False):
    """One journal's yearly statistics."""
    return q.journal_timeline(warehouse(spark, source_dir), journal_id, start_year, end_year, include_partial_last_year)


def journal_articles_page(spark, source_dir, journal_id: int = 1, start_year=None, end_year=None, paging: Paging = Paging()):
    """A page of one journal's articles."""
    return q.journal_articles_page(warehouse(spark, source_dir), journal_id, start_year, end_year, paging)


def journal_article_detail(spark, source_dir, journal_id: int = 1, article_id: int = 1):
    """One journal article with its authors."""
    return q.journal_article_detail(warehouse(spark, source_dir), journal_id, article_id)


def search_conferences(spark, source_dir, paging: Paging = Paging(), **filters):
    """Search and page the conference list."""
    return q.search_conferences(warehouse(spark, source_dir), paging=paging, **filters)


def conference_profile(spark, source_dir, conference_id: int = 1, start_year=None, end_year=None):
    """One conference's profile."""
    return q.conference_profile(warehouse(spark, source_dir), conference_id, start_year, end_year)


def conference_timeline(spark, source_dir, conference_id: int = 1, start_year=None, end_year=None, include_partial_last_year=False):
    """One conference's yearly statistics."""
    return q.conference_timeline(warehouse(spark, source_dir), conference_id, start_year, end_year, include_partial_last_year)


def conference_articles_page(spark, source_dir, conference_id: int = 1, start_year=None, end_year=None, paging: Paging = Paging()):
    """A page of one conference's papers."""
    return q.conference_articles_page(warehouse(spark, source_dir), conference_id, start_year, end_year, paging)


def conference_article_detail(spark, source_dir, conference_id: int = 1, article_id: int = 1):
    """One conference paper with its authors."""
    return q.conference_article_detail(warehouse(spark, source_dir), conference_id, article_id)


def search_authors(spark, source_dir, name_query=None, min_articles: int = 1, paging: Paging = Paging()):
    """Search and page authors."""
    return q.search_authors(warehouse(spark, source_dir), name_query, min_articles, paging)


def author_profile(spark, source_dir, author_id: int = 1):
    """One author's profile."""
    return q.author_profile(warehouse(spark, source_dir), author_id)


def author_timeline(spark, source_dir, author_id: int = 1, include_partial_last_year=False):
    """One author's articles per year."""
    return q.author_timeline(warehouse(spark, source_dir), author_id, include_partial_last_year)


def author_articles_page(spark, source_dir, author_id: int = 1, start_year=None, end_year=None, paging: Paging = Paging()):
    """A page of one author's articles."""
    return q.author_articles_page(warehouse(spark, source_dir), author_id, start_year, end_year, paging)


def year_series(spark, source_dir, start_year=None, end_year=None, include_partial_last_year=False):
    """The year summary over a range, trimmed."""
    return q.year_series(warehouse(spark, source_dir), start_year, end_year, include_partial_last_year)


def _latest_year(spark, source_dir) -> int:
    year = charts.latest_complete_year_value(warehouse(spark, source_dir))
    return 2000 if year is None else year


def year_profile(spark, source_dir, year: int | None = None):
    """One year's summary row (default: the latest complete year)."""
    return q.year_profile(warehouse(spark, source_dir), year if year is not None else _latest_year(spark, source_dir))


def year_journals(spark, source_dir, year: int | None = None, paging: Paging = Paging()):
    """Journals active in a year (default: the latest complete year)."""
    return q.year_journals(warehouse(spark, source_dir), year if year is not None else _latest_year(spark, source_dir), paging)


def year_conferences(spark, source_dir, year: int | None = None, paging: Paging = Paging()):
    """Conferences active in a year (default: the latest complete year)."""
    return q.year_conferences(warehouse(spark, source_dir), year if year is not None else _latest_year(spark, source_dir), paging)


def year_articles(spark, source_dir, year: int | None = None, conference_id=None, journal_id=None, author_id=None, paging: Paging = Paging()):
    """Articles of a year (default: the latest complete year)."""
    y = year if year is not None else _latest_year(spark, source_dir)
    return q.year_articles(warehouse(spark, source_dir), y, conference_id, journal_id, author_id, paging)


def publisher_quartile_distribution(spark, source_dir):
    """Publisher-quartile counts ordered for a chart."""
    return q.publisher_quartile_distribution(warehouse(spark, source_dir))


def subject_area_series(spark, source_dir, subject_areas=None, start_year=None, end_year=None, granularity="year", include_partial_last_year=False):
    """Subject-area trend series."""
    return q.subject_area_series(warehouse(spark, source_dir), subject_areas, start_year, end_year, granularity, include_partial_last_year)


def research_field_series(spark, source_dir, primary_fors=None, start_year=None, end_year=None, granularity="year", include_partial_last_year=False):
    """Field-of-research trend series."""
    return q.research_field_series(warehouse(spark, source_dir), primary_fors, start_year, end_year, granularity, include_partial_last_year)


def venue_comparison(spark, source_dir, venue_type="journal", venue_ids=(1, 2, 3), start_year=None, end_year=None, granularity="year"):
    """Yearly counts of chosen venues side by side."""
    return q.venue_comparison(warehouse(spark, source_dir), venue_type, list(venue_ids), start_year, end_year, granularity)


def venue_metrics(spark, source_dir, venue_type="journal", venue_ids=(1, 2, 3)):
    """Per chosen venue: totals and yearly averages."""
    return q.venue_metrics(warehouse(spark, source_dir), venue_type, list(venue_ids))


def authors_vs_articles(spark, source_dir, venue_type="journal", maximum_points=5000, minimum_articles=0, rank_or_quartile=None):
    """Top venues by articles for a scatter chart."""
    return q.authors_vs_articles(warehouse(spark, source_dir), venue_type, maximum_points, minimum_articles, rank_or_quartile)


def journal_metrics(spark, source_dir, best_subject_area=None, best_quartile=None, publisher=None, maximum_points=5000):
    """Journal ranking metrics for scatter charts."""
    return q.journal_metrics(warehouse(spark, source_dir), best_subject_area, best_quartile, publisher, maximum_points)


def filter_options(spark, source_dir):
    """The four filter lists of the user interface."""
    return q.filter_options(warehouse(spark, source_dir))


# ---------------------------------------------------------------------------
# Time series and chart datasets


def trim_partial_last_year(spark, source_dir, threshold: float = 0.5):
    """Journals whose last yearly row would be dropped as incomplete."""
    stats = agg.journal_yearly_statistics(warehouse(spark, source_dir))
    return partial_last_years(stats, "articles_count", ["journal_id"], threshold)


def bucket_years(spark, source_dir, granularity: str = "decade"):
    """Journal yearly statistics rolled up to year buckets."""
    stats = agg.journal_yearly_statistics(warehouse(spark, source_dir))
    return bucket_series(
        stats, ["journal_id"], granularity, ["articles_count", "distinct_authors", "total_authors"], bucket="bucket"
    )


def latest_complete_year(spark, source_dir):
    """The default end year of charts."""
    return charts.latest_complete_year(warehouse(spark, source_dir))


def top_series(spark, source_dir, n: int = 10, metric: str = "articles_count"):
    """The n largest subject-area series."""
    return charts.subject_area_top_series(warehouse(spark, source_dir), n, metric)


def publisher_quartile_pivot(spark, source_dir, n: int = 10):
    """Top publishers with per-quartile counts."""
    return charts.publisher_quartile_pivot(warehouse(spark, source_dir), n)


def top_publishers(spark, source_dir, n: int = 15):
    """Publishers ranked by journal count."""
    return charts.top_publishers(warehouse(spark, source_dir), n)


def heatmap_grid(spark, source_dir):
    """Dense field-code by year grid of article counts."""
    return charts.research_field_heatmap(warehouse(spark, source_dir))


def publication_composition(spark, source_dir):
    """Stacked journal and conference bands per year."""
    return charts.publication_composition(warehouse(spark, source_dir))


def cumulative_growth(spark, source_dir):
    """Running article totals."""
    return charts.cumulative_growth(warehouse(spark, source_dir))


def scatter_points(spark, source_dir, x="sjr_index", y="h_index", color_by="best_quartile", x_scale="linear", y_scale="linear"):
    """Plottable points of two journal metrics."""
    return charts.scatter_points(warehouse(spark, source_dir), x, y, color_by, x_scale, y_scale)


def authors_articles_scatter(spark, source_dir, x_scale="linear", y_scale="linear"):
    """Authors per article against articles per year of every venue."""
    return charts.authors_articles_scatter(warehouse(spark, source_dir), x_scale, y_scale)


def year_leaderboard(spark, source_dir, order_by="year", order_dir="desc"):
    """The year series sorted on a column."""
    return charts.year_leaderboard(warehouse(spark, source_dir), order_by, order_dir)


def dashboard_latest_articles(spark, source_dir):
    """The first ten articles of the latest complete year."""
    return charts.dashboard_latest_articles(warehouse(spark, source_dir))


def field_trend_top_series(spark, source_dir, n: int = 10):
    """Top field codes by decade up to the latest complete year."""
    return charts.field_trend_top_series(warehouse(spark, source_dir), n)


def subject_area_heatmap(spark, source_dir):
    """Subject-area by year heatmap up to the latest complete year."""
    return charts.subject_area_heatmap(warehouse(spark, source_dir))


# ---------------------------------------------------------------------------
# Collaboration


def coauthor_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of authors with a common article, how many they share, and since when."""
    return collaboration.coauthor_network(warehouse(spark, source_dir))


def collaboration_distance(spark: SparkSession, source_dir: str, author_id: int | None = None) -> DataFrame:
    """Steps of co-authorship from one author, by default the most prolific, to every other."""
    return collaboration.collaboration_distance(warehouse(spark, source_dir), author_id)


def double_counted_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles that stand in the warehouse more than once, by the work they repeat."""
    return collaboration.double_counted_articles(warehouse(spark, source_dir))


def suggest_conference_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """A research field for every conference, by where else its authors publish."""
    return collaboration.suggest_conference_fields(warehouse(spark, source_dir))


def emerging_title_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """How common each title word is per decade, against the decade before."""
    return collaboration.emerging_title_terms(warehouse(spark, source_dir))


# ---------------------------------------------------------------------------
# Names, careers, titles and raw columns


def author_search_by_fold(spark: SparkSession, source_dir: str, name_query: str | None = None) -> DataFrame:
    """Authors by any spelling of their name, with spellings that count as one name put together."""
    return same_names.search_author_groups(warehouse(spark, source_dir), name_query)


def merge_journal_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write merged journals and the articles that point to them; returns the journals with their totals."""
    wh, out = warehouse(spark, source_dir), _new_tables(spark, "merged-journals")
    members = out.write(same_names.journal_members(wh), "journal_members")
    journals = out.write(same_names.merged_journals(wh, members), "lookup_journals")
    facts = out.write(same_names.merged_facts(wh, members), "fact_journal_articles")
    return same_names.merged_journal_totals(journals, facts, wh.table("bridge_journal_article_authors"))


def author_ranked_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every author's articles by journal quartile and conference rank."""
    return careers.author_ranked_output(warehouse(spark, source_dir))


def venue_author_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many authors of each venue and year were new, and how many came back."""
    return careers.venue_author_turnover(warehouse(spark, source_dir))


def search_articles(spark: SparkSession, source_dir: str, search_text: str = "robust learning of graphs", maximum_results: int = 100) -> DataFrame:
    """The articles whose titles fit a search text best."""
    return article_search.search_articles(warehouse(spark, source_dir), search_text, maximum_results)


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How full, how varied and how uniform each column of the raw tables is."""
    src = _sources(spark, source_dir)
    tables = {
        "journal_articles": src.journal_articles(), "conference_papers": src.conference_papers(),
        "journal_rankings": src.journal_rankings(), "conference_rankings": src.conference_rankings(), "research_fields": src.research_fields(),
    }
    return profiling.profile_columns({name: table.drop("record_no") for name, table in tables.items()})
