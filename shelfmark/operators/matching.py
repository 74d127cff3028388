"""Entity resolution: linking printed venue names to ranking-list rows.

All inputs here are venue-sized (distinct names, ranking rows), never
article-sized, so the joins below scale with the number of venues.  "First in
table order" always means the smallest ``record_no`` of the ranking list.

The similarity join (``scored_title_pairs``) deals the titles of both sides to
blocks, and every two blocks meet in a task of their own.  There the score of
all pairs is bounded by their common words and characters, and only those that
can still be among the best are scored (``shelfmark.functions.title_blocks``).
What leaves a task is no more than the best matches of each title, so nothing
grows with the number of similar pairs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfmark.functions.text import (
    acronym_match_key,
    generate_acronyms,
    is_acronym_shaped,
    normalize_title,
    parse_decimal,
    parse_whole,
    trim_ws,
)
from shelfmark.functions.title_blocks import closest_titles
from shelfmark.operators.totals import append_totals
from shelfmark.session import checkpoint_dir

JOURNAL_METRICS = [
    ("sjr_index", "sjr_index", "double"),
    ("citescore", "citation_score", "double"),
    ("h_index", "h_index", "int"),
    ("total_docs", "total_documents", "bigint"),
    ("total_docs_3y", "total_documents_3y", "bigint"),
    ("total_refs", "total_references", "bigint"),
    ("total_cites_3y", "total_citations_3y", "bigint"),
    ("citable_docs_3y", "citable_documents_3y", "bigint"),
    ("cites_per_doc_2y", "citations_per_document_2y", "double"),
    ("refs_per_doc", "references_per_document", "double"),
]

JOURNAL_RANKING_TEXT = ["publisher", "country", "best_quartile", "best_subject_area"]
METRIC_COLUMNS = [name for _, name, _ in JOURNAL_METRICS]


# ---------------------------------------------------------------------------
# Ranking lists


def read_journal_rankings(rows: DataFrame) -> DataFrame:
    """Typed journal ranking rows, one per exact title (first row wins).

    Keeps ``record_no`` (the list order) for later tie-breaks.
    """
    metrics = []
    for source, name, kind in JOURNAL_METRICS:
        parsed = parse_decimal(F.col(source)) if kind == "double" else parse_whole(F.col(source), kind)
        metrics.append(parsed.alias(name))
    typed = rows.select(
        "record_no", "sourceid", "title", *JOURNAL_RANKING_TEXT, *metrics
    )
    fields = [c for c in typed.columns if c != "title"]
    first = typed.groupBy("title").agg(
        F.min_by(F.struct(*fields), F.col("record_no")).alias("r")
    )
    return first.select("title", "r.*").select(
        "record_no", "sourceid", "title", *JOURNAL_RANKING_TEXT, *METRIC_COLUMNS
    )


def read_conference_rankings(rows: DataFrame) -> DataFrame:
    """Conference ranking rows as text: entry_id, title, acronym, rank_value,
    primary_for (plus ``record_no``); no deduplication, no trimming."""
    return rows.select(
        "record_no", "entry_id", "title", "acronym",
        F.col("rank").alias("rank_value"), "primary_for",
    )


# ---------------------------------------------------------------------------
# Exact and acronym matches


def match_exact_title(names: DataFrame, rankings: DataFrame, name_col: str = "journal") -> DataFrame:
    """Per name, the ranking row whose normalised title equals the name's.

    Output: ``name_col``, sourceid (NULL when none; first row per form wins).
    """
    left = names.select(name_col, normalize_title(F.col(name_col)).alias("_form"))
    return _match_forms(left, _ranking_forms(rankings, "sourceid"), name_col, "sourceid")


def _ranking_forms(rankings: DataFrame, key_col: str) -> DataFrame:
    """Ranking rows with their normalised title: key, record_no, _form."""
    return rankings.select(key_col, "record_no", normalize_title(F.col("title")).alias("_form"))


def _match_forms(left: DataFrame, right_forms: DataFrame, name_col: str, key_col: str) -> DataFrame:
    """Left names joined to the first ranking row of equal non-empty form."""
    right = (
        right_forms.filter(F.col("_form") != "")
        .groupBy("_form")
        .agg(F.min_by(key_col, "record_no").alias(key_col))
    )
    return left.join(right, "_form", "left").select(name_col, key_col)


def generated_acronyms(rankings: DataFrame) -> DataFrame:
    """(title, acronym, sourceid, record_no) for every generated acronym."""
    return rankings.select(
        "title", "sourceid", "record_no",
        F.explode(generate_acronyms(F.col("title"))).alias("acronym"),
    )


def match_generated_acronym(names: DataFrame, rankings: DataFrame, name_col: str = "journal") -> DataFrame:
    """Acronym-shaped names matched to acronyms generated from ranking titles.

    Only names flagged by ``is_acronym_shaped`` are returned.  Output:
    ``name_col``, sourceid (first ranking row per acronym wins; NULL if none).
    """
    right = (
        generated_acronyms(rankings)
        .groupBy("acronym")
        .agg(F.min_by("sourceid", "record_no").alias("sourceid"))
        .withColumnRenamed("acronym", "_key")
    )
    left = names.filter(is_acronym_shaped(F.col(name_col))).select(
        name_col, acronym_match_key(F.col(name_col)).alias("_key")
    )
    return left.join(right, "_key", "left").select(name_col, "sourceid")


def match_listed_acronym(titles: DataFrame, rankings: DataFrame, title_col: str = "conference_title") -> DataFrame:
    """Conference titles matched to a ranking row's listed acronym.

    Key: the title upper-cased against the acronym trimmed and upper-cased;
    the first ranking row wins.  Output: ``title_col``, entry_id.
    """
    right = (
        rankings.select(F.upper(trim_ws(F.col("acronym"))).alias("_key"), "entry_id", "record_no")
        .filter(F.col("_key").isNotNull() & (F.col("_key") != ""))
        .groupBy("_key")
        .agg(F.min_by("entry_id", "record_no").alias("entry_id"))
    )
    left = titles.select(title_col, F.upper(F.col(title_col)).alias("_key"))
    return left.join(right, "_key", "left").select(title_col, "entry_id")


# ---------------------------------------------------------------------------
# Similarity join


#: Titles of one side that meet those of the other in one task.
BLOCK_TITLES = 8192

_PAIRS = "left_title string, right_title string, right_order long, score double"


def scored_title_pairs(
    left: DataFrame,
    right: DataFrame,
    cutoff: float = 80,
    left_col: str = "left_title",
    right_col: str = "right_title",
    order_col: str = "record_no",
    best: int | None = None,
) -> DataFrame:
    """Every (left title, right title) pair of token-set score >= ``cutoff``.

    ``left``: titles in ``left_col``.  ``right``: titles in ``right_col`` with
    their list position ``order_col`` (a title may repeat; its first position
    counts).  With ``best``, a left title's pairs beyond that many better ones
    may be missing (score, then list order).  Output: left_title, right_title,
    right_order, score.
    """
    if not 0 < cutoff <= 100:
        raise ValueError("cutoff must be in (0, 100]")
    checkpoint_dir(left.sparkSession)
    lefts = left.select(F.col(left_col).alias("left_title")).distinct().filter(F.col("left_title").rlike("[^ ]")).checkpoint()
    listed = right.groupBy(F.col(right_col).alias("right_title")).agg(F.min(order_col).cast("long").alias("right_order"))
    rights = listed.filter(F.col("right_title").rlike("[^ ]")).checkpoint()
    rows, columns = (max(1, -(-side.count() // BLOCK_TITLES)) for side in (lefts, rights))

    def dealt(title: str, n: int) -> Column:
        return F.pmod(F.xxhash64(title), F.lit(n)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def spread(side: DataFrame) -> GroupedData:
        # A fixed number of tasks: the blocks are small, but comparing them is not.
        return side.repartition(rows * columns, "_row", "_column").groupBy("_row", "_column")

    met = spread(lefts.withColumn("_row", dealt("left_title", rows)).withColumn("_column", all_of(columns))).cogroup(
        spread(rights.withColumn("_column", dealt("right_title", columns)).withColumn("_row", all_of(rows)))
    )
    return met.applyInArrow(partial(closest_titles, cutoff=cutoff, best=best), _PAIRS)


def best_by_score(pairs: DataFrame, key: str = "left_title") -> DataFrame:
    """Per ``key``, the scored pair of highest score (ties: earliest
    ``right_order``), as one aggregation with no per-key collection."""
    best = pairs.groupBy(key).agg(
        F.max_by(
            F.struct(*[c for c in pairs.columns if c != key]),
            F.struct(F.col("score"), (-F.col("right_order")).alias("_neg_order")),
        ).alias("b")
    )
    return best.select(key, "b.*")


def fuzzy_title_match(
    left: DataFrame,
    right: DataFrame,
    cutoff: float = 80,
    left_col: str = "left_title",
    right_col: str = "right_title",
    order_col: str = "record_no",
) -> DataFrame:
    """For each left title, the right title of highest token-set score.

    ``left``: distinct titles in ``left_col``.  ``right``: titles in
    ``right_col`` with their list position ``order_col`` (a title may repeat;
    its first position counts).  A match needs score >= ``cutoff``
    (inclusive); ties go to the earliest right row.  Left titles without a
    match are absent.  Output: left_title, right_title, score.
    """
    pairs = scored_title_pairs(left, right, cutoff, left_col, right_col, order_col, best=1)
    return best_by_score(pairs).select("left_title", "right_title", "score")


# ---------------------------------------------------------------------------
# Resolution of journals and conferences


def resolve_journals(names: DataFrame, rankings: DataFrame, cutoff: float = 80) -> DataFrame:
    """Resolve each journal name to a ranking row.

    Exact normalised title first ('exact'); otherwise an acronym-shaped name
    tries only the generated acronyms ('acronym') and any other name only the
    similarity join ('fuzzy', with its score); else 'none'.
    Output: journal, sourceid, match_method, score.
    """
    # Names and ranking rows are venue-sized; their comparison forms are
    # derived once and materialised, and every match below reads them.
    checkpoint_dir(names.sparkSession)
    names = (
        names.select("journal")
        .distinct()
        .select(
            "journal",
            normalize_title(F.col("journal")).alias("_form"),
            is_acronym_shaped(F.col("journal")).alias("_shaped"),
        )
        .checkpoint(eager=True)
    )
    forms = _ranking_forms(rankings, "sourceid").checkpoint(eager=True)
    exact = _match_forms(names, forms, "journal", "sourceid").withColumnRenamed("sourceid", "_exact")
    acronym = match_generated_acronym(names.select("journal"), rankings).withColumnRenamed("sourceid", "_acr")
    staged = names.join(exact, "journal", "left").join(acronym, "journal", "left")
    residue = staged.filter(F.col("_exact").isNull() & ~F.col("_shaped")).select(F.col("_form").alias("left_title"))
    right = forms.select(F.col("_form").alias("right_title"), "sourceid", "record_no")
    form_first = right.groupBy("right_title").agg(F.min_by("sourceid", "record_no").alias("_fuzzy"))
    fuzzy = (
        fuzzy_title_match(residue, right, cutoff)
        .join(form_first, "right_title")
        .select(F.col("left_title").alias("_form"), "_fuzzy", F.col("score").alias("_score"))
    )
    joined = staged.join(fuzzy, "_form", "left")
    use_fuzzy = F.col("_exact").isNull() & ~F.col("_shaped") & F.col("_fuzzy").isNotNull()
    method = (
        F.when(F.col("_exact").isNotNull(), F.lit("exact"))
        .when(F.col("_shaped") & F.col("_acr").isNotNull(), F.lit("acronym"))
        .when(use_fuzzy, F.lit("fuzzy"))
        .otherwise(F.lit("none"))
    )
    sourceid = (
        F.when(F.col("_exact").isNotNull(), F.col("_exact"))
        .when(F.col("_shaped"), F.col("_acr"))
        .when(use_fuzzy, F.col("_fuzzy"))
    )
    return joined.select(
        "journal",
        sourceid.cast("long").alias("sourceid"),
        method.alias("match_method"),
        F.when(use_fuzzy, F.col("_score")).alias("score"),
    )


def resolve_conferences(titles: DataFrame, rankings: DataFrame, cutoff: float = 88) -> DataFrame:
    """Resolve each canonical conference title to a ranking row.

    Listed acronym first ('acronym'), then the similarity join on normalised
    titles ('fuzzy'), with no acronym guard; else 'none'.
    Output: conference_title, entry_id, match_method, score.
    """
    checkpoint_dir(titles.sparkSession)
    titles = (
        titles.select("conference_title")
        .distinct()
        .withColumn("_form", normalize_title(F.col("conference_title")))
        .checkpoint(eager=True)
    )
    listed = match_listed_acronym(titles.select("conference_title"), rankings).withColumnRenamed("entry_id", "_acr")
    staged = titles.join(listed, "conference_title", "left")
    residue = staged.filter(F.col("_acr").isNull()).select(F.col("_form").alias("left_title"))
    right = (
        _ranking_forms(rankings, "entry_id")
        .checkpoint(eager=True)
        .select(F.col("_form").alias("right_title"), "entry_id", "record_no")
    )
    form_first = right.groupBy("right_title").agg(F.min_by("entry_id", "record_no").alias("_fuzzy"))
    fuzzy = (
        fuzzy_title_match(residue, right, cutoff)
        .join(form_first, "right_title")
        .select(F.col("left_title").alias("_form"), "_fuzzy", F.col("score").alias("_score"))
    )
    joined = staged.join(fuzzy, "_form", "left")
    use_fuzzy = F.col("_acr").isNull() & F.col("_fuzzy").isNotNull()
    return joined.select(
        "conference_title",
        F.coalesce("_acr", F.when(use_fuzzy, F.col("_fuzzy"))).cast("long").alias("entry_id"),
        F.when(F.col("_acr").isNotNull(), F.lit("acronym"))
        .when(use_fuzzy, F.lit("fuzzy"))
        .otherwise(F.lit("none"))
        .alias("match_method"),
        F.when(use_fuzzy, F.col("_score")).alias("score"),
    )


#: How far below the cutoff a candidate still counts for review (score points).
REVIEW_BAND = 10.0


def match_review(
    resolution: DataFrame,
    rankings: DataFrame,
    venue_type: str,
    cutoff: float,
    band: float = REVIEW_BAND,
) -> DataFrame:
    """Best and runner-up ranking candidates of every similarity-resolved venue.

    ``resolution`` is the output of ``resolve_journals`` or
    ``resolve_conferences``, ``rankings`` the typed ranking list it was
    resolved against, with the cutoff used then.  Reviewed are the names the
    similarity join decided: 'fuzzy' matches, and 'none' for names that
    reached the join (for journals, not acronym-shaped).  Candidates are
    ranking forms scoring at least ``cutoff - band``; the best is chosen as
    the resolver chooses (score, then list order), so a 'fuzzy' row's best is
    its match.

    ``review_reason``: 'contested' when the runner-up also reaches the
    cutoff, 'borderline' when a match scores under ``cutoff + band``,
    'near_miss' when an unmatched name has a candidate within the band, NULL
    otherwise.  Output: venue_type, venue_name, match_method, best_title,
    best_score, runner_up_title, runner_up_score, score_gap, cutoff,
    review_reason.
    """
    if venue_type == "journal":
        name_col, key_col = "journal", "sourceid"
        tried = (F.col("match_method") == "fuzzy") | (
            (F.col("match_method") == "none") & ~is_acronym_shaped(F.col("journal"))
        )
    elif venue_type == "conference":
        name_col, key_col = "conference_title", "entry_id"
        tried = F.col("match_method").isin("fuzzy", "none")
    else:
        raise ValueError("venue_type must be 'journal' or 'conference'")
    if not 0 <= band < cutoff <= 100:
        raise ValueError("need 0 <= band < cutoff <= 100")

    checkpoint_dir(resolution.sparkSession)
    reviewed = (
        resolution.filter(tried)
        .select(
            F.col(name_col).alias("venue_name"),
            "match_method",
            normalize_title(F.col(name_col)).alias("left_title"),
        )
        .checkpoint(eager=True)
    )
    forms = _ranking_forms(rankings, key_col).checkpoint(eager=True)
    pairs = scored_title_pairs(
        reviewed.select("left_title"),
        forms.select(F.col("_form").alias("right_title"), "record_no"),
        cutoff - band,
        best=2,
    ).checkpoint()
    best = best_by_score(pairs)
    runner_up = best_by_score(pairs.join(best.select("left_title", "right_title"), ["left_title", "right_title"], "left_anti"))
    # A ranking form is shown by the title of its first ranking row.
    shown = rankings.select(normalize_title(F.col("title")).alias("_form"), "title", "record_no").groupBy("_form").agg(
        F.min_by("title", "record_no").alias("_title")
    )
    joined = (
        reviewed.join(best.select("left_title", F.col("right_title").alias("_best"), F.col("score").alias("best_score")), "left_title", "left")
        .join(runner_up.select("left_title", F.col("right_title").alias("_second"), F.col("score").alias("runner_up_score")), "left_title", "left")
        .join(shown.select(F.col("_form").alias("_best"), F.col("_title").alias("best_title")), "_best", "left")
        .join(shown.select(F.col("_form").alias("_second"), F.col("_title").alias("runner_up_title")), "_second", "left")
    )
    reason = (
        F.when((F.col("match_method") == "fuzzy") & (F.col("runner_up_score") >= F.lit(float(cutoff))), F.lit("contested"))
        .when((F.col("match_method") == "fuzzy") & (F.col("best_score") < F.lit(float(cutoff + band))), F.lit("borderline"))
        .when((F.col("match_method") == "none") & F.col("best_score").isNotNull(), F.lit("near_miss"))
    )
    return joined.select(
        F.lit(venue_type).alias("venue_type"),
        "venue_name",
        "match_method",
        "best_title",
        "best_score",
        "runner_up_title",
        "runner_up_score",
        (F.col("best_score") - F.col("runner_up_score")).alias("score_gap"),
        F.lit(float(cutoff)).alias("cutoff"),
        reason.alias("review_reason"),
    )


def match_statistics(
    journal_resolution: DataFrame,
    conference_aliases: DataFrame,
    conference_resolution: DataFrame,
    rejection_log: DataFrame,
) -> DataFrame:
    """Eleven counters of a build as (counter, value) rows."""
    j = journal_resolution.agg(
        F.count(F.lit(1)).alias("journals_total"),
        F.count_if(F.col("match_method") == "exact").alias("journals_exact"),
        F.count_if(F.col("match_method") == "acronym").alias("journals_acronym"),
        F.count_if(F.col("match_method") == "fuzzy").alias("journals_fuzzy"),
        F.count_if(F.col("match_method") == "none").alias("journals_unmatched"),
    )
    a = conference_aliases.agg(F.countDistinct("booktitle").alias("conferences_raw"))
    c = conference_resolution.agg(
        F.count(F.lit(1)).alias("conferences_canonical"),
        F.count_if(F.col("match_method") == "acronym").alias("conferences_acronym"),
        F.count_if(F.col("match_method") == "fuzzy").alias("conferences_fuzzy"),
        F.count_if(F.col("match_method") == "none").alias("conferences_unmatched"),
    )
    r = rejection_log.agg(F.count(F.lit(1)).alias("rejections"))
    one_row = append_totals(j, a, c, r)
    names = [
        "journals_total", "journals_exact", "journals_acronym", "journals_fuzzy",
        "journals_unmatched", "conferences_raw", "conferences_canonical",
        "conferences_acronym", "conferences_fuzzy", "conferences_unmatched", "rejections",
    ]
    return one_row.select(*[F.col(n).cast("long") for n in names]).unpivot(
        [], names, "counter", "value"
    )
