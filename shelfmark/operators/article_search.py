"""Articles by the words of their titles, most relevant first."""

from __future__ import annotations

import re
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_key, fold_literal
from shelfmark.operators.totals import append_totals

#: How soon further occurrences of a term stop adding to the score, and how much long titles are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def title_terms(title: Column) -> Column:
    """The runs of letters and numbers in a title, without case and accents; repeats stay."""
    return F.coalesce(F.regexp_extract_all(fold_key(title), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.array().cast("array<string>"))


def search_articles(tables, search_text: str, maximum_results: int = 100) -> DataFrame:
    """The articles of both venue types whose titles fit ``search_text`` best, by BM25.

    Returns position, venue_type, article_id, title, year and score (four
    decimals).  A title with any of the words matches; equal scores are ordered
    by venue_type and article_id.  A text without words finds nothing.

    How common each word is, is counted in one pass, and read into the second
    one as constants.  Only the best rows of each task are sorted.
    """
    if not isinstance(maximum_results, int) or maximum_results < 1:
        raise ValueError("maximum_results must be >= 1")
    wanted = list(dict.fromkeys(re.findall(r"[^\W_]+", fold_literal(search_text))))
    titles = tables.articles().select("venue_type", "article_id", "title", "year", title_terms(F.col("title")).alias("_terms"))
    common = titles.agg(
        F.count(F.lit(1)).alias("_articles"),
        F.avg(F.size("_terms")).alias("_mean"),
        *[F.count_if(F.array_contains("_terms", t)).alias(f"_with_{i}") for i, t in enumerate(wanted)],
    )
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.size("_terms") / F.col("_mean")

    def part(i: int, term: str) -> Column:
        times = F.size(F.filter("_terms", lambda t: t == term))
        rarity = F.log(1 + (F.col("_articles") - F.col(f"_with_{i}") + 0.5) / (F.col(f"_with_{i}") + 0.5))
        return rarity * (SATURATION + 1) * times / (times + SATURATION * length)

    matches = titles.filter(F.arrays_overlap("_terms", F.array(*map(F.lit, wanted)).cast("array<string>")))
    score = F.round(reduce(add, [part(i, t) for i, t in enumerate(wanted)], F.lit(0.0)), 4)
    order = [F.desc("score"), "venue_type", "article_id"]
    best = append_totals(matches, common).withColumn("score", score).orderBy(*order).limit(maximum_results)
    # The window numbers the result alone.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(position.alias("position"), "venue_type", "article_id", "title", "year", "score")
