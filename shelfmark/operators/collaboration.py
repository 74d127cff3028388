"""Who publishes with whom, and what that says about conferences and repeated articles."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import fold_key
from shelfmark.operators.aggregates import author_profiles, ratio
from shelfmark.session import work_dir

#: Authors of one article that meet in a task; more are dealt to several blocks.
BLOCK_AUTHORS = 256

_ARTICLE = ["venue_type", "article_id"]


def coauthor_network(tables) -> DataFrame:
    """Every pair of authors with a common article: author_id < coauthor_id, shared_articles, first_year, last_year.

    An article of n authors gives n * (n - 1) / 2 pairs.  The authors of an
    article come together as a list and are paired there.  A long list is cut
    into blocks and every two blocks meet by themselves, so that even an article
    of thousands of authors is spread over many tasks.
    """
    pairs = reduce(DataFrame.unionByName, [_article_pairs(tables.bridge(kind), tables.facts(kind)) for kind in ("journal", "conference")])
    return pairs.groupBy("author_id", "coauthor_id").agg(
        F.count(F.lit(1)).alias("shared_articles"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )


def _article_pairs(bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """author_id, coauthor_id and year for every article and every two of its authors."""
    teams = bridge.groupBy("article_id").agg(F.sort_array(F.collect_set("author_id")).alias("team")).filter(F.size("team") > 1)
    block = lambda number: F.slice("team", F.col(number) * BLOCK_AUTHORS + 1, F.lit(BLOCK_AUTHORS))
    met = (
        teams.join(facts.select("article_id", "year"), "article_id")
        .withColumn("last", F.floor((F.size("team") - 1) / BLOCK_AUTHORS).cast("int"))
        .withColumn("low", F.explode(F.sequence(F.lit(0), F.col("last"))))
        .withColumn("high", F.explode(F.sequence("low", "last")))
        .select("article_id", "low", "high", "year", block("low").alias("left"), block("high").alias("right"))
        .repartition("article_id", "low", "high")
    )
    firsts = met.select("low", "high", "year", "right", F.posexplode("left").alias("place", "author_id"))
    others = F.when(F.col("low") < F.col("high"), F.col("right")).otherwise(F.slice("right", F.col("place") + 2, F.lit(BLOCK_AUTHORS)))
    return firsts.select("author_id", F.explode(others).alias("coauthor_id"), "year")


def collaboration_distance(tables, author_id: int | None = None) -> DataFrame:
    """Steps of co-authorship from an author to every other: author_id, author_name, distance.

    Without ``author_id``, from the author with most articles.  The distance is
    NULL where no chain of co-authors leads, and an unknown author gives no rows.

    Each step moves only the authors found last: to their articles, and on to
    the authors of these.  All co-authors of an author lie at most one step
    farther or nearer, so the last two steps tell who is new.
    """
    authors = tables.table("lookup_authors").select("author_id", "author_name")
    if author_id is None:
        start = author_profiles(tables).orderBy(F.desc("total_articles"), "author_id").limit(1).select("author_id")
    else:
        start = authors.filter(F.col("author_id") == author_id).select("author_id")
    spark = authors.sparkSession
    folder = work_dir(spark, "shelfmark", f"distances-{uuid.uuid4().hex}")

    def kept(df: DataFrame, *name: str) -> DataFrame:
        path = os.path.join(folder, *name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    links = kept(tables.authorships().select(F.struct(*_ARTICLE).alias("article"), "author_id"), "links")
    before, last, distance = None, kept(start, "found", "distance=0"), 0
    while not last.isEmpty():
        articles = links.join(last, "author_id", "left_semi").select("article").distinct()
        near = links.join(articles, "article", "left_semi").select("author_id").distinct().join(last, "author_id", "left_anti")
        near = near if before is None else near.join(before, "author_id", "left_anti")
        distance += 1
        before, last = last, kept(near, "found", f"distance={distance}")
    found = spark.read.schema("author_id long, distance int").parquet(os.path.join(folder, "found"))
    return (authors if distance else authors.limit(0)).join(found, "author_id", "left").select("author_id", "author_name", "distance")


def double_counted_articles(tables) -> DataFrame:
    """Articles that repeat a work: venue_type, article_id, first_venue_type, first_article_id, copies.

    Two articles are one work if title, year, pages and the set of authors
    agree; case, accents and anything but letters and numbers don't count in
    titles, and missing pages equal empty ones.  Sets of authors are compared
    by a digest that doesn't depend on their order, and written out only for
    the articles that this leaves.
    """
    title = F.regexp_replace(fold_key(F.col("title")), r"[^\p{L}\p{N}]", "")
    rows = tables.articles().select(*_ARTICLE, title.alias("title"), F.coalesce("year", F.lit(-1)).alias("year"), F.coalesce("pages", F.lit("")).alias("pages"))
    draw = F.xxhash64("author_id")
    teams = tables.authorships().groupBy(*_ARTICLE).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(draw).alias("one"), F.sum(F.shiftright(draw, 24)).alias("two"))
    work = ["title", "year", "pages", "n", "one", "two"]
    alike = rows.filter("title != ''").join(teams, _ARTICLE)
    repeated = alike.groupBy(*work).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").drop("copies")
    candidates = alike.join(repeated, work, "left_semi").select(*_ARTICLE, "title", "year", "pages")
    named = tables.authorships().join(candidates, _ARTICLE, "left_semi").groupBy(*_ARTICLE).agg(F.sort_array(F.collect_list("author_id")).alias("authors"))
    exact = ["title", "year", "pages", "authors"]
    candidates = candidates.join(named, _ARTICLE)
    works = candidates.groupBy(*exact).agg(F.min(F.struct(*_ARTICLE)).alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    return candidates.join(works, exact).select(
        *_ARTICLE, F.col("first.venue_type").alias("first_venue_type"), F.col("first.article_id").alias("first_article_id"), "copies"
    )


def suggest_conference_fields(tables) -> DataFrame:
    """A research field for every conference, by the other conferences in which its authors publish.

    An author votes once for each field code of those other conferences; what
    the conference itself is listed under gives no vote.  Returns conference_id,
    title, primary_for, suggested_for (most votes, then code-point order), its
    description, votes, voters and share.

    How many conferences of a code an author knows is counted once.  Taking off
    the conference in question leaves the others, so conferences never meet in
    pairs.
    """
    conferences = tables.table("lookup_conferences").select("conference_id", "title", "primary_for")
    papers = tables.table("fact_conference_articles").select("article_id", "conference_id")
    known = tables.table("bridge_conference_article_authors").join(papers, "article_id").select("conference_id", "author_id").distinct()
    listed = conferences.filter(F.trim("primary_for") != "").select("conference_id", F.col("primary_for").alias("code"))
    codes = known.join(listed, "conference_id").groupBy("author_id", "code").agg(F.count(F.lit(1)).alias("conferences"))
    own = listed.withColumnRenamed("code", "own")
    ballots = (
        known.join(codes, "author_id")
        .join(own, "conference_id", "left")
        .filter(F.col("conferences") > F.coalesce((F.col("own") == F.col("code")).cast("int"), F.lit(0)))
    )
    # Each author is marked at one ballot, so that one pass counts votes and voters.
    mark = F.row_number().over(Window.partitionBy("conference_id", "author_id").orderBy("code")) == 1
    votes = ballots.withColumn("first", mark.cast("int")).groupBy("conference_id", "code").agg(F.count(F.lit(1)).alias("votes"), F.sum("first").alias("voters"))
    best = votes.groupBy("conference_id").agg(F.min(F.struct((-F.col("votes")).alias("less"), "code")).alias("best"), F.sum("voters").alias("voters"))
    fields = tables.table("lookup_field_of_research_categories").select(F.col("code").alias("suggested_for"), "description")
    found = best.select("conference_id", F.col("best.code").alias("suggested_for"), (-F.col("best.less")).alias("votes"), "voters")
    counted = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (
        conferences.join(found, "conference_id", "left")
        .join(fields, "suggested_for", "left")
        .select("conference_id", "title", "primary_for", "suggested_for", "description", counted("votes").alias("votes"), counted("voters").alias("voters"), ratio(F.col("votes"), F.col("voters")).alias("share"))
    )


def emerging_title_terms(tables) -> DataFrame:
    """How common each title word is per decade: term, decade, articles_count, share, growth.

    ``share`` is the part of the decade's dated articles that have the term, and
    ``growth`` how many times the share of the decade before that is; NULL if
    the term was absent then.  Case and accents don't matter.
    """
    dated = tables.articles().filter("year IS NOT NULL").select((F.col("year") - F.col("year") % 10).alias("decade"), "title")
    terms = F.array_distinct(F.regexp_extract_all(fold_key(F.col("title")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    counts = dated.select("decade", F.explode(terms).alias("term")).groupBy("term", "decade").agg(F.count(F.lit(1)).alias("articles_count"))
    sizes = dated.groupBy("decade").agg(F.count(F.lit(1)).alias("size"))
    # There are at most as many decades as valid years allow, about twenty.
    shares = counts.join(F.broadcast(sizes), "decade").select("term", "decade", "articles_count", (F.col("articles_count") / F.col("size")).alias("share"))
    # A term's few decades lie together after the count, so the decade before is found without a second join.
    near = Window.partitionBy("term").orderBy("decade")
    ten_earlier = F.when(F.lag("decade").over(near) == F.col("decade") - 10, F.lag("share").over(near))
    return shares.select("term", "decade", "articles_count", "share", (F.col("share") / ten_earlier).alias("growth"))
