"""Personal data in texts: exact formats first, then boosted trees over looser candidates.

Four formats are certain and always reported: e-mail addresses, IP addresses,
card numbers and international phone numbers.  Generators with high recall
propose further spans, such as national phone numbers or addresses written with
"(at)".  Gradient-boosted trees score them by format and context; spans above a
calibrated threshold that touch no certain one are added.

Texts without the characters that a format needs are never searched for it.
Every pattern is free of repeated groups and nested repeats, so that very long
texts cost linear time and no stack.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
#: Stands for a separator inside a run: a dot inside a domain, a space or hyphen between digits.
JOIN = "\ue000"
_LOCAL = f"A-Za-z0-9._%+{JOIN}-"
_DOMAIN = "A-Za-z0-9-"

#: Name -> (text must match, separators that become JOIN, pattern).
_SEARCHES = {
    "email": ("@", rf"(?<=[{_DOMAIN}])\.(?=[{_DOMAIN}])", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[{_DOMAIN}]++{JOIN}[{_DOMAIN}{JOIN}]++"),
    "ip": (r"[0-9]\.[0-9]", None, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9][ -]?[0-9]", r"(?<=[0-9])[ -](?=[0-9])", rf"[0-9][0-9{JOIN}]++"),
    "phone": (r"\+[0-9]", None, r"\+[0-9][ ().0-9-]+[0-9]"),
    "number": (r"[0-9].?[0-9]", None, r"(?<![A-Za-z0-9.,])[(+]?[0-9][ ()./0-9-]{5,}[0-9](?![A-Za-z0-9])"),
    "address": (
        r"(?i)[(\[] ?at ?[)\]]",
        None,
        rf"(?i)(?<![{_LOCAL}])[{_LOCAL}]++ ?[(\[] ?at ?[)\]] ?[{_DOMAIN}]++ ?(?:[(\[] ?dot ?[)\]]|\.) ?[{_DOMAIN}]++",
    ),
}
#: The kind that an added span of each generator gets.
_ADDED = {"number": "phone", "address": "email"}

#: Made-up formats that the trees learn from; # is a digit.  Personal ones first.
_PERSONAL = ["(###) ###-####", "###-###-####", "###.###.####", "0### ######", "0## #### ####", "###-##-####", "name (at) host (dot) com", "a.name [at] host.org"]
_OTHER = ["####-##-##", "##/##/####", "##.##.####", "### ### ###", "#######", "##########", "################", "#### #### #### ####", "###############", "# ### ###", "#.##.####.#", "##-####-####-###-#"]
_CONTACT_WORDS = ["phone: ", "call ", "tel. ", "mobile ", "contact ", "reach me at ", "fax ", "mail "]
_OTHER_WORDS = ["on ", "page ", "total ", "order ", "no. ", "since ", "the ", "of ", "isbn "]
TRAINING_ROWS = 8_000
#: Precision that the threshold must reach on made-up rows kept apart.
PRECISION = 0.995
#: Characters before a candidate that count as its context.
CONTEXT = 24


def _matches(text: Column, name: str) -> Column:
    """All matches of a search in order, each with the characters since the last one."""
    needed, inner, pattern = _SEARCHES[name]
    base = F.regexp_replace(F.translate(text, JOIN, "?"), inner, JOIN) if inner else text
    gaps, found = F.split(base, pattern, -1), F.regexp_extract_all(base, F.lit(pattern), F.lit(0))
    rows = F.zip_with(
        F.slice(gaps, 1, F.size(found)),
        found,
        lambda gap, match: F.struct(F.lit(name).alias("search"), F.length(gap).alias("gap"), F.substring(gap, -CONTEXT, CONTEXT).alias("before"), match.alias("match")),
    )
    nothing = F.array().cast("array<struct<search:string,gap:int,before:string,match:string>>")
    return F.when(text.rlike(needed), rows).otherwise(nothing)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d: d.try_cast("int"))
    doubled = F.transform(backwards, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + F.coalesce(d, F.lit(0))) % 10 == 0


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _certain(search: Column, match: Column) -> Column:
    """Whether a match of one of KINDS holds personal data."""
    n = F.length(_digits(match))
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(search == "email", True)
        .when(search == "ip", match.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
        .when(search == "card", F.when(n.between(13, 19), _luhn(_digits(match))).otherwise(False))
        .when(search == "phone", n.between(9, 15))
        .otherwise(False)
    )


def _described(candidates: DataFrame) -> DataFrame:
    """Format and context features of candidates (before, match)."""
    match, before = F.col("match"), F.lower("before")
    groups = F.filter(F.split(match, "[^0-9]"), lambda g: g != "")
    at = lambda i: F.coalesce(F.length(F.get(groups, F.lit(i))), F.lit(0))
    named = lambda names: F.coalesce(reduce(Column.__or__, [F.endswith(F.rtrim(before), F.lit(w.strip())) for w in names]), F.lit(False))
    features = {
        "f_length": F.length(match),
        "f_digits": F.length(_digits(match)),
        "f_letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
        "f_groups": F.size(groups),
        "f_first": at(0),
        "f_second": at(1),
        "f_third": at(2),
        "f_zero": F.startswith(match, F.lit("0")),
        "f_bracket": match.rlike(r"^[(]|[(\[] ?at"),
        "f_slash": F.contains(match, F.lit("/")),
        "f_dot": F.contains(match, F.lit(".")),
        "f_hyphen": F.contains(match, F.lit("-")),
        "f_contact": named(_CONTACT_WORDS),
        "f_other": named(_OTHER_WORDS),
    }
    described = candidates.withColumns({name: value.cast("double") for name, value in features.items()})
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(described)


def _made_up(spark: SparkSession, rows: int) -> DataFrame:
    """Labelled spans in made-up formats and contexts."""
    draw = lambda name, n: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n)).cast("int")
    pick = lambda values, name: F.get(F.array(*map(F.lit, values)), draw(name, len(values)))
    personal = F.col("id") % 2 == 0
    told = draw("told", 10)
    form = F.when(personal, pick(_PERSONAL, "form")).otherwise(pick(_OTHER, "form"))
    before = (
        F.when(personal & (told < 6), pick(_CONTACT_WORDS, "word"))
        .when(~personal & (told < 1), pick(_CONTACT_WORDS, "word"))
        .when(told < 9, pick(_OTHER_WORDS, "word"))
        .otherwise("")
    )
    filled = F.array_join(
        F.transform(F.split(form, ""), lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)), ""
    )
    return spark.range(0, rows, 1, 4).select("id", personal.cast("double").alias("label"), before.alias("before"), filled.alias("match"))


def train(spark: SparkSession, rows: int = TRAINING_ROWS):
    """The fitted trees, and the lowest score that reaches PRECISION on a quarter of the rows kept apart."""
    made = written(_described(_made_up(spark, rows)).select("id", "label", "features"), "span-training")
    apart = F.pmod(F.xxhash64("id", F.lit("apart")), F.lit(4)) == 0
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(made.filter(~apart))
    scored = model.transform(made.filter(apart)).select("label", F.floor(vector_to_array("probability")[1] * 100).alias("score"))
    right = wrong = 0
    threshold = 1.01
    for r in scored.groupBy("score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).collect():
        right, wrong = right + r["right"], wrong + r["n"] - r["right"]
        if right < PRECISION * (right + wrong):
            break
        threshold = r["score"] / 100
    return model, max(threshold, 0.5)


def _search(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, numbered, with the matches of all searches."""
    text = F.coalesce("text", F.lit(""))
    found = [F.transform(_matches(F.col("text"), name), lambda m, i: F.struct(i.alias("i"), m.alias("m"))) for name in _SEARCHES]
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    return written(numbered.select("row", "doc_id", F.concat(*found).alias("matches")), "span-matches")


def find_personal_data(docs: DataFrame, trained=None) -> DataFrame:
    """All spans of personal data in ``docs`` (doc_id, text), one row each.

    Returns row (a number per row of ``docs``), doc_id, kind (one of KINDS),
    start and end (code points, end exclusive), certain and score.  Certain
    spans follow the exact formats, leftmost and non-overlapping per kind.  The
    others come from the trees and overlap no certain span; of overlapping
    candidates the first counts.  Null and empty texts have none.  ``trained``
    is a result of ``train``; without it, one is made.
    """
    return _judge(_search(docs), trained or train(docs.sparkSession))


def _judge(searched: DataFrame, trained) -> DataFrame:
    model, threshold = trained
    matches = searched.select("row", "doc_id", F.explode("matches").alias("x")).select("row", "doc_id", "x.i", "x.m.*")
    so_far = Window.partitionBy("row", "search").orderBy("i")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    spans = matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("match")).withColumn("certain", _certain(F.col("search"), F.col("match")))
    spans = written(spans.filter(F.col("certain") | ~F.col("search").isin(*KINDS)).drop("i", "gap"), "spans")

    score = vector_to_array("probability")[1]
    loose = model.transform(_described(spans.filter("not certain"))).withColumn("score", score).filter(F.col("score") >= threshold)
    kind = F.create_map(*[F.lit(x) for pair in _ADDED.items() for x in pair])[F.col("search")]
    both = spans.filter("certain").select("row", "doc_id", F.col("search").alias("kind"), "start", "end", "certain", F.lit(1.0).alias("score")).union(
        loose.select("row", "doc_id", kind, "start", "end", "certain", "score")
    )
    # A candidate stays if nothing before it reaches into it and no certain span starts inside it.
    order = Window.partitionBy("row").orderBy("start", F.desc("certain"), "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("certain"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    return both.withColumn("free", free).filter("certain or free").drop("free")


def _joined(spans: Column) -> Column:
    ordered = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"]))
    return F.array_join(ordered, ",")


def summarise(docs: DataFrame, trained=None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): certain spans per kind, their digest, and all spans.

    ``spans`` lists kind:start:end, by the order of KINDS and then by start,
    joined by commas; ``base_sha256`` is the digest of that list over the
    certain spans alone.  Rows without spans have zeros and empty lists.
    """
    searched = _search(docs)
    spans = _judge(searched, trained or train(docs.sparkSession))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.struct(place.alias("kind"), "start", "end")
    counts = [f"n_{kind}" for kind in KINDS]
    found = spans.groupBy("row").agg(
        *[F.count_if(F.col("certain") & (F.col("kind") == kind)).alias(name) for name, kind in zip(counts, KINDS)],
        F.collect_list(F.when(F.col("certain"), span)).alias("base"),
        F.collect_list(span).alias("every"),
    )
    lists = found.select("row", *counts, _joined(F.col("base")).alias("base"), _joined(F.col("every")).alias("spans"))
    return searched.select("row", "doc_id").join(lists, "row", "left").select(
        "doc_id",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
