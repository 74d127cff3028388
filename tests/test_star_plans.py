"""Steps of the build whose cost per record decides how large a dump it can take."""

from shelfmark.operators import aggregates, collaboration, star
from shelfmark.plans import charts
from shelfmark.plans.warehouse import MemoryTables


def _plans(df):
    execution = df._jdf.queryExecution()
    return execution.optimizedPlan().toString(), execution.executedPlan().toString()


def _staged(spark, rows):
    return spark.createDataFrame(rows, "record_no long, source_id string, author string, booktitle string, reason string")


def test_spellings_are_counted_without_sorting_all_names(spark):
    papers = _staged(spark, [(2, "b", "Ann  Lee|Bo Ek", "X", None), (1, "a", "Bo Ek|| Cy Oz |Bo Ek", "X", None)])
    journals = _staged(spark, [(1, "c", "Di Ro|Ann Lee", "X", None), (2, "d", None, "X", None)])
    spellings = star.author_spellings(papers, journals)
    assert "SortAggregate" not in _plans(spellings)[1]
    assert [r["author_name"] for r in spellings.orderBy("first").collect()] == ["Bo Ek", "Cy Oz", "Ann Lee", "Di Ro"]


def test_canonical_forms_are_derived_once_per_booktitle(spark):
    titles = ["QZX (2)", "QZX Workshops", "qzx", "(Local Proceedings)", "QZX (2)"]
    aliases = star.conference_aliases(_staged(spark, [(i, "a", "", t, None) for i, t in enumerate(titles, 1)]))
    below_grouping = _plans(aliases)[0].split("Aggregate [booktitle")[1].split("+- ", 1)[1]
    assert "co-located" not in below_grouping
    assert {tuple(r) for r in aliases.collect()} == {("QZX (2)", "QZX", 1), ("QZX Workshops", "QZX", 1), ("qzx", "QZX", 1)}


def test_the_latest_complete_year_takes_no_authorships(fixture_wh):
    names = ("fact_journal_articles", "fact_conference_articles")
    tables = MemoryTables({name: fixture_wh.table(name) for name in names})
    assert charts.latest_complete_year_value(tables) == 2021


def test_authorships_meet_their_articles_by_one_number(fixture_wh):
    joins = [line for line in _plans(aggregates.author_profiles(fixture_wh))[0].splitlines() if "Join " in line]
    assert len(joins) == 3 and not any("venue_type" in line for line in joins)


def test_authors_are_paired_without_joining_authorships_to_each_other(fixture_wh):
    plan = _plans(collaboration.coauthor_network(fixture_wh))[0]
    assert plan.count("Join ") == 2
