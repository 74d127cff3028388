"""Growing a warehouse by deliveries, and reading dumps from delimited text."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from shelfmark.plans.jobs import ingest_delimited_dumps
from shelfmark.plans.warehouse import WAREHOUSE_TABLES
from shelfmark.sources.delimited import read_delimited
from shelfmark.sources.raw import RawSources
from tests.conftest import rows


class Slice(RawSources):
    """The publication records from one position up to another."""

    def __init__(self, spark, source_dir, first, last):
        super().__init__(spark, source_dir)
        self.first, self.last = first, last

    def _cut(self, table):
        n = table.count()
        low, high = int(self.first * n), int(self.last * n)
        return table.filter(F.col("record_no").between(low + 1, high)).withColumn("record_no", F.col("record_no") - low)

    def journal_articles(self):
        return self._cut(super().journal_articles())

    def conference_papers(self):
        return self._cut(super().conference_papers())


TEXT = (
    'x;y;z\n1;"a;b";c\n2;"two\nlines ""q""\n\n;end";\n\n3;"";back\\slash;surplus;9\n4\n5;"\r\n";" s "\r\n"""";\\";"\\"\n',
    "x;y;z\n6;\"" + "long\n" * 60 + "\";t\n7; a ;\n",
    "",
    "x;y;z\n8;last;one",
)
RECORDS = [
    ("1", "a;b", "c"), ("2", 'two\nlines "q"\n\n;end', None), ("3", "", "back\\slash"), ("4", None, None), ("5", "\r\n", " s "),
    ('"', '\\"', "\\"), ("6", "long\n" * 60, "t"), ("7", " a ", None), ("8", "last", "one"),
]


@pytest.mark.parametrize("block", ["16", "64", "128m"])
def test_delimited_records_survive_any_split_of_the_files(spark, tmp_path, block):
    for i, text in enumerate(TEXT):
        (tmp_path / f"part-{i}.csv").write_bytes(text.encode())
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = read_delimited(spark, str(tmp_path), ["x", "y", "z"]).orderBy("record_no").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r) for r in found] == [(*r, i) for i, r in enumerate(RECORDS, 1)]


def test_dumps_from_text(spark, tmp_path):
    head = "id;author;{};title;year;pages;url\n"
    (tmp_path / "j.csv").write_text(head.format("journal") + 'j1;"A|B"; J  X ;"Semi;colon\nand ""more""";2001;"";u;surplus\n;;;"t";;;\nj3;;J;;1999;1;\n')
    (tmp_path / "c.csv").write_text(head.format("booktitle") + "c1;A;(Evening Session);T;2001;;\nc2;A;KQRS;T;n.d.;;\n")
    found = ingest_delimited_dumps(spark, str(tmp_path / "j.csv"), str(tmp_path / "c.csv"))
    assert rows(found, "source_file", "record_no", "venue", "title", "year", "pages")[2:] == [
        ("journal_articles", 1, "J X", 'Semi;colon and "more"', 2001, ""),
        ("journal_articles", 2, None, "t", None, None),
        ("journal_articles", 3, "J", None, 1999, "1"),
    ]
    reasons = {(r["source_file"][0], r["record_no"]): r["reason"] for r in found.collect()}
    assert reasons == {("j", 1): None, ("j", 2): "missing_journal", ("j", 3): "missing_title", ("c", 1): "empty_canonical_booktitle", ("c", 2): None}
    with pytest.raises(AnalysisException):
        ingest_delimited_dumps(spark, str(tmp_path / "absent.csv"), str(tmp_path / "c.csv"))


def test_records_are_placed_without_another_shuffle(spark, tmp_path):
    (tmp_path / "t.csv").write_text("x;y\n1;a\n2;b\n")
    plan = read_delimited(spark, str(tmp_path), ["x", "y"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
