import os

from shelfmark.session import list_files
from shelfmark.sources.raw import RawSources
from tests.fixture import write_fixture


def test_fingerprint_follows_the_input_files(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "raw"))
    first = RawSources(spark, folder).fingerprint()
    assert RawSources(spark, folder).fingerprint() == first
    assert RawSources(spark, folder, sample_rows=3).fingerprint() != first

    # Replacing one table with other rows gives another identity.
    fields = os.path.join(folder, "research_fields.parquet")
    spark.createDataFrame([("01", "Other field")], "code string, description string").write.mode(
        "overwrite"
    ).parquet(fields)
    assert RawSources(spark, folder).fingerprint() != first


def test_list_files_reads_through_hadoop(spark, tmp_path):
    folder = write_fixture(spark, str(tmp_path / "raw"))
    listed = list_files(spark, "file://" + os.path.join(folder, "journal_articles.parquet"))
    assert listed and all(size >= 0 for _path, size, _mtime in listed)
    assert any(path.endswith(".parquet") for path, _size, _mtime in listed)
    assert list_files(spark, os.path.join(folder, "absent")) == []
