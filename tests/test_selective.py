import pytest

from shelfmark.operators.selective import join_selected, semi_join_selected
from tests.conftest import rows


@pytest.fixture
def large(spark):
    # Repeated keys, a NULL key and a key absent from the selected side.
    return spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "n"), (5, "e")],
        "k int, v string",
    )


@pytest.fixture
def selected(spark):
    return spark.createDataFrame([(1,), (1,), (3,), (None,), (9,)], "k int")


@pytest.mark.parametrize("limit", [0, 2, 1_000])
def test_semi_join_same_rows_broadcast_or_not(large, selected, limit):
    got = rows(semi_join_selected(large, selected, "k", limit=limit))
    assert got == [(1, "a"), (1, "a"), (3, "c")]


@pytest.mark.parametrize("limit", [0, 1_000])
def test_inner_join_same_rows_broadcast_or_not(large, selected, limit):
    got = rows(join_selected(large, selected, "k", limit=limit), "k", "v")
    assert got == [(1, "a"), (1, "a"), (1, "a"), (1, "a"), (3, "c")]


def test_broadcast_only_under_the_limit(spark, large, selected):
    # With size-based broadcasting off, only the counted hint can broadcast.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = semi_join_selected(large, selected, "k", limit=1_000)
        big = semi_join_selected(large, selected, "k", limit=0)
        assert "BroadcastHashJoin" in small._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rejects_outer_joins(large, selected):
    with pytest.raises(ValueError):
        join_selected(large, selected, "k", how="left")
