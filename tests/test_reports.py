"""The social report from the members table to text lines, on small made-up graphs."""

import pytest

from starling.functions.keys import below_fraction
from starling.operators import report
from starling.plans import search, social
from starling.sources.schemas import BUSINESSES, MEMBERS


def _members(spark, rows):
    return spark.createDataFrame([{"user_id": u, "name": n, "fans": f, "friends": x} for u, n, f, x in rows], MEMBERS)


@pytest.mark.parametrize("kind", ["parquet", "json"])
def test_leaderboards_and_lines_of_a_small_graph(spark, tmp_path, kind):
    # d lists a; a, b and c list each other. c has no name.
    rows = [("a", "Ann", 3, "b, c"), ("b", "Bo", 9, "a, c"), ("c", None, 5, "a, b"), ("d", "Di", None, "a")]
    _members(spark, rows).write.format(kind).save(str(tmp_path / f"members.{kind}"))
    found = social.social_graph_report(spark, str(tmp_path), output=str(tmp_path / "report")).collect()
    board = {m: [(r.user_id, r.value) for r in sorted(found, key=lambda r: r["rank"]) if r.metric == m]
             for m in ("fans", "friends", "pagerank", "triangles")}
    assert board["fans"] == [("b", 9), ("c", 5), ("a", 3), ("d", 0)]
    assert board["friends"] == [("a", 2), ("b", 2), ("c", 2), ("d", 1)]
    assert [u for u, _ in board["pagerank"]][0] == "a" and board["pagerank"][-1][0] == "d"
    assert board["triangles"][:3] == [("a", 1), ("b", 1), ("c", 1)]
    lines = [r.line for r in social.social_report_lines(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert lines[0] == report.SOCIAL_SECTIONS[0][1] and lines[1:3] == ["\tUser Bo has 9 fans.", "\tUser null has 5 fans."]
    assert lines.count("") == 3


def test_sampled_report_keeps_edges_between_sampled_members(spark, tmp_path):
    size = 60
    rows = [(f"u{i:02}", "x", i, f"u{(i + 1) % size:02}, u{(i + 2) % size:02}") for i in range(size)]
    members = _members(spark, rows)
    members.write.parquet(str(tmp_path / "members.parquet"))
    chosen = {r.user_id for r in members.where(below_fraction("g42", 0.5, "user_id")).collect()}
    assert 0 < len(chosen) < size
    degrees = {u: sum(f in chosen for f in friends.split(", ")) for u, _, _, friends in rows if u in chosen}
    found = social.social_leaderboards(spark, str(tmp_path), fraction=0.5, k=size).where("metric = 'friends'").collect()
    assert {r.user_id: r.value for r in found} == {u: n for u, n in degrees.items() if n}


def test_numbers_are_written_without_exponents(spark):
    values = {12345678.5: "12345678.5", 0.000123: "0.000123", 2.0: "2.0", 1.25: "1.25", 0.0: "0.0"}
    rows = [("pagerank", i, "u", "Ann", value) for i, value in enumerate(values, 1)]
    lines = report.social_report_lines(spark.createDataFrame(rows, "metric string, rank int, user_id string, name string, value double"))
    ranks = [r.line.split(" has rank ")[1] for r in lines.orderBy("line_no").collect() if " has rank " in r.line]
    assert ranks == [f"{x};" for x in values.values()]


def test_search_reads_json_lines(spark, tmp_path):
    rows = [{"business_id": "b1", "name": "Café", "city": "Rome", "categories": "Italian, Bars"}, {"business_id": "b2", "city": "Rome"}]
    spark.createDataFrame(rows, BUSINESSES).write.json(str(tmp_path / "businesses.json"))
    assert [r.business_id for r in search.business_search(spark, str(tmp_path), "Italian", "Rome").collect()] == ["b1"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        search.business_search(spark, str(tmp_path / "nothing"))
