"""Which feed lines are one valid JSON object, and what the others keep."""

import pytest

from starling.operators import feed

VALID = {
    '{"review_id":"a","stars":5}': ("a", 5.0, None),
    ' {"review_id":"a","stars":"5","useful":2.0} \n': ("a", 5.0, 2),
    '{"review_id":"\\u00e9","x":[1,{"y":"}]"}],"useful":null}': ("é", None, None),
    '{}': (None, None, None),
    '{"stars":"many","useful":1.5}': (None, None, None),
}
# Deliberately broken lines, made up for the test.
BROKEN = ['{"a":1}{"a":2}', "{'review_id':'a'}", '{"stars":NaN}', '{"a":1} junk}', '{"a":1},{"a":2}', '{"a":1},"b":{"a":2}',
          '{"a":1}],[{"a":2}', '{"a":1}},{"b":{}', '[{"z":4}]', '{"review_id":"a"', "null", "5", '"{}"', "{]}", '{"a":1}]']


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [*VALID, *BROKEN, "", " \t"]
    rows = feed.parse_lines(spark.createDataFrame(list(enumerate(lines)), "seq long, line string"), keep_line=True)
    return {r.line: r for r in rows.collect()}


def test_valid_objects_give_typed_fields(parsed):
    for line, fields in VALID.items():
        row = parsed[line]
        assert (row.review_id, row.stars, row.useful) == fields and row.corrupt_record is None, line


def test_other_lines_are_kept_unchanged(parsed):
    assert len(parsed) == len(VALID) + len(BROKEN)
    for line in BROKEN:
        assert parsed[line].corrupt_record == line and parsed[line].review_id is None, line


def test_invalid_records_keep_the_line_as_it_arrived(spark):
    line = '{"review_id":"a", "stars":9, "user_id":"u","business_id":"b","extra":1}'
    rows = feed.parse_lines(spark.createDataFrame([(1, line)], "seq long, line string"), keep_line=True)
    assert [tuple(r) for r in feed.invalid_records(rows).collect()] == [(1, line, "stars")]


def test_inferred_fields_cover_every_object(spark):
    lines = ['{"stars":5,"Stars":"x","n":1,"o":{"Kg":1},"l":[1,2],"z":null,"b":true,"m":1}', '{"n":1.5,\n"b":null,"m":"a","stars":4}',
             "", '[{"y":4}]', '{"w":1}{"v":2}']
    found = feed.infer_fields(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r.position for r in found] == list(range(1, len(found) + 1))
    assert [(r.column_name, r.data_type) for r in found] == [
        ("Stars", "string"), ("_corrupt_record", "string"), ("b", "boolean"), ("l", "array<bigint>"), ("m", "string"),
        ("n", "double"), ("o", "struct<Kg:bigint>"), ("stars", "bigint"), ("z", "string")]
    assert feed.infer_fields(spark.createDataFrame([("{}",)], "line string")).count() == 0


def test_inferred_fields_cover_repeated_names(spark):
    lines = ['{"a":1,"b":"x","a":1.5}', '{"b":"y","c":true,"c":null}']
    found = feed.infer_fields(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.column_name, r.data_type) for r in found] == [("a", "double"), ("b", "string"), ("c", "boolean")]
