"""Readers and writers: JSON lines, CSV round trips and quarantine of bad rows."""

import os

from pyspark.sql import functions as F

from starling.operators import ingest
from starling.plans.common import tables
from starling.plans.export import export_review_sample, read_review_csv
from starling.session import new_output_dir
from starling.sources import schemas
from starling.sources.tables import read_json_lines

# Made-up business records for the test; the last line is deliberately broken JSON.
LINES = [
    '{"business_id":"b1","categories":"Pizza, Bars","city":"Alton","state":"AA","address":"1 Main St"}',
    '{"business_id":"b2","categories":"Pizza","city":"Alton","state":"BB"}',
    '{"business_id":"b3","categories":"Pizza,Bars","city":"Alton","state":"AA"}',
    '{"business_id":"b4","categories":"pizza","city":"Alton","state":"AA"}',
    '{"business_id":"b5","categories":null,"city":"Alton","state":"AA"}',
    '{"business_id":"b6","categories":"Bars, Pizza","city":"Brill","state":"AA"}',
    '',
    '{broken',
]


def test_read_json_lines_keeps_corrupt_rows(spark, tmp_path):
    path = tmp_path / "business.json"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    df = read_json_lines(spark, str(path), schemas.BUSINESSES).persist()
    assert df.count() == 7
    bad = df.where(F.col("_corrupt_record").isNotNull()).collect()
    assert [r._corrupt_record for r in bad] == ["{broken"]
    assert df.where(F.col("business_id") == "b1").first().address == "1 Main St"


def test_inferred_json_schema(spark, tmp_path):
    path = tmp_path / "business.json"
    path.write_text("\n".join(LINES) + "\n", encoding="utf-8")
    names = read_json_lines(spark, str(path)).schema.fieldNames()
    assert names == ["_corrupt_record", "address", "business_id", "categories", "city", "state"]


def test_csv_round_trip_whole_odd_table(spark, odd):
    (reviews,) = tables(spark, odd, "reviews")
    for header in (True, False):
        path = new_output_dir(spark, "csv-test")
        export_review_sample(reviews, path, 1.0, header=header)
        back = read_review_csv(spark, path, header=header)
        assert reviews.exceptAll(back).count() == 0 and back.exceptAll(reviews).count() == 0
        files = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".csv")]
        assert len(files) == 1


def test_review_quarantine_covers_the_rest(spark, odd):
    (reviews,) = tables(spark, odd, "reviews")
    clean, bad = ingest.clean_reviews(reviews)
    assert clean.count() + bad.count() == reviews.distinct().count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"review_id", "user_id", "business_id", "stars", "date"}
    assert {"user_id", "stars", "date"} <= reasons
