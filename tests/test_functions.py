"""Column functions: list splitting, tokens, stop words, keyed hashes and times."""

import datetime as dt
import hashlib

from pyspark.ml.feature import StopWordsRemover, Tokenizer

from starling.functions.keys import keyed_hash
from starling.functions.lists import list_has, split_list
from starling.functions.text import ENGLISH_STOP_WORDS, remove_stop_words, tokenize
from starling.functions.time import parse_utc

TEXTS = ["The  Food, was GREAT!\nI loved it ", " a b", "", "   ", "a b", "tab\there\r\nthen",
         "Ünïcode ÉCLAIR   end", "trailing\t\t", "x\x0by\x0cz"]


def test_tokenize_matches_tokenizer(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    ours = df.select("text", tokenize("text").alias("ours"))
    theirs = Tokenizer(inputCol="text", outputCol="words").transform(ours)
    for row in theirs.collect():
        assert row.ours == row.words, row.text


def test_tokenize_examples(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS[:5]] + [(None,)], "text string")
    got = [r[0] for r in df.select(tokenize("text")).collect()]
    assert got[0] == ["the", "", "food,", "was", "great!", "i", "loved", "it"]
    assert got[1] == ["", "a", "b"]
    assert got[2] == [""]
    assert got[3] == []
    assert got[4] == ["a b"]
    assert got[5] is None


def test_stop_words_match_remover(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    df = spark.createDataFrame([(t,) for t in TEXTS], "text string").select(tokenize("text").alias("words"))
    ours = df.withColumn("ours", remove_stop_words("words"))
    theirs = StopWordsRemover(inputCol="words", outputCol="filtered").transform(ours)
    for row in theirs.collect():
        assert row.ours == row.filtered


def test_stop_words_keep_order_repeats_and_empties(spark):
    df = spark.createDataFrame([(["", "food,", "the", "food,", "THE", "loved"],), (None,)], "words array<string>")
    got = [r[0] for r in df.select(remove_stop_words("words")).collect()]
    assert got == [["", "food,", "food,", "loved"], None]


def test_split_list_is_exact(spark):
    df = spark.createDataFrame([("Pizza, Bars",), ("Pizza,Bars",), ("",), (None,), ("a, ",)], "c string")
    got = [r[0] for r in df.select(split_list("c")).collect()]
    assert got == [["Pizza", "Bars"], ["Pizza,Bars"], [""], None, ["a", ""]]
    has = [r[0] for r in df.select(list_has("c", "Pizza")).collect()]
    assert has == [True, False, False, None, False]


def test_keyed_hash_matches_md5(spark):
    keys = ["abc", "Ünï", "x" * 40]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(keyed_hash("s42", "k")).collect()]
    want = [int(hashlib.md5(f"s42|{k}".encode()).hexdigest()[:8], 16) for k in keys]
    assert got == want


def test_parse_utc_ignores_session_zone(spark):
    df = spark.createDataFrame([("2020-01-02 03:04:05",), ("2020-1-2 03:04:05",), (None,)], "d string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(parse_utc("d").cast("long")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got[0] == int(dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    assert got[1] is None and got[2] is None


def test_utc_calendar_parts_ignore_session_zone(spark):
    from starling.functions.time import utc_date, utc_hour, utc_hour_of_day, utc_iso_weekday

    df = spark.createDataFrame([("2026-07-05 23:30:00",), ("2026-07-06 00:10:00",)], "d string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        rows = df.select(utc_date(parse_utc("d")).alias("day"), utc_hour(parse_utc("d")).cast("long").alias("h"),
                         utc_hour_of_day(parse_utc("d")).alias("hod"),
                         utc_iso_weekday(parse_utc("d")).alias("wd")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.day for r in rows] == [dt.date(2026, 7, 5), dt.date(2026, 7, 6)]
    assert [r.hod for r in rows] == [23, 0]
    assert [r.wd for r in rows] == [7, 1]
    assert rows[0].h == int(dt.datetime(2026, 7, 5, 23, tzinfo=dt.timezone.utc).timestamp())
