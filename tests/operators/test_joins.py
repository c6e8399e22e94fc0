from datetime import timedelta
from random import Random

from pyspark.sql.functions import col

from tapewright.operators import joins
from tapewright.operators.joins import join_as_of, filter_by_tickers
from tests.building import at, collect_multiset, collect_dict, collect_tuples


def test_filter_by_tickers_accepts_list_or_dataframe_without_duplicating_rows(frame):
    df = frame("ticker string", [("AAA",), ("AAA",), ("aaa",), (None,)])
    ticker_list = ["AAA", "AAA", "NONE"]
    for tickers in (
        ticker_list,
        frame("ticker string", [(ticker,) for ticker in ticker_list]),
    ):
        assert collect_multiset(filter_by_tickers(df, tickers)) == {("AAA",): 2}


def test_join_as_of_matches_brute_force_lookup(frame):
    rng = Random(1)
    keys = ["a", "a", "b", "c", None]
    times = [at("02-01 00:00") + timedelta(hours=8 * step) for step in range(30)]
    rows = [
        (row_id, rng.choice(keys), rng.choice([*times, None])) for row_id in range(300)
    ]
    version_starts = [
        (key, time) for key in ("a", "b", None) for time in rng.sample(times, 5)
    ]
    versions = [
        (key, time, rng.choice([None, *range(4)])) for key, time in version_starts
    ]

    def lookup_as_of(key, time):
        matches = [
            (start, value)
            for version_key, start, value in versions
            if key and time and version_key == key and start <= time
        ]
        return max(matches)[1] if matches else None

    joined_df = join_as_of(
        frame("number int, key string, time timestamp", rows),
        frame("key string, start timestamp, value int", versions),
        "key",
        col("time"),
        col("start"),
    )
    assert collect_dict(joined_df, "number", "value") == {
        row_id: lookup_as_of(key, time) for row_id, key, time in rows
    }


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 125)
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    matched_ids = {
        row_id
        for (row_id,) in collect_tuples(
            joins.bloom_semi_join(df, df.filter("id < 1000"), "key"), "id"
        )
    }
    assert matched_ids >= set(range(1_000)) and len(matched_ids) < 1_000 + 19_000 / 20
