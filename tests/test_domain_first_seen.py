"""The first week of a domain in the lake."""

from storylake.operators.profiles import domain_first_seen


def test_first_week_counts_rows_of_seven_dates(spark):
    rows = spark.createDataFrame([
        ("a.example", "2024-03-01"), ("a.example", "2024-03-01"), ("a.example", "2024-03-07"), ("a.example", "2024-03-08"),
        ("b.example", "2024-03-09"), ("", "2024-03-01"), (None, "2024-03-01"),
    ], "domain string, run_date string")
    assert sorted(map(tuple, domain_first_seen(rows).collect())) == [
        ("a.example", "2024-03-01", 3), ("b.example", "2024-03-09", 1)]
