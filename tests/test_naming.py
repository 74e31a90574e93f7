from tillwise.operators.naming import name_segments

SEGMENT_MEANS_SCHEMA = (
    "segment int, avg_recency_days double, avg_frequency double, avg_monetary_total double, "
    "avg_tenure_months double"
)


def get_segment_names(spark, means):
    rows = [(segment, *map(float, row)) for segment, row in enumerate(means)]
    named_df = name_segments(spark.createDataFrame(rows, SEGMENT_MEANS_SCHEMA)).orderBy(
        "segment"
    )
    return [row.segment_name for row in named_df.collect()]


def test_names_typical_retail_segments(spark):
    means = [
        (29.9, 21.75, 1347.58, 18.5),
        (105.14, 0.21, 2.95, 3.86),
        (27.01, 5.89, 232.86, 5.74),
        (127.36, 4.75, 169.77, 13.91),
    ]
    assert get_segment_names(spark, means) == [
        "High-Value Loyal",
        "New / Low Engagement",
        "Emerging Customers",
        "At-Risk / Lapsing",
    ]


def test_single_segment_ranks_first_on_all_metrics(spark):
    assert get_segment_names(spark, [(400, 0, 0, 1)]) == ["High-Value Loyal"]


def test_duplicate_names_get_segment_number_suffix(spark):
    assert get_segment_names(spark, [(10, 2, 50, 6)] * 2) == [
        "Emerging Customers (Segment 0)",
        "Emerging Customers (Segment 1)",
    ]


def test_names_segments_at_rank_threshold_boundaries(spark):
    # Segment 2 averages percentile ranks 0.2 and 0.4, whose floating-point sum exceeds 0.6.
    frequencies = [11, 10, 7, 8, 9, 6, 5, 4, 3, 2, 1]
    names = get_segment_names(
        spark, [(n, frequencies[n], 100 - n, 100 - n) for n in range(11)]
    )
    base_names = [name.partition(" (")[0] for name in names]
    assert base_names[2:6] == [*["High-Value Loyal"] * 3, "Emerging Customers"]
    assert base_names[7:9] == ["Steady Mid-Value", "New / Low Engagement"]
