from pyspark.sql.functions import col
from tillwise.functions.numeric import round_for_display
from tillwise.functions.text import tidy_label

# Synthetic raw labels mapped to their expected normalised values.
SPELLINGS = {
    "Web": "Web",
    "mobile  APP": "Mobile  App",
    "\u00a0\tclick-and-collect\u3000\n": "Click-And-Collect",
    "o'dale's 3rd": "O'Dale'S 3Rd",
    "ÉVORA ødegård": "Évora Ødegård",
    "İZMİR": "İzmir",
    "ΟΔΟΣ": "Οδος",
    "ßtraße": "Sstraße",
    "$1 \\x": "$1 \\X",
    "nan bread": "Nan Bread",
    "Nan": "Unknown",
    " NAN ": "Unknown",
    " \t": "Unknown",
    "": "Unknown",
    None: "Unknown",
}


def apply_column_function(spark, function, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_labels_are_trimmed_and_title_cased(spark):
    assert apply_column_function(spark, tidy_label, SPELLINGS, "string") == SPELLINGS


def test_label_normalisation_is_idempotent(spark):
    normalised = set(SPELLINGS.values())
    assert apply_column_function(spark, tidy_label, normalised, "string") == {
        label: label for label in normalised
    }


def test_rounds_half_to_even_despite_floating_point_error(spark):
    expected = {
        0.125: 0.12,
        0.375: 0.38,
        2.675: 2.68,
        1.00500000000001: 1.0,
        1.0051: 1.01,
    }
    assert (
        apply_column_function(
            spark, lambda value: round_for_display(value, 2), expected, "double"
        )
        == expected
    )


def test_passing_common_labels_does_not_change_results(spark):
    expected = SPELLINGS | {
        " WEB ": "Web",
        "web\t": "Web",
        "mobile app": "Mobile App",
        "wEb": "Web",
    }
    common_labels = ["Web", "Mobile App"]
    assert (
        apply_column_function(
            spark, lambda text: tidy_label(text, common_labels), expected, "string"
        )
        == expected
    )
