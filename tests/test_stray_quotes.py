"""Quotes in uploaded lines; the lines are made up for the test."""

from stridekit.sources.log_lines import split_fields


def test_stray_quotes_stay_in_their_field(spark):
    cases = {
        '1,5" nail,x': ["1", '5" nail', "x"],
        '"a,b",2': ["a,b", "2"],
        '"say ""hi""",2': ['say "hi"', "2"],
        '"closed" then more,2': ['"closed" then more', "2"],
        '1,"never closed,3': ["1", '"never closed', "3"],
        ',"",': ["", "", ""],
    }
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    got = {r.line: r.fields for r in df.select("line", split_fields(df.line).alias("fields")).collect()}
    assert got == cases
