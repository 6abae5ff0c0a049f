"""Typed inspection of one landed file (made-up lines)."""

from ridelake.plans.landing import inferred_scan


def test_missing_values_and_extra_fields(spark):
    lines = ["a,b", "1,x", "NA,y", "3,z,late"]
    df = spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    found = inferred_scan(df)
    assert dict(found.dtypes) == {"a": "bigint", "b": "string", "_c2": "string"}
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "x", None), (3, "z", "late"), (None, "y", None)]
