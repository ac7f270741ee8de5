"""Image references with expected values written by hand."""

import pytest
from pyspark.sql import functions as F

from scanfleet.functions.image_ref import parse_image_ref
from scanfleet.functions.json_types import parse_document
from scanfleet.functions.text import equals_ignore_case

DIGEST = "@sha256:" + "0a" * 32


def column(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "i int, v string").select("i", expression(F.col("v")).alias("r"))
    return [r.r for r in rows.orderBy("i").collect()]


def test_references(spark):
    cases = {
        "nginx": ("nginx", ""),
        " nginx:1.25\n": ("nginx", "1.25"),
        "docker.io/library/nginx:1": ("nginx", "1"),
        "index.docker.io/team/app": ("team/app", ""),
        "docker.io/library/team/app": ("library/team/app", ""),
        "library/nginx" + DIGEST: ("nginx", ""),
        "registry.test:5000/team/app:v1" + DIGEST: ("registry.test:5000/team/app", "v1"),
        "localhost/app": ("localhost/app", ""),
        "registry.test:5000/Team/app": ("registry.test:5000/Team/app", ""),
        "Team/App:Tag": ("Team/App", "Tag"),
        "app:": ("app", ""),
        "": ("", ""),
        None: ("", ""),
        "a.a" * 2000: ("a.a" * 2000, ""),
        "a." * 50_000 + "a:1": ("a." * 50_000 + "a", "1"),
        "a" * 300 + ":1": ("a" * 300, "1"),
    }
    assert [tuple(r) for r in column(spark, list(cases), parse_image_ref)] == list(cases.values())


@pytest.mark.parametrize("text", ["{}] x", "{}]", "{}}", "{},null", "{},{}", "", " ", "{", "{}]]", '{},"x"'])
def test_text_around_a_json_value_makes_it_invalid(spark, text):
    assert column(spark, [text, "{}"], lambda c: parse_document(c).isNull()) == [True, False]


def test_simple_case_folding(spark):
    values = ["OPENSſL", "openssl", "OpenSSL", "openßl"]
    assert column(spark, values, lambda c: equals_ignore_case(c, "openssl")) == [True, True, True, False]
    assert column(spark, ["ς", "Σ", "ı"], lambda c: equals_ignore_case(c, "σ")) == [True, True, False]
    assert column(spark, ["ı", "I"], lambda c: equals_ignore_case(c, "i")) == [False, True]
