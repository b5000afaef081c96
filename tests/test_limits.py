"""Jobs keep their answer beyond the sizes that the test data has."""

from __future__ import annotations

import random
import re

import pytest

from tracklens.functions.columns import pct
from tracklens.operators.components import connected_components
from tracklens.operators.quality import param_coverage, repeated_rows
from tracklens.plans import jobs
from tracklens.plans.inputs import export_raw


def test_long_chain_with_shuffled_ids_is_one_component(spark):
    ids = list(range(2000))
    random.Random(4).shuffle(ids)
    links = spark.createDataFrame([*zip(ids, ids[1:]), (5000, 5000), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(2000)}, 5000: 5000}


def test_vocabulary_may_expect_any_number_of_parameters(spark):
    # Made-up parameter names.
    names = [f"p{i}" for i in range(10_500)]
    roles = spark.createDataFrame([("view", "r", "s", "f", names)], "event_name string, role string, stage string, fix_route string, expected_params array<string>")
    raw = spark.createDataFrame([("view", [("p7",), ("p7",)], []), ("view", None, None)], "event_name string, event_params array<struct<key string>>, items array<string>")
    got = {r["param"]: r["coverage_rate"] for r in param_coverage(raw, roles).collect()}
    assert len(got) == 10_500 and got["p7"] == 0.5 and got["p8"] == 0


def test_percentages_of_whole_numbers_are_exact(spark):
    row = spark.range(1).select((pct_of(12, 20) - pct_of(11, 20)).alias("fall")).first()
    assert row["fall"] == 5.0


def pct_of(a: int, b: int):
    from pyspark.sql import functions as F

    return pct(F.lit(a), F.lit(b))


def test_redelivered_messages_count_once(spark, odd):
    assert jobs.trial_to_paid(spark, odd).first()["trials"] == 84


def exchanged(df) -> str:
    """The columns that the exchanges of a plan carry."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    found = re.findall(r"\) Exchange\s+Input \[\d+\]: \[(.*)\]", plan)
    assert found
    return " ".join(found)


def copies(spark, root):
    return repeated_rows(export_raw(spark, root)).agg({"_copies": "sum"})


@pytest.mark.parametrize("job", [copies, jobs.quality_checks, jobs.regression_flags, jobs.quality_trend])
def test_duplicates_are_counted_without_exchanging_whole_rows(spark, tiny, job):
    carried = exchanged(job(spark, tiny))
    assert not re.search(r"\b(event_params|items|device|geo|ecommerce)#", carried)


def test_rows_are_repeated_only_if_every_nested_value_is_equal(spark):
    # Made-up rows: parts moved between fields, a NULL struct against one of NULLs, the text of a NULL, and both zeros.
    rows = [([("a", "b"), ("c", None)], 0.0), ([("a", None), ("b", "c")], 0.0), ([("a", "b"), ("c", None)], -0.0),
            ([None], 1.0), ([(None, None)], 1.0), ([], 1.0), (None, 1.0), ([("null", None)], 1.0), ([(None, "null")], 1.0)]
    df = spark.createDataFrame(rows, "p array<struct<k string, v string>>, x double")
    got = repeated_rows(df).collect()
    assert [([tuple(p) for p in r["p"]], r["x"], r["_copies"]) for r in got] == [([("a", "b"), ("c", None)], 0.0, 2)]
