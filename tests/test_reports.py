"""Text reports and box-plot numbers, on small tables built here."""

import numpy as np

from trackscope.operators.profile import era_box_stats
from trackscope.plans.reports import block


def test_report_lines(spark):
    rows = [("b", 0.00005, True, 2), ("a", -0.00001, None, 1), ("c", 1234567.25, False, None), ("d", None, True, 3), ("e", -2.00005, True, 4)]
    table = spark.createDataFrame(rows, "name string, value double, flag boolean, place int")
    text = block(table, ("name", "value", "flag"), ["name"]).first().text
    assert text.split("\n") == ["name | value | flag", "a | 0.0000 | n/a", "b | 0.0001 | true", "c | 1234567.2500 | false", "d | n/a | true", "e | -2.0001 | true"]
    assert block(table.limit(0), ("name",), ["name"]).first().text == "name"


def test_era_boxes_equal_numpy(spark):
    rng = np.random.default_rng(4)
    rows = [(2000 + i % 20, float(v)) for i, v in enumerate(np.append(rng.normal(size=300), [50.0, 50.0, -40.0]))] + [(2015, None)]
    found = {r.era: r for r in era_box_stats(spark.createDataFrame(rows, "year int, energy double"), ["energy"]).collect()}
    for era in ("pre", "post"):
        v = np.array([x for year, x in rows if x is not None and (year < 2010) == (era == "pre")])
        q1, median, q3 = np.percentile(v, [25, 50, 75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        got = found[era]
        assert np.allclose([got.q1, got.median, got.q3, got.mean, got.lower_whisker, got.upper_whisker], [q1, median, q3, v.mean(), inside.min(), inside.max()])
        assert (got.n, got.outliers) == (len(v), len(v) - len(inside))
