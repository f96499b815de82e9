from pyspark.sql import functions as F

from seabound.functions.literals import parse_name_list, parse_number_pair
from seabound.operators.binning import bins_for_nodes
from seabound.sources.annotations import flag_code


def test_list_literals_keep_quoted_characters(spark):
    df = spark.createDataFrame([("['a','b']",), ("['x', 'y]']",), ("not a list",)], "s string")
    got = [r.l for r in df.select(parse_name_list("s").alias("l")).collect()]
    assert got == [["a", "b"], ["x", "y]"], None]


def test_limits_keep_written_form(spark):
    df = spark.createDataFrame([("[0.0004, 4]",), ("[6.9,9]",), ("[5, 1]",), ("[1]",)], "s string")
    lo, hi, text, valid = parse_number_pair("s")
    got = [tuple(r) for r in df.select(lo, hi, text, valid).collect()]
    assert got[0] == (0.0004, 4.0, "[0.0004, 4]", True)
    assert got[1] == (6.9, 9.0, "[6.9, 9]", True)
    assert got[2][3] is False and got[3][3] is False


def test_flag_codes_exact_match(spark):
    df = spark.createDataFrame([("pass",), ("fail",), ("FAIL",), ("suspect ",), (None,), ("not_evaluated",)], "f string")
    got = [r.c for r in df.select(flag_code(F.col("f")).alias("c")).collect()]
    assert got == [1, 4, 0, 0, 0, 2]


def test_bin_grids_per_node(spark):
    nodes = spark.createDataFrame([(n,) for n in ["SF01A", "DP01A", "DP01B", "DP03A", "DP02C", "PC01A"]], "node string")
    counts = {r.node: r.n for r in bins_for_nodes(nodes).groupBy("node").agg(F.count("*").alias("n")).collect()}
    assert counts == {"SF01A": 117, "DP01A": 539, "DP01B": 79, "DP03A": 479, "DP02C": 359, "PC01A": 19}
